"""The stages of the corpus pipeline on small tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
TEXTS = {"en": "the old cat sleeps near the warm oven and nobody wants to wake her before supper number {}",
         "de": "der alte Hund liegt vor dem Haus und wartet auf seinen Herrn, der heute später kommt als sonst {}"}


def docs(spark, rows):
    """Rows of (doc_id, text, lang), with a source for each document."""
    return spark.createDataFrame([(i, t, lang, f"s{i}", len(t or "")) for i, t, lang in rows], SCHEMA)


def kept(stage, spark, table, tables_dir=""):
    found = stage(spark, table, tables_dir)
    assert found.columns[:5] == table.columns
    return {r.doc_id: r for r in found.collect()}


@pytest.fixture(scope="module")
def plain():
    return [(i, TEXTS[lang].format(i), lang) for i, lang in enumerate(["en", "de"] * 10)]


def test_language_stage_fills_in_and_rejects(spark, plain):
    found = kept(pipeline.known_language, spark, docs(spark, [*plain, (50, TEXTS["de"].format("x"), None), (51, "12 34 !", "en"), (52, None, "en")]))
    assert set(found) == {i for i, _, _ in plain} | {50} and found[50].lang == "de"


def test_language_stage_keeps_a_corpus_without_languages(spark, plain):
    found = kept(pipeline.known_language, spark, docs(spark, [(i, t, None) for i, t, _ in plain] + [(51, "12 34 !", None)]))
    assert set(found) == {i for i, _, _ in plain} and {r.lang for r in found.values()} == {None}


def test_one_of_each_group_of_copies_stays(spark, plain):
    different = [(i, " ".join(f"{w}{i}" for w in "one two three four five six seven".split()), "en") for i in range(30, 36)]
    found = kept(pipeline.without_near_duplicates, spark, docs(spark, different + [(i + 100, t, lang) for i, t, lang in different]))
    assert len(found) == 6 and {i % 100 for i in found} == set(range(30, 36))


def test_documents_with_benchmark_items_go(spark, plain, tmp_path):
    # Made-up benchmark item; one document has it with its halves exchanged.
    item = "which of these seven birds never builds a nest of its own"
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    turned = "builds a nest of its own, so: which of these seven birds never"
    rows = [*plain, (60, f"intro {item} outro", "en"), (61, turned, "en"), (None, item, "en")]
    table = docs(spark, [r for r in rows if r[0] is not None]).union(
        spark.createDataFrame([(None, item, "en", "s", 1)], SCHEMA))
    assert set(kept(pipeline.without_benchmark, spark, table, str(tmp_path))) == {i for i, _, _ in plain}


def test_live_secrets_are_replaced_and_lengths_follow(spark, plain):
    # Made-up credential; it was never valid.
    found = kept(pipeline.without_secrets, spark, docs(spark, [*plain, (70, "password = Zx81hT55qPw2", "en")]))
    assert len(found) == len(plain) + 1 and "Zx81" not in found[70].text
    assert all(r.n_chars == len(r.text) for r in found.values())


def test_all_stages_together(spark, sf0001):
    found = pipeline.run(spark, sf0001)
    before = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert found.columns == [*before.columns, "domain", "copies"]
    assert 0 < found.count() <= before.count() and found.where(F.col("copies") < 1).isEmpty()
