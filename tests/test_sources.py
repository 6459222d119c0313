"""Readers, manifests, feed parsing and the article store."""

import json

import pytest
from inkwell.sources.articles import load_json_files
from inkwell.sources.manifest import (
    ManifestError,
    holdout_outlets,
    keyword_list,
    require_unique_outlets,
    validate_manifest,
)

# Feed lines made up for the test, including deliberately broken ones.
FEED_LINES = [
    ('{"title": "a", "url": "u1", "timestamp": 12, "content": "x"}', None),
    ('{"content": "y", "timestamp": 5, "author": "z"}', None),          # other order, extra field
    ('{"title": "t\\u00e9", "content": null}', None),                    # escaped text, null field
    ('{"content": "x"}   ', None),                                       # trailing spaces
    ('', "blank"),
    ('   ', "blank"),
    ('{"title": "trunc', "not_json"),
    ('[]', "not_object"),
    ('null', "not_object"),
    ('42', "not_object"),
    ('"text"', "not_object"),
    ('{"timestamp": "12"}', "bad_type"),
    ('{"timestamp": 1.5}', "bad_type"),
    ('{"url": 5}', "bad_type"),
]


def _feed(spark, lines=FEED_LINES):
    rows = [("f.json", line, None) for line, _ in lines]
    return spark.createDataFrame(rows, "source_file string, line string, received_at timestamp")


def _manifest(spark, rows):
    return spark.createDataFrame(rows, "outlet string, camp string, position int")


GOOD_MANIFEST = [("a0", "a", 0), ("a1", "a", 1), ("b0", "b", 0), ("b1", "b", 1), ("b2", "b", 2), ("n", "neutral", 0)]


def test_holdout(spark):
    got = {r.outlet: r.held_out for r in holdout_outlets(_manifest(spark, GOOD_MANIFEST)).collect()}
    assert got == {"a0": False, "a1": True, "b0": False, "b1": False, "b2": True, "n": False}


def test_holdout_errors(spark):
    with pytest.raises(ManifestError):
        holdout_outlets(_manifest(spark, [("a0", "a", 0), ("b0", "b", 0), ("b1", "b", 1)]))
    with pytest.raises(ManifestError):
        holdout_outlets(_manifest(spark, GOOD_MANIFEST + [("a2", "a", 1)] + [("a3", "a", 1)]))


def test_duplicate_outlet_is_an_error(spark):
    with pytest.raises(ManifestError):
        require_unique_outlets(_manifest(spark, GOOD_MANIFEST + [("a0", "a", 5)]))


def test_validate_manifest(spark):
    m = _manifest(spark, GOOD_MANIFEST + [("a0", "a", 5)])
    arts = spark.createDataFrame([("a0",), ("a0",), ("b0",), ("zz",)], "outlet string")
    got = {(r.check, r.outlet, r.detail, r.rows) for r in validate_manifest(m, arts).collect()}
    assert ("duplicate_outlet", "a0", None, 2) in got
    assert ("unlisted_file", "zz", None, 1) in got
    assert ("no_articles", "a1", None, 0) in got
    assert not any(c == "small_stance_camp" for c, *_ in got)
    small = validate_manifest(_manifest(spark, [("a0", "a", 0)]), arts)
    assert {(r.check, r.detail) for r in small.collect() if r.check == "small_stance_camp"} == {
        ("small_stance_camp", "a"), ("small_stance_camp", "b")}


def test_keyword_list_keeps_entries_as_typed(spark):
    kl = spark.createDataFrame([("l", "We", 0), ("l", " maybe", 1), ("l", "could", 2), ("l", "could", 3),
                                ("m", "x", 0)], "list_name string, keyword string, position int")
    assert keyword_list(kl, "l") == [" maybe", "We", "could"]


def test_load_json_files(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "daily.news.json").write_text(
        json.dumps({"content": "b", "title": "t", "url": "u", "timestamp": 1}) + "\n"
        + json.dumps({"url": "v"}) + "\n"
        + json.dumps({"url": "v"}) + "\n", encoding="utf-8")
    (folder / "other.json").write_text(json.dumps({"title": "x", "extra": 3}) + "\n", encoding="utf-8")
    df = load_json_files(spark, str(folder))
    rows = sorted(df.collect(), key=lambda r: (r.outlet, r.url or ""))
    assert [(r.outlet, r.title, r.url, r.timestamp, r.content) for r in rows] == [
        ("daily.news", "t", "u", 1, "b"), ("daily.news", None, "v", None, None),
        ("daily.news", None, "v", None, None), ("other", "x", None, None, None)]


def test_load_json_files_modes(spark, tmp_path):
    folder = tmp_path / "bad"
    folder.mkdir()
    (folder / "a.json").write_text('{"url": "ok"}\n{"url": \n', encoding="utf-8")
    with pytest.raises(Exception):
        load_json_files(spark, str(folder)).collect()
    assert load_json_files(spark, str(folder), mode="DROPMALFORMED").count() == 1


def _articles(spark, rows):
    return spark.createDataFrame(rows, "source_file string, title string, url string, timestamp long, content string")


def test_rebalance_gives_n_even_partitions(spark, sf001):
    from inkwell.plans import corpus_jobs
    arts = spark.read.parquet(f"{sf001}/articles.parquet")
    out = corpus_jobs.rebalance_corpus(spark, sf001, 5)
    sizes = out.rdd.glom().map(len).collect()
    assert len(sizes) == 5
    assert max(sizes) <= 2 * (sum(sizes) / 5)
    assert out.exceptAll(arts).count() == 0 and arts.exceptAll(out).count() == 0
    default = corpus_jobs.rebalance_corpus(spark, sf001)
    assert default.rdd.getNumPartitions() == arts.select("source_file").distinct().count()
