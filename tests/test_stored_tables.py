"""Feed parsing, stored tables and values at their limits."""

import datetime as dt

import pytest
from inkwell.operators import features, quality
from inkwell.session import fresh_dir
from inkwell.sources import articles

ARTICLES = "source_file string, title string, url string, timestamp bigint, content string, scraped_at timestamp"
NOON = dt.datetime(2020, 1, 1, 12)


def rows(spark, *items):
    return spark.createDataFrame([(f, "t", url, at, text, when) for f, url, at, text, when in items], ARTICLES)


def test_huge_timestamps_only_break_their_rules(spark):
    table = rows(spark, ("a.json", "u", 2**62, "text", NOON))
    assert {r.rule for r in quality.validate_articles(table).collect()} == {"timestamp_range", "scraped_before_published"}


def test_rows_scraped_microseconds_apart_are_not_copies(spark):
    table = rows(spark, *[("a.json", "u", 1, "text", NOON + dt.timedelta(microseconds=n)) for n in (100, 900, 900)])
    report = quality.duplicate_report(articles.tag_outlet(table)).first()
    assert (report.rows, report.distinct_rows, report.copies) == (3, 2, 1)


def test_file_names_with_spaces_and_signs(spark, tmp_path):
    (tmp_path / "daily 50%+ news.json").write_text('{"title": "a"}\n')
    assert articles.load_json_files(spark, str(tmp_path)).first().outlet == "daily 50%+ news"


def test_merging_again_replaces_the_batch(spark):
    root = fresh_dir(spark, "merge-test")
    first = rows(spark, *[("a.json", f"u{n}", 1, "old", NOON) for n in range(6)])
    assert quality.merge_article_versions(first, root, 1, url_buckets=8).count() == 6
    assert quality.merge_article_versions(first, root, 2, url_buckets=200).count() == 6
    corrected = rows(spark, ("a.json", "u0", 1, "new", NOON + dt.timedelta(hours=1)))
    quality.merge_article_versions(corrected, root, 1)
    left = quality.merge_article_versions(corrected, root, 2).collect()
    assert [(r.url, r.content) for r in left] == [("u0", "new")]


def test_outlets_without_shared_words_have_no_similarity(spark):
    texts = [("a", "one two"), ("a", "one"), ("b", "two"), ("c", "three")]
    table = spark.createDataFrame(texts, "outlet string, content string")
    found = {(r.outlet_a, r.outlet_b): r.similarity for r in features.outlet_similarity(table, min_doc_freq=1).collect()}
    assert set(found) == {("a", "b"), ("a", "c"), ("b", "c")} and found["a", "c"] == 0 < found["a", "b"]
