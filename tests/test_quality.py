"""Corpus quality operators on small hand-built rows."""

import datetime as dt
import re

from pyspark.sql import functions as F

from inkwell.operators import quality

COLS = "source_file string, title string, url string, timestamp long, content string, scraped_at timestamp"


def _rows(spark, rows):
    return spark.createDataFrame(rows, COLS)


T0 = dt.datetime(2020, 1, 1, 12, 0)
T1 = dt.datetime(2020, 1, 2, 12, 0)
# Articles made up for the test.
ROWS = [
    ("a.json", "t", "u1", 1577880000000, "old", T0),
    ("a.json", "t", "u1", 1577880000000, "old", T0),            # exact copy
    ("a.json", "t", "u1", 1577880000000, "old\nupdate", T1),    # later scrape
    ("b.json", None, "u2", None, None, T0),
    ("b.json", "x", None, 1, "y", T0),                          # no url
]


def test_latest_versions(spark):
    got = {r.url: (r.content, r.versions, r.copies) for r in quality.latest_article_versions(_rows(spark, ROWS)).collect()}
    assert got == {"u1": ("old\nupdate", 2, 3), "u2": (None, 1, 1)}


def test_merge_is_idempotent_and_copies_only_count(spark, tmp_path):
    root = str(tmp_path / "current")
    first = sorted(quality.merge_article_versions(_rows(spark, ROWS), root, 1).collect())
    again = sorted(quality.merge_article_versions(_rows(spark, ROWS), root, 1).collect())
    assert first == again
    more = sorted(quality.merge_article_versions(_rows(spark, ROWS[:1]), root, 2).collect())
    assert [(r.url, r.content, r.versions, r.copies) for r in more] == [
        ("u1", "old\nupdate", 2, 4), ("u2", None, 1, 1)]


def test_validate_rules(spark):
    rows = [
        ("a.json", "t", None, 1577880000000, "  ", T0),
        ("a.json", "t", "u", 1577880000, "x", T0),       # seconds, not milliseconds
        ("a.json", "t", "u", 1577966400000, "x", T0),    # scraped before published
        ("a.json", "t", "u", None, "x", T0),
    ]
    got = sorted((r.rule, r.timestamp) for r in quality.validate_articles(_rows(spark, rows)).collect())
    assert got == sorted([("null_url", 1577880000000), ("blank_content", 1577880000000),
                          ("timestamp_range", 1577880000), ("scraped_before_published", 1577966400000),
                          ("null_timestamp", None)])


def test_duplicate_report(spark):
    df = _rows(spark, ROWS).withColumn("outlet", F.lit("o"))
    r = quality.duplicate_report(df).first()
    assert (r.rows, r.distinct_rows, r.copies, r.urls, r.multi_version_urls, r.null_urls) == (5, 4, 1, 2, 1, 1)


def test_merge_rewrites_only_touched_buckets(spark, tmp_path, sf001):
    import os

    root = str(tmp_path / "current")
    arts = spark.read.parquet(f"{sf001}/articles.parquet").select(*quality.ARTICLE_COLUMNS)
    quality.merge_article_versions(arts, root, 1, url_buckets=16)

    def stamps():
        out = {}
        for d, _, files in os.walk(f"{root}/current"):
            for f in files:
                if f.endswith(".parquet"):
                    out[os.path.join(d, f)] = os.stat(os.path.join(d, f)).st_mtime_ns
        return out

    before = stamps()
    one = arts.where(F.col("url").isNotNull()).limit(1)
    after_rows = quality.merge_article_versions(one, root, 2, url_buckets=16)
    after = stamps()
    kept = set(before) & set(after)
    assert len({os.path.dirname(p) for p in kept}) == len({os.path.dirname(p) for p in before}) - 1
    assert after_rows.count() == quality.latest_article_versions(arts).count()


def test_buckets_of_a_stored_batch_are_known_without_reading_rows(spark, tmp_path):
    root = str(tmp_path / "current")
    rows = _rows(spark, ROWS)

    def merged(batch, batch_id):
        found = quality.merge_article_versions(batch, root, batch_id, url_buckets=4)
        return sorted((r.url, r.versions, r.copies) for r in found.collect())

    first = merged(rows, 1)
    assert first == sorted((r.url, r.versions, r.copies) for r in quality.latest_article_versions(rows).collect())
    assert merged(rows.limit(0), 2) == first
    stored = spark.read.parquet(f"{root}/versions").select("url_bucket").distinct().collect()
    try:
        spark.sparkContext.setJobGroup("buckets", "")
        found = [quality._stored_buckets(spark, root, batch) for batch in (1, 2, 3)]
        assert found == [sorted(r.url_bucket for r in stored), [], []]
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("buckets")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_versions_are_counted_without_grouping_by_text(spark):
    plan = quality.latest_article_versions(_rows(spark, ROWS))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [" in plan and not re.search(r"Aggregate \[[^\]]*content#", plan)
