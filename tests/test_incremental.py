"""Stored keyword counts, the watermarked stream, and plans that read their input once."""

import datetime as dt
import glob
import json

from inkwell.functions.text import outlet_from_file
from inkwell.operators import cohorts, keywords, tokens
from inkwell.plans import keyword_jobs
from inkwell.streaming import feed_stream

FEED = "source_file string, line string, received_at timestamp"


def _line(day, published, name="a.json"):
    at = dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=day)
    ms = int(dt.datetime(*published, tzinfo=dt.timezone.utc).timestamp() * 1000)
    return name, json.dumps({"url": "u", "content": "perhaps so", "timestamp": ms}), at


def test_upload_leaves_other_files_counts_untouched(spark, tmp_path):
    counts = f"{tmp_path}/counts"
    arts = spark.createDataFrame([("a.json", "perhaps yes"), ("007.json", "perhaps perhaps no")], "source_file string, content string")
    keyword_jobs.build_keyword_counts(arts, ["perhaps"], counts)
    before = set(glob.glob(f"{counts}/source_file=007.json/*.parquet"))
    feed = spark.createDataFrame([_line(0, (2024, 1, 1)), _line(0, (2024, 1, 1))], FEED)
    keyword_jobs.apply_upload(feed, ["perhaps"], counts)
    assert before and set(glob.glob(f"{counts}/source_file=007.json/*.parquet")) == before
    got = {(r.outlet, r.occurrences, r.total_tokens) for r in keyword_jobs.stored_keyword_rates(spark, counts).collect()}
    assert got == {("a", 2, 4), ("007", 2, 3)}


def test_watermarked_stream_counts_all_but_late_lines(spark, tmp_path):
    landing, result, ckpt = f"{tmp_path}/landing", f"{tmp_path}/result", f"{tmp_path}/ckpt"

    def land(*lines):
        spark.createDataFrame(list(lines), FEED).write.mode("append").parquet(landing)
        feed_stream.watermarked_daily_articles_stream(spark, landing, result, ckpt)
        rows = feed_stream.watermarked_daily_articles(spark, result).collect()
        return {r.day.isoformat(): r.articles for r in rows}

    # An article dated far in the future must not close any other day.
    assert land(_line(0, (2024, 1, 1)), _line(0, (2900, 1, 1))) == {"2024-01-01": 1, "2900-01-01": 1}
    assert land(_line(3, (2024, 1, 1)), _line(30, (2024, 1, 30))) == {"2024-01-01": 2, "2900-01-01": 1, "2024-01-30": 1}
    # Received four weeks before the newest line: too late.  An old article received now counts.
    assert land(_line(1, (2024, 1, 1)), _line(29, (2023, 1, 1))) == {
        "2024-01-01": 2, "2900-01-01": 1, "2024-01-30": 1, "2023-01-01": 1}


def test_articles_are_scanned_and_tokenized_once(spark, tmp_path):
    path = f"{tmp_path}/articles"
    spark.createDataFrame([("a.json", "u", "one two")], "source_file string, url string, content string").write.parquet(path)
    arts = spark.read.parquet(path).withColumn("outlet", outlet_from_file("source_file"))
    manifest = spark.createDataFrame([(c + str(i), c, i) for c in ("a", "b", "neutral") for i in (1, 2)],
                                     "outlet string, camp string, position int")

    def plan(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    assert plan(cohorts.cohort_sizes(arts, manifest)).count("Relation [") == 1
    for counted in (tokens.token_counts_and_totals(arts), keywords.keyword_rate_dispersion(arts, ["one"])):
        assert plan(counted).count("regexp_extract_all") == 1
