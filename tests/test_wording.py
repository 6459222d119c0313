"""Collocates, phrases, rising terms and edits on small hand-made articles."""

import datetime as dt
import math

import pytest

from inkwell.operators import edits, quality, wording
from inkwell.session import fresh_dir
from inkwell.streaming import feed_stream

NOON = dt.datetime(2020, 1, 1, 12)


def ms(*date):
    return int(dt.datetime(*date, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_collocates_meet_within_the_distance(spark):
    texts = [("a", "perhaps one two perhaps"), ("a", None), ("a", ""), ("b", "perhaps"), ("b", "x x perhaps")]
    found = wording.keyword_collocates(spark.createDataFrame(texts, "camp string, content string"), ["perhaps"], distance=2, least=1)
    rows = {(r.camp, r.collocate): (r.together, r.near, r.occurrences, round(r.score, 9)) for r in found.collect()}
    assert rows == {("a", "one"): (2, 4, 1, round(math.log(2 * 4 / 4), 9)), ("a", "two"): (2, 4, 1, round(math.log(2 * 4 / 4), 9)),
                    ("b", "x"): (2, 2, 2, round(math.log(2 * 4 / 4), 9))}


def test_collocates_do_not_depend_on_word_order_or_copies(spark):
    texts = [("a", "may be so may be not so may"), ("a", "so it may may be"), ("b", "it may be may")]

    def found(rows):
        table = wording.keyword_collocates(spark.createDataFrame(rows, "camp string, content string"), ["may", "so"], least=1)
        return {(r.camp, r.keyword, r.collocate): r for r in table.collect()}

    once, turned, twice = found(texts), found([(c, " ".join(reversed(t.split()))) for c, t in texts]), found(texts * 2)
    assert once == turned and set(once) == set(twice)
    assert all(twice[k].score == pytest.approx(r.score) and twice[k].together == 2 * r.together for k, r in once.items())


def test_collocates_read_articles_once_for_pairs_and_once_for_counts(spark):
    texts = [("a", "perhaps one"), ("a", None), (None, "perhaps two"), ("b", "perhaps"), ("b", "x perhaps x")]
    table = wording.keyword_collocates(spark.createDataFrame(texts, "camp string, content string"), ["perhaps"], least=1)
    assert {(r.camp, r.collocate, r.together, r.near, r.occurrences) for r in table.collect()} == {("a", "one", 1, 1, 1), ("b", "x", 2, 2, 2)}
    ran = table._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "== Final Plan ==" in ran and ran.count("Generate inline") == 2


def test_phrases_stay_within_articles_and_spread_over_outlets(spark):
    texts = [("a", "a1", "red bus"), ("a", "a1", "red bus"), ("a", "a2", "red bus stop"), ("a", "a3", "own words own words"), ("a", "a4", "one"),
             ("b", "b1", "bus red"), ("b", "b1", "blue car")]
    table = spark.createDataFrame(texts, "camp string, outlet string, content string")
    found = {(r.camp, r.phrase): (r.occurrences, r.other_occurrences, r.outlets) for r in wording.camp_phrases(table).collect()}
    # "own words" is one outlet's phrase of three; the outlet with a single word has none and doesn't count.
    assert found == {("a", "red bus"): (3, 0, 2), ("b", "bus red"): (1, 0, 1), ("b", "blue car"): (1, 0, 1)}
    assert wording.camp_phrases(table.where("camp = 'a'")).count() == 0


def test_terms_rise_over_all_earlier_months(spark):
    rows = [("x", ms(2020, 1, 5), "old news"), ("y", ms(2020, 1, 6), "old"), ("x", ms(2020, 2, 1), "new new"), ("y", ms(2020, 2, 29), "new old"),
            ("x", ms(2020, 4, 1), "new alone"), ("y", ms(2020, 4, 1), "new"), ("z", None, "new"), ("z", 5, "new")]
    found = wording.trending_terms(spark.createDataFrame(rows, "outlet string, timestamp bigint, content string")).collect()
    assert {(str(r.month), r["rank"], r.term, r.articles, r.earlier_articles) for r in found} == {
        ("2020-02-01", 1, "new", 2, 0), ("2020-04-01", 1, "new", 2, 2)}


def test_edits_between_versions(spark):
    def row(hour, content, url="u", file="a.json"):
        return file, url, content, NOON + dt.timedelta(hours=hour)

    rows = [row(0, "One two two"), row(1, "one two TWO"), row(2, "two three three"), row(3, "One two two"), row(3, "One two two"),
            row(4, None), row(5, ""), row(0, "same", "v"), row(9, "same", "v"), row(0, "a", None), row(1, "b", None), row(7, "other", file="b.json")]
    schema = "source_file string, url string, content string, scraped_at timestamp"
    want = {(2, 0, 1, (), ()), (3, 1, 2, ("three", "three"), ("one", "two")), (4, 2, 3, ("one", "two"), ("three", "three")),
            (5, 3, 4, (), ("one", "two", "two"))}
    for copies in (1, 3):
        found = edits.article_edits(spark.createDataFrame(rows * copies, schema)).collect()
        assert len(found) == 4 and {(r.version, (r.previous_scraped_at - NOON).seconds // 3600, (r.scraped_at - NOON).seconds // 3600,
                                     tuple(r.added), tuple(r.removed)) for r in found} == want


def test_months_are_utc_in_every_time_zone(spark):
    rows = spark.createDataFrame([("x", "u", ms(2020, 3, 1), "text"), ("x", "v", ms(2020, 3, 31, 23), "text")],
                                 "outlet string, url string, timestamp bigint, content string")
    try:
        for zone in ("America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [(str(r.month), r.articles) for r in quality.articles_per_month(rows).collect()] == [("2020-03-01", 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_stopped_merge_is_completed_by_running_it_again(spark, monkeypatch):
    schema = "source_file string, title string, url string, timestamp bigint, content string, scraped_at timestamp"
    root = fresh_dir(spark, "merge-test")
    first = spark.createDataFrame([("a.json", "t", f"u{n}", 1, "old", NOON) for n in range(6)], schema)
    quality.merge_article_versions(first, root, 1, url_buckets=8)
    corrected = first.where("url = 'u0'")

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(quality, "_latest_from_versions", stop)
        quality.merge_article_versions(corrected, root, 1)
    assert [r.url for r in quality.merge_article_versions(corrected, root, 1).collect()] == ["u0"]


def test_numeric_outlets_stay_text_in_the_stream_store(spark, tmp_path):
    line = ("007.json", '{"url": "u", "content": "text"}', NOON)
    spark.createDataFrame([line], feed_stream.FEED_SCHEMA).write.parquet(f"{tmp_path}/landing")
    feed_stream.streaming_ingest(spark, f"{tmp_path}/landing", f"{tmp_path}/store", f"{tmp_path}/bad", f"{tmp_path}/progress")
    assert [r.outlet for r in feed_stream.read_stream_store(spark, f"{tmp_path}/store").collect()] == ["007"]


def test_tasks_count_a_limited_number_of_phrases(spark, monkeypatch):
    rows = [(camp, f"{camp}{n}", f"one {camp} two {camp} three") for camp in "ab" for n in range(3)]
    articles = spark.createDataFrame(rows, "camp string, outlet string, content string")
    whole = sorted(wording.camp_phrases(articles).collect())
    monkeypatch.setattr(wording, "PHRASES_PER_TASK", 5)
    dealt = wording.camp_phrases(articles)
    # Six articles have four phrases each.
    assert "hashpartitioning(phrase" in (plan := dealt._jdf.queryExecution().executedPlan().toString()) and ", 5), REPARTITION_BY_NUM" in plan
    assert whole and sorted(dealt.collect()) == whole


def test_phrases_are_counted_before_they_are_shuffled(spark, monkeypatch):
    rows = [("a", "a1", "red bus stop red bus"), ("a", "a1", "red bus"), ("a", None, "red bus"), ("a", "a3", "one"), ("b", "b1", "blue car"), ("b", "b1", None)]
    articles = spark.createDataFrame(rows * 20, "camp string, outlet string, content string")
    monkeypatch.setattr(wording, "PHRASES_PER_TASK", 7)
    table = wording.camp_phrases(articles)
    plan = [line.strip(" :+-") for line in table._jdf.queryExecution().executedPlan().toString().splitlines()]
    shuffled = [below for line, below in zip(plan, plan[1:]) if line.startswith("Exchange hashpartitioning(phrase")]
    assert len(shuffled) == 1 and shuffled[0].startswith("HashAggregate")
    # An outlet's articles are counted by several tasks, but it is one outlet; rows without outlet count as one too.
    assert {(r.camp, r.phrase): (r.occurrences, r.outlets) for r in table.collect()} == {
        ("a", "red bus"): (80, 2), ("a", "bus stop"): (20, 1), ("a", "stop red"): (20, 1), ("b", "blue car"): (20, 1)}
