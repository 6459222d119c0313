"""Keyword operators on the small fixture and on invariants of the real tables."""

from pyspark.sql import functions as F

from inkwell.operators import keywords as kw
from inkwell.operators import tokens
from inkwell.plans import common, keyword_jobs

KEYWORDS = ["we", "they", "could", "but", "although"]


def _fixture(spark):
    # Article texts made up for the test.
    rows = [
        ("alpha", "We could win, but they won't."),
        ("alpha", "WE think we could."),
        ("beta", "They said: café prices rose 3.5%"),
        ("beta", ""),
        ("gamma", "Rain expected tomorrow"),
        ("delta", "?!"),
        ("delta", None),
    ]
    return spark.createDataFrame(rows, "outlet string, content string")


def test_keyword_rates_fixture(spark):
    got = {(r.outlet, r.token): (r.occurrences, r.total_tokens, r.rate)
           for r in kw.keyword_rates(_fixture(spark), KEYWORDS).collect()}
    assert got == {
        ("alpha", "but"): (1, 11, 90.909),
        ("alpha", "could"): (2, 11, 181.818),
        ("alpha", "they"): (1, 11, 90.909),
        ("alpha", "we"): (3, 11, 272.727),
        ("beta", "they"): (1, 7, 142.857),
    }


def test_keywords_match_exactly(spark):
    got = kw.keyword_rates(_fixture(spark), ["We", " we", "", "don't"]).collect()
    assert got == []


def test_report_and_profiles(spark):
    report = {r.name: (r.total_tokens, r.tokens) for r in kw.keyword_report(_fixture(spark), KEYWORDS).collect()}
    assert report["alpha"] == (11, {"but": 90.909, "could": 181.818, "they": 90.909, "we": 272.727})
    assert set(report) == {"alpha", "beta"}
    counts = kw.keyword_counts_with_totals(_fixture(spark), KEYWORDS)
    prof = {r.outlet: [(p.token, p.occurrences) for p in r.profile]
            for r in kw.keyword_profiles(counts).collect()}
    assert prof["alpha"] == [("but", 1), ("could", 2), ("they", 1), ("we", 3)]


def test_doubling_rows_keeps_rates(spark):
    df = _fixture(spark)
    once = {(r.outlet, r.token): r.rate for r in kw.keyword_rates(df, KEYWORDS).collect()}
    twice = {(r.outlet, r.token): r.rate for r in kw.keyword_rates(df.unionByName(df), KEYWORDS).collect()}
    assert once == twice


def test_counts_sum_to_totals(spark, sf001):
    arts = common.articles(spark, sf001, ["content"])
    counts = tokens.token_counts(arts).groupBy("outlet").agg(F.sum("occurrences").alias("s"))
    totals = tokens.token_totals(arts)
    joined = counts.join(totals, "outlet")
    assert joined.where(F.col("s") != F.col("total_tokens")).count() == 0
    assert joined.count() == totals.count()


def test_fused_rates_equal_composed_operators(spark, sf001):
    words = common.keywords(spark, sf001, "hedging")
    arts = common.articles(spark, sf001, ["content"])
    fused = kw.keyword_counts_with_totals(arts, words)
    composed = kw.join_totals(kw.filter_keywords(tokens.token_counts(arts), words), tokens.token_totals(arts))
    cols = ["outlet", "token", "occurrences", "total_tokens"]
    assert fused.select(cols).exceptAll(composed.select(cols)).count() == 0
    assert composed.select(cols).exceptAll(fused.select(cols)).count() == 0


def test_article_rates_and_document_frequency(spark):
    df = _fixture(spark).withColumn("url", F.lit("u")).withColumn("scraped_at", F.current_timestamp())
    rows = {(r.outlet, r.token, r.occurrences, r.tokens_in_article)
            for r in kw.article_keyword_rates(df, KEYWORDS).collect()}
    assert ("alpha", "we", 2, 4) in rows and ("alpha", "we", 1, 7) in rows
    dfreq = {(r.outlet, r.token): (r.articles_with, r.articles)
             for r in kw.keyword_document_frequency(_fixture(spark), KEYWORDS).collect()}
    assert dfreq[("alpha", "we")] == (2, 2)
    assert dfreq[("beta", "they")] == (1, 2)


def test_significance_is_symmetric_and_bounded(spark, sf001):
    rows = keyword_jobs.keyword_significance(spark, sf001).collect()
    assert rows
    for r in rows:
        assert 0.0 <= r.p_value <= 1.0
        if r.rate_a == r.rate_b:
            assert abs(r.z) < 1e-12


def test_plan_scans_once_without_python(spark, sf001):
    words = common.keywords(spark, sf001, "hedging")
    plan = kw.keyword_rates(common.articles(spark, sf001, ["content"]), words)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_significance_matches_brute_force(spark, sf001):
    import math

    from tests.compare import duck

    con = duck(sf001)
    counts = con.sql(r"""
        WITH t AS (
          SELECT o.camp, unnest(CASE WHEN a.content IS NULL THEN []::VARCHAR[]
                 ELSE regexp_extract_all(lower(a.content), '[a-z0-9_]+') END) AS token
          FROM articles a JOIN outlets o
            ON regexp_replace(regexp_extract(a.source_file, '([^/]*)$', 1), '\.[^.]*$', '') = o.outlet
          WHERE o.camp IN ('a', 'b'))
        SELECT camp, token, count(*) FROM t GROUP BY ALL""").fetchall()
    totals, hits = {}, {}
    words = set(common.keywords(spark, sf001, "hedging"))
    for camp, token, n in counts:
        totals[camp] = totals.get(camp, 0) + n
        if token in words:
            hits[(camp, token)] = n
    got = {r.token: r for r in keyword_jobs.keyword_significance(spark, sf001).collect()}
    assert set(got) == {t for _, t in hits}
    for token, r in got.items():
        xa, xb = hits.get(("a", token), 0), hits.get(("b", token), 0)
        na, nb = totals["a"], totals["b"]
        p = (xa + xb) / (na + nb)
        z = (xb / nb - xa / na) / math.sqrt(p * (1 - p) * (1 / na + 1 / nb))
        assert math.isclose(r.z, z, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r.p_value, math.erfc(abs(z) / math.sqrt(2)), rel_tol=1e-9, abs_tol=1e-15)
        assert math.isclose(r.rate_a, xa * 1000 / na, rel_tol=1e-12)


def test_significance_when_one_camp_lacks_keywords(spark):
    # Article texts made up for the test.
    rows = [("a", "nothing here at all"), ("a", "still nothing"), ("b", "we could win"), ("b", "we lose")]
    df = spark.createDataFrame(rows, "camp string, content string")
    got = {r.token: r for r in kw.keyword_significance(kw.keyword_entry_counts(df, KEYWORDS, ["camp"])).collect()}
    assert set(got) == {"we", "could"}
    assert got["we"].rate_a == 0.0 and got["we"].rate_b == 2 * 1000 / 5  # camp b has 5 tokens
    assert got["we"].z is not None and 0.0 <= got["we"].p_value <= 1.0
