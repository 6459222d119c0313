"""Keyword jobs: counts, rates, profiles and the keyword report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators import keywords as kw
from inkwell.operators import tokens
from inkwell.operators.cohorts import load_corpus
from inkwell.operators.quality import publication_month
from inkwell.functions.timeparts import epoch_ms_in_range
from inkwell.functions.text import outlet_from_file
from inkwell.plans import common
from inkwell.plans.corpus_jobs import FEED_PARSED_CTE
from inkwell.plans.reference_sql import TAGGED_ARTICLES_CTE as _T
from inkwell.plans.reference_sql import keyword_cte, rate_sql
from inkwell.session import fresh_dir, reliable_checkpoint
from inkwell.sources import store
from inkwell.sources.feed import good_feed_articles
from inkwell.sources.manifest import require_unique_outlets
from inkwell.sources.tables import read_table

DEFAULT_LIST = "hedging"


def filter_keywords(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Token counts per outlet, kept only for the list's keywords."""
    words = common.keywords(spark, tables_dir, list_name)
    counts = tokens.token_counts(common.articles(spark, tables_dir, ["content"]))
    return kw.filter_keywords(counts, words)


def join_totals(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Keyword counts with each outlet's token total; outlets without a match drop out."""
    words = common.keywords(spark, tables_dir, list_name)
    return kw.keyword_counts_with_totals(common.articles(spark, tables_dir, ["content"]), words)


def keyword_profiles(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    words = common.keywords(spark, tables_dir, list_name)
    counts = kw.keyword_counts_with_totals(common.articles(spark, tables_dir, ["content"]), words)
    return kw.keyword_profiles(counts)


def keyword_rates(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Occurrences, token total and rate per 1,000 tokens of each outlet and keyword."""
    words = common.keywords(spark, tables_dir, list_name)
    return kw.keyword_rates(common.articles(spark, tables_dir, ["content"]), words)


def keyword_map(spark: SparkSession, tables_dir: str, list_name: str = "pronouns") -> DataFrame:
    """Report records over every outlet of the articles."""
    words = common.keywords(spark, tables_dir, list_name)
    return kw.keyword_map(kw.keyword_rates(common.articles(spark, tables_dir, ["content"]), words))


def _manifest_articles(spark: SparkSession, tables_dir: str, columns=("content",)) -> DataFrame:
    m = common.manifest(spark, tables_dir)
    require_unique_outlets(m)
    return load_corpus(common.articles(spark, tables_dir, list(columns)), m, check=False)


def keyword_report(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST,
                   folder: str | None = None) -> DataFrame:
    """The keyword report over the manifest's outlets, written as JSON lines and read back.

    The manifest outlets' articles are read in one scan; an outlet listed
    twice stops the job.  The report replaces whatever ``folder`` held.
    """
    words = common.keywords(spark, tables_dir, list_name)
    target = folder or fresh_dir(spark, "keyword-report")
    store.write_report(kw.keyword_report(_manifest_articles(spark, tables_dir), words), target)
    return store.read_report(spark, target)


def write_report(spark: SparkSession, tables_dir: str, folder: str | None = None,
                 list_name: str = DEFAULT_LIST) -> DataFrame:
    """Write the keyword report as JSON lines (replacing the folder) and read it back."""
    return keyword_report(spark, tables_dir, list_name, folder)


def keyword_rates_by_camp(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    words = common.keywords(spark, tables_dir, list_name)
    return kw.keyword_rates(_manifest_articles(spark, tables_dir), words, ["camp"])


def keyword_rates_by_month(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    words = common.keywords(spark, tables_dir, list_name)
    arts = (common.articles(spark, tables_dir, ["timestamp", "content"])
            .where(epoch_ms_in_range("timestamp"))
            .withColumn("month", publication_month()))
    return kw.keyword_rates(arts, words, ["outlet", "month"])


def article_keyword_rates(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    words = common.keywords(spark, tables_dir, list_name)
    return kw.article_keyword_rates(common.articles(spark, tables_dir, ["url", "scraped_at", "content"]), words)


def keyword_document_frequency(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    words = common.keywords(spark, tables_dir, list_name)
    return kw.keyword_document_frequency(common.articles(spark, tables_dir, ["content"]), words)


def keyword_significance(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """z-test per keyword between camps a and b (held-out outlets included)."""
    words = common.keywords(spark, tables_dir, list_name)
    arts = _manifest_articles(spark, tables_dir).where(F.col("camp").isin("a", "b"))
    return kw.keyword_significance(kw.keyword_entry_counts(arts, words, ["camp"]))


def keyword_rate_dispersion(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Mean and spread of per-article keyword rates per outlet, next to the pooled rate."""
    words = common.keywords(spark, tables_dir, list_name)
    return kw.keyword_rate_dispersion(common.articles(spark, tables_dir, ["content"]), words)


def keyword_rate_trend(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Trend of each keyword's monthly rate per camp (manifest outlets, valid publication times)."""
    words = common.keywords(spark, tables_dir, list_name)
    arts = (_manifest_articles(spark, tables_dir, ["timestamp", "content"])
            .where(epoch_ms_in_range("timestamp"))
            .withColumn("month", publication_month()))
    return kw.keyword_rate_trend(arts, words)


def _file_counts(rows: DataFrame, words, files: DataFrame | None = None) -> DataFrame:
    """Keyword counts per source file, with a null-token row holding the file's total.

    Every file in ``files`` gets its total row, even at zero, so its stored
    partition is always rewritten.
    """
    counts = kw.keyword_entry_counts(rows, words, ["source_file"])
    if files is not None:
        # Files named by the upload but without a good line keep a zero total.
        zero = (files.join(counts.select("source_file").distinct(), "source_file", "left_anti")
                .select("source_file", F.lit(None).cast("string").alias("token"),
                        F.lit(0).cast("long").alias("occurrences")))
        counts = counts.unionByName(zero)
    return counts


def _rates_from_file_counts(counts: DataFrame) -> DataFrame:
    by_outlet = (counts.withColumn("outlet", outlet_from_file("source_file"))
                 .groupBy("outlet", "token").agg(F.sum("occurrences").alias("occurrences")))
    totals = by_outlet.where(F.col("token").isNull()).select("outlet", F.col("occurrences").alias("total_tokens"))
    return (by_outlet.where(F.col("token").isNotNull()).join(totals, "outlet")
            .where(F.col("total_tokens") > 0)
            .select("outlet", "token", F.col("occurrences").cast("long"), F.col("total_tokens").cast("long"))
            .withColumn("rate", kw.rate_per_thousand("occurrences", "total_tokens")))


def _store_counts(counts: DataFrame, counts_path: str) -> None:
    (counts.hint("rebalance", F.col("source_file")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(counts_path))


def build_keyword_counts(articles: DataFrame, words, counts_path: str) -> None:
    """Count keywords per source file and store the counts, partitioned by file."""
    _store_counts(_file_counts(articles.select("source_file", "content"), words), counts_path)


def apply_upload(feed: DataFrame, words, counts_path: str) -> None:
    """Recount the files that an upload of feed lines names; the counts of all others stay untouched."""
    new = good_feed_articles(feed).select("source_file", "content")
    _store_counts(_file_counts(new, words, feed.select("source_file").distinct()), counts_path)


def stored_keyword_rates(spark: SparkSession, counts_path: str) -> DataFrame:
    """Keyword rates per outlet, rolled up from the stored counts."""
    return _rates_from_file_counts(
        spark.read.schema("token string, occurrences bigint, source_file string").parquet(counts_path))


def current_keyword_rates(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST,
                          counts_path: str | None = None) -> DataFrame:
    """Keyword rates after the feed upload: stored counts of all articles, with the upload applied to them.

    Later uploads need only :func:`apply_upload` and :func:`stored_keyword_rates`.
    """
    words = common.keywords(spark, tables_dir, list_name)
    target = counts_path or fresh_dir(spark, "keyword-counts")
    build_keyword_counts(read_table(spark, tables_dir, "articles"), words, target)
    apply_upload(common.feed_lines(spark, tables_dir), words, target)
    return stored_keyword_rates(spark, target)


def _outlet_counts(spark: SparkSession, counts_path: str, outlets: DataFrame) -> DataFrame:
    """(outlet, token, occurrences, total_tokens) of ``outlets`` from the stored counts."""
    stored = spark.read.schema("token string, occurrences bigint, source_file string").parquet(counts_path)
    counts = (stored.withColumn("outlet", outlet_from_file("source_file")).join(outlets, "outlet", "left_semi")
              .groupBy("outlet", "token").agg(F.sum("occurrences").alias("occurrences")))
    totals = counts.where(F.col("token").isNull()).select("outlet", F.col("occurrences").alias("total_tokens"))
    return counts.where("token IS NOT NULL AND occurrences > 0").join(totals, "outlet", "full_outer")


def apply_uploads(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST, counts_path: str | None = None) -> DataFrame:
    """Keyword rates of each re-uploaded outlet before and after its upload.

    Every file of the feed is an upload of its own and replaces only its own
    stored counts.  So the counts are right after each one, their order
    doesn't matter, and an upload can be repeated.
    """
    words = common.keywords(spark, tables_dir, list_name)
    target = counts_path or fresh_dir(spark, "keyword-counts")
    feed = common.feed_lines(spark, tables_dir)
    files = feed.select("source_file").distinct()
    outlets = files.select(outlet_from_file("source_file").alias("outlet")).distinct()
    build_keyword_counts(read_table(spark, tables_dir, "articles"), words, target)
    # Replacing counts removes the files that the old ones are read from.
    before = reliable_checkpoint(_outlet_counts(spark, target, outlets))
    for upload in sorted(r.source_file for r in files.collect()):
        apply_upload(feed.where(F.col("source_file") == upload), words, target)
    after = _outlet_counts(spark, target, outlets)
    sides = {"old": before, "new": after}
    counts = [df.where("token IS NOT NULL").select("outlet", "token", F.col("occurrences").alias(f"{side}_occurrences")) for side, df in sides.items()]
    found = counts[0].join(counts[1], ["outlet", "token"], "full_outer")
    for side, df in sides.items():
        found = found.join(df.groupBy("outlet").agg(F.max("total_tokens").alias(f"{side}_total_tokens")), "outlet", "left")
    found = found.fillna(0)
    rates = [kw.rate_per_thousand(f"{side}_occurrences", f"{side}_total_tokens").alias(f"{side}_rate") for side in sides]
    return found.select("outlet", "token", *[f"{side}_{c}" for c in ("occurrences", "total_tokens") for side in sides], *rates)


def current_keyword_report(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST,
                           store_path: str | None = None, report_path: str | None = None) -> DataFrame:
    """The keyword report recomputed from the article store after the feed upload."""
    words = common.keywords(spark, tables_dir, list_name)
    target = store_path or fresh_dir(spark, "article-store")
    arts = read_table(spark, tables_dir, "articles").select("source_file", "title", "url", "timestamp", "content")
    current = store.ingest_corpus(spark, arts, common.feed_lines(spark, tables_dir), target)
    m = common.manifest(spark, tables_dir)
    require_unique_outlets(m)
    listed = load_corpus(current.select("outlet", "content"), m, check=False)
    report = kw.keyword_report(listed, words)
    out = report_path or f"{target}-report"
    store.write_report(report, out)
    return store.read_report(spark, out)


# Reference SQL (DuckDB) for the keyword jobs, with the default lists.

_KW = keyword_cte(DEFAULT_LIST)
_HITS = f"""t AS (SELECT outlet, unnest(tokens) AS token FROM tagged),
tot AS (SELECT outlet, count(*) AS total_tokens FROM t GROUP BY outlet),
c AS (SELECT outlet, token, count(*) AS occurrences FROM t
      WHERE token IN (SELECT keyword FROM kw) GROUP BY outlet, token)"""

FILTER_KEYWORDS_SQL = f"WITH {_T}, {_KW}, {_HITS} SELECT outlet, token, occurrences FROM c"

JOIN_TOTALS_SQL = f"""WITH {_T}, {_KW}, {_HITS}
SELECT c.outlet, c.token, c.occurrences, tot.total_tokens FROM c JOIN tot USING (outlet)"""

KEYWORD_RATES_SQL = f"""WITH {_T}, {_KW}, {_HITS}
SELECT c.outlet, c.token, c.occurrences, tot.total_tokens,
       {rate_sql('c.occurrences', 'tot.total_tokens')} AS rate
FROM c JOIN tot USING (outlet)"""

KEYWORD_PROFILES_SQL = f"""WITH {_T}, {_KW}, {_HITS}
SELECT outlet, list(struct_pack(token := token, occurrences := occurrences) ORDER BY token) AS profile
FROM c GROUP BY outlet"""

KEYWORD_MAP_SQL = f"""WITH {_T}, {keyword_cte('pronouns')}, {_HITS},
r AS (SELECT c.outlet, c.token, tot.total_tokens, {rate_sql('c.occurrences', 'tot.total_tokens')} AS rate
      FROM c JOIN tot USING (outlet))
SELECT outlet AS name, max(total_tokens) AS total_tokens,
       map_from_entries(list(struct_pack(k := token, v := rate) ORDER BY token)) AS tokens
FROM r GROUP BY outlet"""

_LISTED = f"""{_T}, listed AS (SELECT t.* FROM tagged t JOIN outlets o USING (outlet))"""

KEYWORD_REPORT_SQL = f"""WITH {_LISTED}, {_KW},
t AS (SELECT outlet, unnest(tokens) AS token FROM listed),
tot AS (SELECT outlet, count(*) AS total_tokens FROM t GROUP BY outlet),
c AS (SELECT outlet, token, count(*) AS occurrences FROM t
      WHERE token IN (SELECT keyword FROM kw) GROUP BY outlet, token),
r AS (SELECT c.outlet, c.token, tot.total_tokens, {rate_sql('c.occurrences', 'tot.total_tokens')} AS rate
      FROM c JOIN tot USING (outlet))
SELECT outlet AS name, max(total_tokens) AS total_tokens,
       map_from_entries(list(struct_pack(k := token, v := rate) ORDER BY token)) AS tokens
FROM r GROUP BY outlet"""

WRITE_REPORT_SQL = KEYWORD_REPORT_SQL

KEYWORD_RATES_BY_CAMP_SQL = f"""WITH {_T}, {_KW},
t AS (SELECT o.camp, unnest(x.tokens) AS token FROM tagged x JOIN outlets o USING (outlet)),
tot AS (SELECT camp, count(*) AS total_tokens FROM t GROUP BY camp),
c AS (SELECT camp, token, count(*) AS occurrences FROM t
      WHERE token IN (SELECT keyword FROM kw) GROUP BY camp, token)
SELECT c.camp, c.token, c.occurrences, tot.total_tokens,
       {rate_sql('c.occurrences', 'tot.total_tokens')} AS rate
FROM c JOIN tot USING (camp)"""

KEYWORD_RATES_BY_MONTH_SQL = f"""WITH {_T}, {_KW},
t AS (SELECT outlet, CAST(date_trunc('month', make_timestamp(timestamp * 1000)) AS DATE) AS month,
             unnest(tokens) AS token
      FROM tagged WHERE timestamp BETWEEN 946684800000 AND 1893456000000),
tot AS (SELECT outlet, month, count(*) AS total_tokens FROM t GROUP BY outlet, month),
c AS (SELECT outlet, month, token, count(*) AS occurrences FROM t
      WHERE token IN (SELECT keyword FROM kw) GROUP BY outlet, month, token)
SELECT c.outlet, c.month, c.token, c.occurrences, tot.total_tokens,
       {rate_sql('c.occurrences', 'tot.total_tokens')} AS rate
FROM c JOIN tot USING (outlet, month)"""

ARTICLE_KEYWORD_RATES_SQL = f"""WITH {_T}, {_KW},
a AS (SELECT row_number() OVER () AS rid, outlet, url, scraped_at, tokens, len(tokens) AS n FROM tagged),
t AS (SELECT rid, unnest(tokens) AS token FROM a),
c AS (SELECT rid, token, count(*) AS occurrences FROM t
      WHERE token IN (SELECT keyword FROM kw) GROUP BY rid, token)
SELECT a.outlet, a.url, a.scraped_at, c.token, c.occurrences, a.n::BIGINT AS tokens_in_article,
       {rate_sql('c.occurrences', 'a.n')} AS rate
FROM c JOIN a USING (rid)"""

KEYWORD_DOCUMENT_FREQUENCY_SQL = f"""WITH {_T}, {_KW},
a AS (SELECT row_number() OVER () AS rid, outlet, tokens FROM tagged),
n AS (SELECT outlet, count(*) AS articles FROM a GROUP BY outlet),
d AS (SELECT DISTINCT rid, outlet, token FROM (SELECT rid, outlet, unnest(tokens) AS token FROM a)
      WHERE token IN (SELECT keyword FROM kw)),
c AS (SELECT outlet, token, count(*) AS articles_with FROM d GROUP BY outlet, token)
SELECT c.outlet, c.token, c.articles_with, n.articles, c.articles_with / n.articles AS share
FROM c JOIN n USING (outlet)"""

_CURRENT = f"""{FEED_PARSED_CTE},
cur AS (
  SELECT source_file, content FROM articles WHERE source_file NOT IN (SELECT source_file FROM feed_lines)
  UNION ALL SELECT source_file, content FROM good),
tagged AS (
  SELECT regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '\\.[^.]*$', '') AS outlet,
         CASE WHEN content IS NULL THEN []::VARCHAR[]
              ELSE regexp_extract_all(lower(content), '[a-z0-9_]+') END AS tokens
  FROM cur)"""

CURRENT_KEYWORD_RATES_SQL = f"""WITH {_CURRENT}, {_KW}, {_HITS}
SELECT c.outlet, c.token, c.occurrences, tot.total_tokens,
       {rate_sql('c.occurrences', 'tot.total_tokens')} AS rate
FROM c JOIN tot USING (outlet)"""

APPLY_UPLOADS_SQL = f"""WITH {FEED_PARSED_CTE}, {_KW},
f AS (SELECT DISTINCT source_file FROM feed_lines),
r AS (SELECT 'old' AS side, source_file, content FROM articles
      UNION ALL SELECT 'new', source_file, content FROM articles WHERE source_file NOT IN (SELECT source_file FROM f)
      UNION ALL SELECT 'new', source_file, content FROM good),
t AS (SELECT side, regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '\\.[^.]*$', '') AS outlet,
             unnest(regexp_extract_all(lower(content), '[a-z0-9_]+')) AS token FROM r),
u AS (SELECT DISTINCT regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '\\.[^.]*$', '') AS outlet FROM f),
n AS (SELECT outlet, count(*) FILTER (WHERE side = 'old') AS a, count(*) FILTER (WHERE side = 'new') AS b FROM t GROUP BY outlet),
c AS (SELECT outlet, token, count(*) FILTER (WHERE side = 'old') AS x, count(*) FILTER (WHERE side = 'new') AS y
      FROM t WHERE token IN (SELECT keyword FROM kw) GROUP BY outlet, token)
SELECT outlet, token, x AS old_occurrences, y AS new_occurrences, a AS old_total_tokens, b AS new_total_tokens,
       CASE WHEN a > 0 THEN {rate_sql('x', 'a')} END AS old_rate, CASE WHEN b > 0 THEN {rate_sql('y', 'b')} END AS new_rate
FROM c JOIN n USING (outlet) JOIN u USING (outlet)"""

CURRENT_KEYWORD_REPORT_SQL = f"""WITH {_CURRENT}, {_KW},
listed AS (SELECT t.* FROM tagged t JOIN outlets o USING (outlet)),
t AS (SELECT outlet, unnest(tokens) AS token FROM listed),
tot AS (SELECT outlet, count(*) AS total_tokens FROM t GROUP BY outlet),
c AS (SELECT outlet, token, count(*) AS occurrences FROM t
      WHERE token IN (SELECT keyword FROM kw) GROUP BY outlet, token),
r AS (SELECT c.outlet, c.token, tot.total_tokens, {rate_sql('c.occurrences', 'tot.total_tokens')} AS rate
      FROM c JOIN tot USING (outlet))
SELECT outlet AS name, max(total_tokens) AS total_tokens,
       map_from_entries(list(struct_pack(k := token, v := rate) ORDER BY token)) AS tokens
FROM r GROUP BY outlet"""

KEYWORD_RATE_DISPERSION_SQL = f"""WITH {_T}, {_KW},
a AS (SELECT row_number() OVER () AS rid, outlet, tokens, len(tokens) AS n FROM tagged WHERE len(tokens) > 0),
per_outlet AS (SELECT outlet, count(*) AS articles, sum(n) AS total_tokens FROM a GROUP BY outlet),
hits AS (SELECT rid, token, count(*) AS occ FROM (SELECT rid, unnest(tokens) AS token FROM a)
         WHERE token IN (SELECT keyword FROM kw) GROUP BY rid, token),
r AS (SELECT a.outlet, h.token, h.occ, h.occ * 1000.0 / a.n AS rate FROM hits h JOIN a USING (rid)),
g AS (SELECT outlet, token, count(*) AS articles_with, sum(occ) AS occurrences, sum(rate) AS s1,
             sum(rate * rate) AS s2 FROM r GROUP BY outlet, token)
SELECT g.outlet, g.token, p.articles, g.articles_with, g.occurrences::BIGINT AS occurrences,
       g.s1 / p.articles AS mean_rate,
       sqrt(greatest(g.s2 / p.articles - (g.s1 / p.articles) * (g.s1 / p.articles), 0.0)) AS stddev_rate,
       g.occurrences * 1000.0 / p.total_tokens AS pooled_rate
FROM g JOIN per_outlet p USING (outlet)"""

KEYWORD_RATE_TREND_SQL = f"""WITH {_T}, {_KW},
t AS (SELECT o.camp, CAST(date_trunc('month', make_timestamp(x.timestamp * 1000)) AS DATE) AS month,
             unnest(x.tokens) AS token
      FROM tagged x JOIN outlets o USING (outlet)
      WHERE x.timestamp BETWEEN 946684800000 AND 1893456000000),
tot AS (SELECT camp, month, count(*) AS total FROM t GROUP BY camp, month),
c AS (SELECT camp, month, token, count(*) AS occ FROM t WHERE token IN (SELECT keyword FROM kw) GROUP BY ALL),
used AS (SELECT DISTINCT camp, token FROM c),
grid AS (SELECT u.camp, u.token, tot.month, tot.total FROM used u JOIN tot USING (camp)),
pts AS (SELECT g.camp, g.token, (year(g.month) * 12 + month(g.month) - 1)::DOUBLE AS x,
               coalesce(c.occ, 0) * 1000.0 / g.total AS y, c.occ IS NOT NULL AS hit
        FROM grid g LEFT JOIN c USING (camp, token, month))
SELECT camp, token, count(*) AS months, count(*) FILTER (WHERE hit) AS months_with,
       regr_slope(y, x) AS slope,
       CASE WHEN var_pop(y) > 0 AND var_pop(x) > 0 THEN regr_r2(y, x) END AS r2
FROM pts GROUP BY camp, token"""
