"""Jobs over the corpus itself: loading, tokens, quality and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions.text import tokenize
from inkwell.operators import cohorts, quality, tokens
from inkwell.plans import common
from inkwell.plans.reference_sql import TAGGED_ARTICLES_CTE as _T
from inkwell.plans.reference_sql import split_bucket_sql as _bucket
from inkwell.session import fresh_dir
from inkwell.sources import feed, manifest as manifests, store
from inkwell.sources.articles import load_json_files
from inkwell.sources.tables import read_table


def tag_outlet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every article row with the outlet named after its file."""
    return common.articles(spark, tables_dir, ["url", "scraped_at"]).select(
        "outlet", "source_file", "url", "scraped_at")


def tokenize_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every article row's ordered lower-case ASCII tokens."""
    return common.articles(spark, tables_dir, ["url", "scraped_at", "content"]).select(
        "url", "scraped_at", tokenize("content").alias("tokens"))


def explode_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence with its outlet."""
    return tokens.explode_tokens(common.articles(spark, tables_dir, ["content"]))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every token in every outlet."""
    return tokens.token_counts(common.articles(spark, tables_dir, ["content"]))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token total and article rows of each outlet with tokens."""
    return tokens.token_totals(common.articles(spark, tables_dir, ["content"]))


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokens.vocabulary_size(common.articles(spark, tables_dir, ["content"]))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokens.approx_vocabulary_size(common.articles(spark, tables_dir, ["content"]))


def top_tokens(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return tokens.top_tokens(common.articles(spark, tables_dir, ["content"]), k)


def approx_top_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokens.approx_top_tokens(common.articles(spark, tables_dir, ["content"]))


def article_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokens.article_length_quantiles(common.articles(spark, tables_dir, ["content"]))


def approx_article_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokens.approx_article_length_quantiles(common.articles(spark, tables_dir, ["content"]))


def distinctive_tokens(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    return tokens.distinctive_tokens(common.articles(spark, tables_dir, ["content"]), k)


def validate_articles(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Rule violations of article rows, one row per row and rule.

    Passing rows are written to the clean part of ``folder`` and failing rows,
    with the rules they break, to its quarantine part; the violations are read
    back from there.
    """
    rows = read_table(spark, tables_dir, "articles").select(*common.ARTICLE_FIELDS)
    written = quality.write_validated(rows, folder or fresh_dir(spark, "validated-articles"))
    return (written.where(F.col("outcome") == "quarantine")
            .select(F.explode("failed").alias("rule"), "source_file", "url", "timestamp", "scraped_at"))


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_report(common.articles(spark, tables_dir))


def latest_article_versions(spark: SparkSession, tables_dir: str, table_root: str | None = None,
                            batch_id: int = 1) -> DataFrame:
    """One current row per url, merged into a stored current-articles table.

    A new table gets as many url buckets as the session has shuffle partitions.
    """
    root = table_root or fresh_dir(spark, "current-articles")
    arts = read_table(spark, tables_dir, "articles").select(*common.ARTICLE_FIELDS)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return quality.merge_article_versions(arts, root, batch_id, url_buckets=buckets)


def corpus_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.corpus_profile(common.articles(spark, tables_dir, ["timestamp", "content"]),
                                  common.manifest(spark, tables_dir))


def articles_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.articles_per_month(common.articles(spark, tables_dir, ["url", "timestamp"]))


def late_articles(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    return quality.late_articles(common.articles(spark, tables_dir, ["url", "timestamp", "scraped_at"]), days)


def validate_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings about the manifest against the uploaded files."""
    return manifests.validate_manifest(common.manifest(spark, tables_dir),
                                       common.articles(spark, tables_dir, []))


def holdout_outlets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifests.holdout_outlets(common.manifest(spark, tables_dir))


def load_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles of every manifest outlet, tagged with camp and position."""
    arts = common.articles(spark, tables_dir, ["title", "url", "timestamp", "content"])
    return cohorts.load_corpus(arts, common.manifest(spark, tables_dir)).select(
        "outlet", "camp", "position", "title", "url", "timestamp", "content")


def label_by_camp(spark: SparkSession, tables_dir: str, negative: str = "a", positive: str = "b") -> DataFrame:
    arts = common.articles(spark, tables_dir, ["url"])
    return cohorts.label_by_camp(arts, common.manifest(spark, tables_dir), negative, positive).select(
        "outlet", "url", "camp", "label")


def split_train_test(spark: SparkSession, tables_dir: str, seed: int = 100, share: float = 0.7) -> DataFrame:
    arts = common.articles(spark, tables_dir, ["url", "scraped_at"])
    return cohorts.split_train_test(arts, "url", seed, share).select("url", "scraped_at", "bucket", "side")


def rebalance_corpus(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """The article rows over ``n`` partitions (default: one per source file)."""
    arts = read_table(spark, tables_dir, "articles")
    if n is None:
        n = arts.select("source_file").distinct().count()
    return cohorts.rebalance_corpus(arts, max(int(n), 1)).select(*common.ARTICLE_FIELDS)


def union_corpora(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Camp cohorts labelled 0 (a), 1 (b) and 2 (neutral), united by column name."""
    arts = common.articles(spark, tables_dir, ["url", "content"])
    m = common.manifest(spark, tables_dir)
    frames = []
    order = [["outlet", "url", "content", "label"], ["label", "content", "url", "outlet"],
             ["content", "outlet", "label", "url"]]
    for (camp, label), cols in zip((("a", 0), ("b", 1), ("neutral", 2)), order):
        part = arts.join(m.where(F.col("camp") == camp).select("outlet"), "outlet")
        frames.append(part.withColumn("label", F.lit(label)).select(*cols))
    return cohorts.union_corpora(frames)


def cohort_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_sizes(common.articles(spark, tables_dir, ["url"]), common.manifest(spark, tables_dir))


def read_articles(spark: SparkSession, tables_dir: str, mode: str = "lenient") -> DataFrame:
    """Feed lines parsed under the article schema; rejected lines kept in ``bad``."""
    return feed.read_articles(common.feed_lines(spark, tables_dir), mode)


def feed_quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_quarantine_summary(common.feed_lines(spark, tables_dir))


def ingest_corpus(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Both uploads stored as one outlet-partitioned table, read back."""
    target = store_path or fresh_dir(spark, "article-store")
    arts = read_table(spark, tables_dir, "articles").select(
        "source_file", "title", "url", "timestamp", "content")
    return store.ingest_corpus(spark, arts, common.feed_lines(spark, tables_dir), target,
                               quarantine=f"{target}/quarantine")


def load_json_folder(spark: SparkSession, folder: str, mode: str = "FAILFAST") -> DataFrame:
    """Articles read from a folder of JSON-lines files, one file per outlet."""
    return load_json_files(spark, folder, mode)


# Reference SQL (DuckDB) for the jobs above whose result SQL can state.

TAG_OUTLET_SQL = f"WITH {_T} SELECT outlet, source_file, url, scraped_at FROM tagged"

TOKENIZE_SQL = f"WITH {_T} SELECT url, scraped_at, tokens FROM tagged"

EXPLODE_TOKENS_SQL = f"WITH {_T} SELECT outlet, unnest(tokens) AS token FROM tagged"

TOKEN_COUNTS_SQL = f"""WITH {_T}, t AS (SELECT outlet, unnest(tokens) AS token FROM tagged)
SELECT outlet, token, count(*) AS occurrences FROM t GROUP BY outlet, token"""

TOKEN_TOTALS_SQL = f"""WITH {_T}
SELECT outlet, sum(len(tokens))::BIGINT AS total_tokens, count(*) AS articles
FROM tagged GROUP BY outlet HAVING sum(len(tokens)) > 0"""

VOCABULARY_SIZE_SQL = f"""WITH {_T}, t AS (SELECT outlet, unnest(tokens) AS token FROM tagged)
SELECT outlet, count(DISTINCT token) AS distinct_tokens, count(*) AS total_tokens,
       count(DISTINCT token) / count(*) AS type_token_ratio
FROM t GROUP BY outlet"""

TOP_TOKENS_SQL = f"""WITH {_T}, t AS (SELECT outlet, unnest(tokens) AS token FROM tagged),
c AS (SELECT outlet, token, count(*) AS occurrences FROM t GROUP BY outlet, token),
r AS (SELECT *, row_number() OVER (PARTITION BY outlet ORDER BY occurrences DESC, token) AS rank,
             sum(occurrences) OVER (PARTITION BY outlet) AS total FROM c)
SELECT outlet, CAST(rank AS INTEGER) AS rank, token, occurrences, occurrences / total AS share
FROM r WHERE rank <= 20"""

ARTICLE_LENGTH_QUANTILES_SQL = f"""WITH {_T}, l AS (SELECT outlet, len(tokens)::BIGINT AS length FROM tagged),
r AS (SELECT outlet, length, row_number() OVER (PARTITION BY outlet ORDER BY length) AS rn,
             count(*) OVER (PARTITION BY outlet) AS n FROM l)
SELECT outlet, max(n) AS articles,
       min(length) FILTER (WHERE rn * 100 >= n * 50) AS p50,
       min(length) FILTER (WHERE rn * 100 >= n * 90) AS p90,
       min(length) FILTER (WHERE rn * 100 >= n * 99) AS p99,
       max(length) AS max_tokens
FROM r GROUP BY outlet"""

DISTINCTIVE_TOKENS_SQL = f"""WITH {_T}, t AS (SELECT outlet, unnest(tokens) AS token FROM tagged),
c AS (SELECT outlet, token, count(*) AS a FROM t GROUP BY outlet, token),
s AS (SELECT *, sum(a) OVER (PARTITION BY outlet) AS n, sum(a) OVER (PARTITION BY token) AS ta,
             sum(a) OVER () AS g FROM c),
sc AS (SELECT outlet, token, a,
              ln((a + 0.5) / (n - a + 0.5)) - ln((ta - a + 0.5) / ((g - n) - (ta - a) + 0.5)) AS score
       FROM s WHERE a >= 5),
r AS (SELECT *, row_number() OVER (PARTITION BY outlet ORDER BY score DESC, token) AS rank FROM sc)
SELECT outlet, CAST(rank AS INTEGER) AS rank, token, a AS occurrences, score FROM r WHERE rank <= 15"""

VALIDATE_ARTICLES_SQL = """
SELECT 'null_url' AS rule, source_file, url, timestamp, scraped_at FROM articles WHERE url IS NULL
UNION ALL
SELECT 'blank_content', source_file, url, timestamp, scraped_at FROM articles
 WHERE content IS NULL OR regexp_matches(content, '^\\s*$')
UNION ALL
SELECT 'null_timestamp', source_file, url, timestamp, scraped_at FROM articles WHERE timestamp IS NULL
UNION ALL
SELECT 'timestamp_range', source_file, url, timestamp, scraped_at FROM articles
 WHERE timestamp IS NOT NULL AND (timestamp < 946684800000 OR timestamp > 1893456000000)
UNION ALL
SELECT 'scraped_before_published', source_file, url, timestamp, scraped_at FROM articles
 WHERE timestamp IS NOT NULL AND epoch_us(scraped_at) < timestamp * 1000"""

DUPLICATE_REPORT_SQL = f"""WITH {_T},
d AS (SELECT outlet, source_file, title, url, timestamp, content, scraped_at, count(*) AS n
      FROM tagged GROUP BY ALL),
u AS (SELECT outlet, url, count(*) AS versions, sum(n) AS rows FROM d GROUP BY outlet, url)
SELECT outlet, sum(rows)::BIGINT AS rows, sum(versions)::BIGINT AS distinct_rows,
       (sum(rows) - sum(versions))::BIGINT AS copies, count(url) AS urls,
       count(*) FILTER (WHERE url IS NOT NULL AND versions >= 2) AS multi_version_urls,
       coalesce(sum(rows) FILTER (WHERE url IS NULL), 0)::BIGINT AS null_urls
FROM u GROUP BY outlet"""

LATEST_ARTICLE_VERSIONS_SQL = """WITH d AS (
  SELECT source_file, title, url, timestamp, content, scraped_at, count(*) AS n
  FROM articles WHERE url IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY scraped_at DESC NULLS LAST,
             content DESC NULLS LAST, title DESC NULLS LAST, timestamp DESC NULLS LAST,
             source_file DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY url) AS versions, sum(n) OVER (PARTITION BY url) AS copies FROM d)
SELECT url, source_file, title, timestamp, content, scraped_at, versions, copies::BIGINT AS copies
FROM r WHERE rn = 1"""

CORPUS_PROFILE_SQL = f"""WITH {_T},
s AS (SELECT outlet, count(*) AS articles,
             count(*) FILTER (WHERE content IS NULL OR regexp_matches(content, '^\\s*$')) AS blank_content,
             sum(len(tokens))::BIGINT AS total_tokens,
             min(timestamp) FILTER (WHERE timestamp BETWEEN 946684800000 AND 1893456000000) AS f,
             max(timestamp) FILTER (WHERE timestamp BETWEEN 946684800000 AND 1893456000000) AS l
      FROM tagged GROUP BY outlet),
c AS (SELECT outlet, min(camp) AS camp FROM outlets GROUP BY outlet),
o AS (SELECT outlet FROM s UNION SELECT outlet FROM c)
SELECT o.outlet, c.camp, coalesce(s.articles, 0) AS articles, coalesce(s.blank_content, 0) AS blank_content,
       coalesce(s.total_tokens, 0)::BIGINT AS total_tokens,
       CASE WHEN s.articles > 0 THEN s.total_tokens / s.articles END AS mean_tokens,
       make_timestamp(s.f * 1000) AS first_published, make_timestamp(s.l * 1000) AS last_published
FROM o LEFT JOIN c USING (outlet) LEFT JOIN s USING (outlet)"""

ARTICLES_PER_MONTH_SQL = f"""WITH {_T}
SELECT outlet, CAST(date_trunc('month', make_timestamp(timestamp * 1000)) AS DATE) AS month,
       count(*) AS articles, count(DISTINCT url) AS distinct_urls
FROM tagged WHERE timestamp BETWEEN 946684800000 AND 1893456000000 GROUP BY ALL"""

LATE_ARTICLES_SQL = f"""WITH {_T}
SELECT outlet, url, make_timestamp(timestamp * 1000) AS published, scraped_at,
       (epoch_us(scraped_at) - timestamp * 1000) / 86400000000.0 AS delay_days
FROM tagged WHERE timestamp BETWEEN 946684800000 AND 1893456000000
  AND epoch_us(scraped_at) - timestamp * 1000 > 604800000000"""

VALIDATE_MANIFEST_SQL = f"""WITH {_T},
c AS (SELECT outlet, count(*) AS rows FROM tagged GROUP BY outlet),
l AS (SELECT outlet, count(*) AS listings FROM outlets GROUP BY outlet),
camps AS (SELECT * FROM (VALUES ('a'), ('b')) v(camp)),
pc AS (SELECT camp, count(DISTINCT outlet) AS n FROM outlets GROUP BY camp)
SELECT 'duplicate_outlet' AS "check", l.outlet, NULL::VARCHAR AS detail, coalesce(c.rows, 0)::BIGINT AS rows
  FROM l LEFT JOIN c USING (outlet) WHERE l.listings > 1
UNION ALL
SELECT 'small_stance_camp', NULL, camps.camp, NULL::BIGINT FROM camps LEFT JOIN pc USING (camp)
 WHERE coalesce(pc.n, 0) < 2
UNION ALL
SELECT 'no_articles', l.outlet, NULL, 0 FROM l WHERE l.outlet NOT IN (SELECT outlet FROM c)
UNION ALL
SELECT 'unlisted_file', c.outlet, NULL, c.rows FROM c WHERE c.outlet NOT IN (SELECT outlet FROM l)"""

HOLDOUT_OUTLETS_SQL = """
SELECT outlet, camp, position,
       camp IN ('a', 'b') AND position = max(position) OVER (PARTITION BY camp) AS held_out
FROM outlets"""

LOAD_CORPUS_SQL = f"""WITH {_T}
SELECT t.outlet, o.camp, o.position, t.title, t.url, t.timestamp, t.content
FROM tagged t JOIN outlets o USING (outlet)"""

LABEL_BY_CAMP_SQL = f"""WITH {_T}
SELECT t.outlet, t.url, o.camp, CASE WHEN o.camp = 'b' THEN 1.0 ELSE 0.0 END AS label
FROM tagged t JOIN outlets o USING (outlet) WHERE o.camp IN ('a', 'b')"""

SPLIT_TRAIN_TEST_SQL = f"""
SELECT url, scraped_at, {_bucket('url')} AS bucket,
       CASE WHEN url IS NULL OR {_bucket('url')} < 7000 THEN 'train' ELSE 'test' END AS side
FROM articles"""

REBALANCE_CORPUS_SQL = "SELECT source_file, title, url, timestamp, content, scraped_at FROM articles"

UNION_CORPORA_SQL = f"""WITH {_T}
SELECT t.outlet, t.url, t.content,
       CAST(CASE o.camp WHEN 'a' THEN 0 WHEN 'b' THEN 1 ELSE 2 END AS INTEGER) AS label
FROM tagged t JOIN outlets o USING (outlet) WHERE o.camp IN ('a', 'b', 'neutral')"""

COHORT_SIZES_SQL = f"""WITH {_T},
m AS (SELECT outlet, camp,
             camp IN ('a', 'b') AND position = max(position) OVER (PARTITION BY camp) AS held_out FROM outlets),
j AS (SELECT t.outlet, m.camp, m.held_out,
             CASE WHEN t.url IS NULL OR {_bucket('t.url')} < 7000 THEN 'training_set' ELSE 'test_set' END AS side
      FROM tagged t JOIN m USING (outlet)),
rows AS (
  SELECT 'stance' AS task, CASE WHEN held_out THEN 'additional_test_set' ELSE side END AS split,
         CASE WHEN camp = 'b' THEN 1.0 ELSE 0.0 END AS label, outlet
  FROM j WHERE camp IN ('a', 'b')
  UNION ALL
  SELECT 'topic', side, CASE WHEN camp = 'neutral' THEN 0.0 ELSE 1.0 END, outlet
  FROM j WHERE camp = 'neutral' OR (camp IN ('a', 'b') AND NOT held_out))
SELECT task, split, label, count(*) AS rows, count(DISTINCT outlet) AS outlets FROM rows GROUP BY ALL"""

# Feed lines: why a line is rejected (null for a good line).
_FEED_REASON = r"""CASE WHEN regexp_matches(line, '^\s*$') THEN 'blank'
         WHEN NOT json_valid(line) THEN 'not_json'
         WHEN json_type(line) <> 'OBJECT' THEN 'not_object'
         WHEN coalesce(json_type(line, '$.title'), 'NULL') NOT IN ('VARCHAR', 'NULL')
           OR coalesce(json_type(line, '$.url'), 'NULL') NOT IN ('VARCHAR', 'NULL')
           OR coalesce(json_type(line, '$.content'), 'NULL') NOT IN ('VARCHAR', 'NULL')
           OR coalesce(json_type(line, '$.timestamp'), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
           OR (json_type(line, '$.timestamp') = 'UBIGINT'
               AND TRY_CAST(json_extract_string(line, '$.timestamp') AS BIGINT) IS NULL) THEN 'bad_type'
    END"""

FEED_PARSED_CTE = f"""parsed AS (
  SELECT *, {_FEED_REASON} AS reason FROM feed_lines),
good AS (
  SELECT source_file, received_at,
         json_extract_string(line, '$.title') AS title, json_extract_string(line, '$.url') AS url,
         CAST(json_extract(line, '$.timestamp') AS BIGINT) AS timestamp,
         json_extract_string(line, '$.content') AS content
  FROM parsed WHERE reason IS NULL)"""

READ_ARTICLES_SQL = f"""WITH {FEED_PARSED_CTE}
SELECT source_file, received_at, title, url, timestamp, content, NULL::VARCHAR AS bad FROM good
UNION ALL
SELECT source_file, received_at, NULL, NULL, NULL, NULL, line FROM parsed WHERE reason IS NOT NULL"""

FEED_QUARANTINE_SUMMARY_SQL = f"""WITH {FEED_PARSED_CTE}
SELECT source_file, reason, count(*) AS lines, min(received_at) AS first_received
FROM parsed WHERE reason IS NOT NULL GROUP BY ALL"""

INGEST_CORPUS_SQL = f"""WITH {FEED_PARSED_CTE},
rows AS (
  SELECT source_file, title, url, timestamp, content, 1 AS upload FROM articles
   WHERE source_file NOT IN (SELECT source_file FROM feed_lines)
  UNION ALL
  SELECT source_file, title, url, timestamp, content, 2 FROM good)
SELECT regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '\\.[^.]*$', '') AS outlet,
       source_file, title, url, timestamp, content, CAST(upload AS INTEGER) AS upload FROM rows"""
