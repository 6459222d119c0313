"""Wording jobs: collocates of keywords, phrases of camps, terms of months, edits of articles, matched coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions.text import outlet_from_file
from inkwell.functions.timeparts import epoch_ms_in_range
from inkwell.operators import edits, matching, quality, wording
from inkwell.operators.cohorts import load_corpus
from inkwell.plans import common
from inkwell.plans.corpus_jobs import LATEST_ARTICLE_VERSIONS_SQL
from inkwell.plans.reference_sql import TAGGED_ARTICLES_CTE as _T
from inkwell.plans.reference_sql import hashed_ctes, keyword_cte
from inkwell.sources.manifest import STANCE_CAMPS
from inkwell.sources.tables import read_table

DAY_MS = 86_400_000


def keyword_collocates(spark: SparkSession, tables_dir: str, list_name: str = "hedging") -> DataFrame:
    """Words that each camp puts near each keyword, with how much more often than chance."""
    corpus = load_corpus(common.articles(spark, tables_dir, ["content"]), common.manifest(spark, tables_dir))
    return wording.keyword_collocates(corpus, common.keywords(spark, tables_dir, list_name))


def camp_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-word phrases that set one stance camp apart and that most of its outlets share."""
    listed = common.manifest(spark, tables_dir).where(F.col("camp").isin(*STANCE_CAMPS))
    return wording.camp_phrases(load_corpus(common.articles(spark, tables_dir, ["content"]), listed), STANCE_CAMPS)


def trending_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words whose use rises most in each month over everything published before."""
    return wording.trending_terms(common.articles(spark, tables_dir, ["timestamp", "content"]))


def article_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words added and removed between the scraped versions of each article."""
    return edits.article_edits(common.articles(spark, tables_dir, ["url", "content", "scraped_at"]))


def matched_coverage(spark: SparkSession, tables_dir: str, days: int = 3) -> DataFrame:
    """Each camp a article with the most similar camp b article published at most ``days`` before or after it."""
    current = quality.current_articles(read_table(spark, tables_dir, "articles")).where(epoch_ms_in_range("timestamp"))
    listed = common.manifest(spark, tables_dir).where(F.col("camp").isin(*STANCE_CAMPS))
    articles = load_corpus(current.withColumn("outlet", outlet_from_file("source_file")), listed)
    vectors = matching.tfidf_vectors(articles.select("url", "camp", F.col("timestamp").alias("time"), "content"))
    a, b = (vectors.where(F.col("camp") == camp).select("key", "time", "vector") for camp in STANCE_CAMPS)
    return matching.most_similar(a, b, days * DAY_MS).select(F.col("key").alias("url_a"), F.col("partner").alias("url_b"), "similarity")


# Reference SQL (DuckDB) for the wording jobs.

KEYWORD_COLLOCATES_SQL = f"""WITH {_T}, {keyword_cte('hedging')},
r AS (SELECT row_number() OVER () AS rid, camp, tokens FROM tagged JOIN outlets USING (outlet)),
t AS (SELECT rid, camp, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM r),
m AS (SELECT a.camp, a.token AS keyword, b.token AS collocate, count(*) AS together
      FROM t a JOIN t b ON a.rid = b.rid AND abs(a.place - b.place) BETWEEN 1 AND 5
      WHERE a.token IN (SELECT keyword FROM kw) GROUP BY ALL),
near AS (SELECT camp, keyword, sum(together)::BIGINT AS near FROM m GROUP BY ALL),
c AS (SELECT camp, token AS collocate, count(*) AS occurrences FROM t GROUP BY ALL),
n AS (SELECT camp, count(*) AS total FROM t GROUP BY camp)
SELECT camp, keyword, collocate, together, near, occurrences,
       ln(together::DOUBLE * total / (near::DOUBLE * occurrences)) AS score
FROM m JOIN near USING (camp, keyword) JOIN c USING (camp, collocate) JOIN n USING (camp) WHERE together >= 5"""


def _z_sql(x: str, n: str, y: str, m: str) -> str:
    p = f"(({x} + {y}) / ({n} + {m}))"
    return f"CASE WHEN {x} + {y} = {n} + {m} THEN 0.0 ELSE ({x} / {n} - {y} / {m}) / sqrt({p} * (1 - {p}) * (1 / {n} + 1 / {m})) END"


CAMP_PHRASES_SQL = f"""WITH {_T},
t AS (SELECT camp, outlet, unnest(list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1])) AS phrase
      FROM tagged JOIN outlets USING (outlet) WHERE camp IN ('a', 'b')),
n AS (SELECT camp, count(*) AS total, count(DISTINCT outlet) AS users FROM t GROUP BY camp),
c AS (SELECT camp, phrase, count(*) AS x, count(DISTINCT outlet) AS outlets FROM t GROUP BY ALL),
s AS (SELECT c.*, coalesce(o.x, 0) AS y, 2 * c.outlets >= n.users AS spread, {_z_sql('c.x', 'n.total', 'coalesce(o.x, 0)', 'r.total')} AS z
      FROM c JOIN n USING (camp) JOIN n r ON r.camp <> c.camp LEFT JOIN c o ON o.phrase = c.phrase AND o.camp <> c.camp)
SELECT camp, (row_number() OVER (PARTITION BY camp ORDER BY z DESC, phrase))::INTEGER AS rank, phrase, x AS occurrences,
       y AS other_occurrences, outlets, z FROM s WHERE z > 0 AND spread QUALIFY rank <= 50"""

TRENDING_TERMS_SQL = f"""WITH {_T},
d AS (SELECT row_number() OVER () AS rid, outlet, date_trunc('month', make_timestamp(timestamp * 1000))::DATE AS month, tokens
      FROM tagged WHERE timestamp BETWEEN 946684800000 AND 1893456000000),
n AS (SELECT month, count(*) AS total FROM d GROUP BY month),
c AS (SELECT month, term, count(*) AS x, count(DISTINCT outlet) AS users
      FROM (SELECT month, outlet, unnest(list_distinct(tokens)) AS term FROM d) GROUP BY ALL),
e AS (SELECT c.*, n.total AS n, coalesce((SELECT sum(p.x) FROM c p WHERE p.term = c.term AND p.month < c.month), 0)::BIGINT AS y,
             (SELECT sum(p.total) FROM n p WHERE p.month < c.month)::BIGINT AS m FROM c JOIN n USING (month)),
s AS (SELECT *, {_z_sql('x', 'n', 'y', 'm')} AS z FROM e WHERE m > 0)
SELECT month, (row_number() OVER (PARTITION BY month ORDER BY z DESC, term))::INTEGER AS rank, term, x AS articles, y AS earlier_articles, z
FROM s WHERE z > 0 AND users >= 2 QUALIFY rank <= 20"""

ARTICLE_EDITS_SQL = r"""WITH
r AS (SELECT source_file, url, scraped_at, coalesce(content, '') AS content FROM articles WHERE url IS NOT NULL),
b AS (SELECT *, lag(content) OVER w AS before FROM r WINDOW w AS (PARTITION BY source_file, url ORDER BY scraped_at, content)),
v AS (SELECT *, row_number() OVER w AS version, lag(scraped_at) OVER w AS previous_scraped_at
      FROM b WHERE before IS NULL OR before <> content WINDOW w AS (PARTITION BY source_file, url ORDER BY scraped_at, content)),
t AS (SELECT source_file, url, version, unnest(regexp_extract_all(lower(content), '[a-z0-9_]+')) AS token, 1 AS change FROM v WHERE version > 1
      UNION ALL
      SELECT source_file, url, version, unnest(regexp_extract_all(lower(before), '[a-z0-9_]+')), -1 FROM v WHERE version > 1),
c AS (SELECT source_file, url, version, token, sum(change)::INTEGER AS change FROM t GROUP BY ALL HAVING sum(change) <> 0),
l AS (SELECT source_file, url, version, change > 0 AS more, unnest(list_transform(range(abs(change)), lambda i: token)) AS token FROM c),
s AS (SELECT source_file, url, version, list(token ORDER BY token) FILTER (WHERE more) AS added,
             list(token ORDER BY token) FILTER (WHERE NOT more) AS removed FROM l GROUP BY ALL)
SELECT source_file, url, version::INTEGER AS version, previous_scraped_at, scraped_at,
       coalesce(added, []::VARCHAR[]) AS added, coalesce(removed, []::VARCHAR[]) AS removed
FROM v LEFT JOIN s USING (source_file, url, version) WHERE version > 1"""

MATCHED_COVERAGE_SQL = f"""WITH current AS ({LATEST_ARTICLE_VERSIONS_SQL}), {_T.replace("FROM articles", "FROM current")},
cohort AS (SELECT * FROM tagged JOIN outlets USING (outlet)
           WHERE camp IN ('a', 'b') AND timestamp BETWEEN 946684800000 AND 1893456000000), {hashed_ctes("cohort")},
v AS (SELECT rid, bucket, count * weight AS value FROM tf JOIN weights USING (bucket) WHERE count * weight <> 0),
n AS (SELECT rid, url, camp, timestamp, sqrt(sum(value * value)) AS norm FROM v JOIN rows_ USING (rid) GROUP BY ALL),
p AS (SELECT a.url AS url_a, b.url AS url_b, sum(x.value * y.value) / (a.norm * b.norm) AS similarity
      FROM n a JOIN n b ON a.camp = 'a' AND b.camp = 'b' AND abs(a.timestamp - b.timestamp) <= 259200000
      JOIN v x ON x.rid = a.rid JOIN v y ON y.rid = b.rid AND y.bucket = x.bucket GROUP BY a.url, b.url, a.norm, b.norm),
t AS (SELECT *, max(similarity) OVER (PARTITION BY url_a) AS best FROM p WHERE similarity > 0)
SELECT url_a, min(url_b) AS url_b, arg_min(similarity, url_b) AS similarity FROM t WHERE similarity >= best - 1e-9 GROUP BY url_a"""
