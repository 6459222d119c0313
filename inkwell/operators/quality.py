"""Corpus quality: input rules, duplicates, current versions and profiles.

Inputs are raw article tables (source_file, title, url, timestamp, content,
scraped_at) tagged with ``outlet`` where needed.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions.text import is_blank, tokenize
from inkwell.functions.timeparts import epoch_ms_in_range, epoch_ms_to_timestamp, utc_month

ARTICLE_COLUMNS = ("source_file", "title", "url", "timestamp", "content", "scraped_at")

def rules():
    """Rules an article row must pass: (name, condition under which the row fails)."""
    return (
        ("null_url", F.col("url").isNull()),
        ("blank_content", is_blank(F.col("content"))),
        ("null_timestamp", F.col("timestamp").isNull()),
        ("timestamp_range", F.col("timestamp").isNotNull() & ~epoch_ms_in_range("timestamp")),
        ("scraped_before_published",
         F.col("timestamp").isNotNull() & (F.unix_micros("scraped_at") < F.col("timestamp").cast("decimal(38,0)") * 1000)),
    )


def rule_failures(articles: DataFrame) -> DataFrame:
    """Add ``failed``: the names of the rules each row breaks (empty when clean)."""
    names = [F.when(cond, F.lit(name)) for name, cond in rules()]
    return articles.withColumn("failed", F.filter(F.array(*names), lambda x: x.isNotNull()))


def validate_articles(articles: DataFrame) -> DataFrame:
    """One row per broken rule per article row."""
    return (rule_failures(articles)
            .select(F.explode("failed").alias("rule"), "source_file", "url", "timestamp", "scraped_at"))


def write_validated(articles: DataFrame, folder: str) -> DataFrame:
    """Write rows to ``outcome=clean`` or ``outcome=quarantine`` in ``folder``, in one pass over them.

    Returns the written rows with ``failed`` and ``outcome``.
    """
    outcome = F.when(F.size("failed") == 0, "clean").otherwise("quarantine")
    tagged = rule_failures(articles).withColumn("outcome", outcome)
    tagged.write.mode("overwrite").partitionBy("outcome").parquet(folder)
    return articles.sparkSession.read.schema(tagged.schema).parquet(folder)


def row_key():
    """A 32-byte SHA-256 key of all article columns; equal rows (nulls included) share it."""
    # JSON would cut the scrape time to milliseconds.
    columns = [F.unix_micros(c).alias(c) if c == "scraped_at" else F.col(c) for c in ARTICLE_COLUMNS]
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def duplicate_report(articles: DataFrame) -> DataFrame:
    """Per outlet: rows, distinct rows, exact copies, urls and multi-version urls.

    Rows are first grouped by a SHA-256 key of all six columns (copies
    collapse), so only (outlet, url, key, count) is shuffled, never the text;
    then per (outlet, url), then per outlet.
    """
    distinct_rows = (articles.groupBy("outlet", "url", row_key().alias("_key"))
                     .agg(F.count("*").alias("n")))
    per_url = (distinct_rows.groupBy("outlet", "url")
               .agg(F.count("*").alias("versions"), F.sum("n").alias("rows")))
    return (per_url.groupBy("outlet")
            .agg(F.sum("rows").cast("long").alias("rows"),
                 F.sum("versions").cast("long").alias("distinct_rows"),
                 F.count("url").alias("urls"),
                 F.count(F.when(F.col("url").isNotNull() & (F.col("versions") >= 2), 1)).alias("multi_version_urls"),
                 F.sum(F.when(F.col("url").isNull(), F.col("rows")).otherwise(0)).cast("long").alias("null_urls"))
            .withColumn("copies", F.col("rows") - F.col("distinct_rows"))
            .select("outlet", "rows", "distinct_rows", "copies", "urls", "multi_version_urls", "null_urls"))


def current_articles(articles: DataFrame, keep=()) -> DataFrame:
    """The latest row of each url; of rows scraped at the same time, the greatest.

    Every task sends at most one row per url, and the text is shuffled once.
    """
    order = ("scraped_at", "content", "title", "timestamp", "source_file")
    return (articles.where(F.col("url").isNotNull()).groupBy(*keep, "url").agg(F.max(F.struct(*order)).alias("_row"))
            .select("url", *[F.col(f"_row.{c}").alias(c) for c in ARTICLE_COLUMNS if c != "url"], *keep))


def latest_article_versions(articles: DataFrame) -> DataFrame:
    """One current row per url, with its number of versions and copies."""
    return _latest_from_versions(articles.where(F.col("url").isNotNull()).withColumn("n", F.lit(1)))


def _versions_path(root: str) -> str:
    return f"{root.rstrip('/')}/versions"


def _current_path(root: str) -> str:
    return f"{root.rstrip('/')}/current"


def _bucket_count(spark, table_root: str, wanted: int) -> int:
    """The table's number of url buckets: fixed when the table is created, and stored with it."""
    path = f"{table_root.rstrip('/')}/layout"
    try:
        return spark.read.schema("url_buckets int").parquet(path).first().url_buckets
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    spark.range(1).select(F.lit(wanted).alias("url_buckets")).write.parquet(path)
    return wanted


def _stored_buckets(spark, table_root: str, batch_id: int) -> list[int]:
    """The url buckets that a stored batch has rows in; none if it was never stored.

    Each has a folder of its own, so the names of the files tell them and no row is read.
    """
    try:
        files = spark.read.schema("url string").parquet(f"{_versions_path(table_root)}/batch={batch_id}").inputFiles()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted({int(re.search(r"/url_bucket=(\d+)/[^/]+$", f)[1]) for f in files})


def _pending_buckets(spark, path: str, batch_id: int) -> list[int]:
    """The url buckets noted for a batch whose merge may have been stopped."""
    try:
        rows = spark.read.parquet(path).where(F.col("batch") == batch_id).select("url_bucket").distinct().collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [r.url_bucket for r in rows]


def _note_buckets(spark, path: str, batch_id: int, buckets: list[int]) -> None:
    spark.createDataFrame([(b,) for b in buckets], "url_bucket int").write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def merge_article_versions(articles: DataFrame, table_root: str, batch_id: int,
                           url_buckets: int = 64) -> DataFrame:
    """Merge a batch of article rows into the stored current-articles table.

    Urls are spread over hash buckets; ``url_buckets`` counts only when the
    table is created.  The batch's rows replace its folder under
    ``<root>/versions``, so a corrected batch leaves nothing of the earlier
    one.  Then every bucket that the batch touches, or touched before, is rebuilt in ``<root>/current`` (one row per url, see
    :func:`latest_article_versions`).  Rows are gathered by bucket before they
    are written, so a bucket has few files.

    The buckets touched before are noted in ``<root>/pending`` first, so a merge
    that was stopped at any point is completed by running it again.
    """
    spark = articles.sparkSession
    n = _bucket_count(spark, table_root, url_buckets)
    bucket = F.pmod(F.xxhash64("url"), F.lit(n)).cast("int")
    pending = f"{table_root.rstrip('/')}/pending"
    before = sorted({*_stored_buckets(spark, table_root, batch_id), *_pending_buckets(spark, pending, batch_id)})
    _note_buckets(spark, pending, batch_id, before)
    rows = articles.where(F.col("url").isNotNull()).select(bucket.alias("url_bucket"), *ARTICLE_COLUMNS, F.lit(1).cast("long").alias("n"))
    (rows.hint("rebalance", F.col("url_bucket")).write.mode("overwrite").option("compression", "zstd")
     .partitionBy("url_bucket").parquet(f"{_versions_path(table_root)}/batch={batch_id}"))
    touched = sorted({*before, *_stored_buckets(spark, table_root, batch_id)})
    stored = spark.read.parquet(_versions_path(table_root)).where(F.col("url_bucket").isin(touched))
    rebuilt = _latest_from_versions(stored, ["url_bucket"])
    # A row without url makes sure that a bucket left without rows is overwritten too.
    marks = spark.range(1).select(F.explode(F.array(*[F.lit(b) for b in touched]).cast("array<int>")).alias("url_bucket"))
    (rebuilt.unionByName(marks, allowMissingColumns=True).hint("rebalance", F.col("url_bucket"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy("url_bucket").parquet(_current_path(table_root)))
    _note_buckets(spark, pending, batch_id, [])
    return spark.read.parquet(_current_path(table_root)).where(F.col("url").isNotNull()).drop("url_bucket")


def _latest_from_versions(versions: DataFrame, keep=()) -> DataFrame:
    """Current rows and counts of ``versions``, which may repeat; each row stands for ``n`` copies.

    Versions are told apart by a key, so counting them shuffles no text.
    """
    groups = [*keep, "url"]
    counts = (versions.groupBy(*groups, row_key().alias("_key")).agg(F.sum("n").alias("n"))
              .groupBy(*groups).agg(F.count("*").alias("versions"), F.sum("n").cast("long").alias("copies")))
    return current_articles(versions, keep).join(counts, groups).select("url", *[c for c in ARTICLE_COLUMNS if c != "url"], "versions", "copies", *keep)


def corpus_profile(articles: DataFrame, manifest: DataFrame) -> DataFrame:
    """One summary row per outlet of the articles or the manifest."""
    ts_ok = epoch_ms_in_range("timestamp")
    stats = (articles.groupBy("outlet")
             .agg(F.count("*").alias("articles"),
                  F.count_if(is_blank(F.col("content"))).alias("blank_content"),
                  F.sum(F.size(tokenize("content"))).cast("long").alias("total_tokens"),
                  F.min(F.when(ts_ok, F.col("timestamp"))).alias("_first"),
                  F.max(F.when(ts_ok, F.col("timestamp"))).alias("_last")))
    camps = manifest.groupBy("outlet").agg(F.min("camp").alias("camp"))
    return (stats.join(camps, "outlet", "full_outer")
            .select("outlet", "camp",
                    F.coalesce("articles", F.lit(0)).cast("long").alias("articles"),
                    F.coalesce("blank_content", F.lit(0)).cast("long").alias("blank_content"),
                    F.coalesce("total_tokens", F.lit(0)).cast("long").alias("total_tokens"),
                    F.when(F.col("articles") > 0, F.col("total_tokens") / F.col("articles")).alias("mean_tokens"),
                    epoch_ms_to_timestamp("_first").alias("first_published"),
                    epoch_ms_to_timestamp("_last").alias("last_published")))


def publication_month(ts_col: str = "timestamp"):
    """First day of the UTC month of an epoch-millisecond column."""
    return utc_month(ts_col)


def articles_per_month(articles: DataFrame) -> DataFrame:
    """Articles and distinct urls per outlet and publication month."""
    return (articles.where(epoch_ms_in_range("timestamp"))
            .groupBy("outlet", publication_month().alias("month"))
            .agg(F.count("*").alias("articles"), F.count_distinct("url").alias("distinct_urls")))


def late_articles(articles: DataFrame, days: int = 7) -> DataFrame:
    """Rows scraped more than ``days`` after publication, with the delay in days."""
    published = epoch_ms_to_timestamp("timestamp")
    delay_s = F.unix_micros(F.col("scraped_at")) - F.col("timestamp") * F.lit(1000)
    return (articles.where(epoch_ms_in_range("timestamp"))
            .where(delay_s > F.lit(days * 86400 * 1_000_000))
            .select("outlet", "url", published.alias("published"), "scraped_at",
                    (delay_s / F.lit(86400.0 * 1_000_000)).alias("delay_days")))
