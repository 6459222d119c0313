"""What changes in an article between the versions that were scraped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions.text import tokenize

_KEYS = ("source_file", "url")


def article_edits(articles: DataFrame) -> DataFrame:
    """One row per version of an article after its first, with the words added and removed.

    Rows of one file and url are ordered by ``scraped_at``, then content, and a
    different content starts a new version, even if an older text returns.
    Null content counts as empty, rows without url are left out, and copies
    change nothing.  ``added`` and ``removed`` list each token as often as its
    counts in the two versions differ.
    """
    rows = articles.where(F.col("url").isNotNull()).select(*_KEYS, "scraped_at", F.coalesce("content", F.lit("")).alias("content"))
    # Most articles never change; their texts needn't be sorted.
    text = F.md5("content")
    edited = rows.groupBy(*_KEYS).agg(F.min(text).alias("_low"), F.max(text).alias("_high")).where("_low <> _high").select(*_KEYS)
    order = Window.partitionBy(*_KEYS).orderBy("scraped_at", "content")
    starts = (rows.join(edited, list(_KEYS), "left_semi").distinct().withColumn("_before", F.lag("content").over(order))
              .where(F.col("_before").isNull() | (F.col("_before") != F.col("content"))))
    versions = (starts.withColumn("version", F.row_number().over(order)).withColumn("previous_scraped_at", F.lag("scraped_at").over(order))
                .where("version > 1"))

    def counted(content: str, by: int) -> Column:
        return F.transform(tokenize(content), lambda t: F.struct(t.alias("token"), F.lit(by).alias("by")))

    # A row without token keeps versions in which no word changed.
    mark = F.array(F.struct(F.lit(None).cast("string").alias("token"), F.lit(0).alias("by")))
    keys = [*_KEYS, "version", "previous_scraped_at", "scraped_at"]
    changes = (versions.select(*keys, F.inline(F.concat(mark, counted("content", 1), counted("_before", -1))))
               .groupBy(*keys, "token").agg(F.sum("by").cast("int").alias("by")))

    def listed(sign: int) -> Column:
        more = F.when(F.col("token").isNotNull() & (F.col("by") * sign > 0), F.array_repeat("token", F.abs("by")))
        return F.array_sort(F.flatten(F.collect_list(more)))

    return changes.groupBy(*keys).agg(listed(1).alias("added"), listed(-1).alias("removed"))
