"""Cohorts for classification: labels by camp, held-out outlets, stable splits.

A cohort is a table of articles with ``outlet``, ``camp`` and a double
``label``.  The manifest joins without hints: Spark broadcasts it as long as its
measured size allows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions.split import split_bucket, split_side
from inkwell.sources.manifest import (
    NEUTRAL_CAMP,
    STANCE_CAMPS,
    holdout_outlets,
    require_unique_outlets,
)

TRAIN, TEST, HELD_OUT = "training_set", "test_set", "additional_test_set"


def load_corpus(articles: DataFrame, manifest: DataFrame, check: bool = True) -> DataFrame:
    """Articles of manifest outlets, tagged with camp and position.

    ``articles`` needs an ``outlet`` column.  Raises when an outlet is listed twice.
    """
    if check:
        require_unique_outlets(manifest)
    m = manifest.select("outlet", "camp", "position")
    return articles.join(m, "outlet", "inner")


def label_by_camp(articles: DataFrame, manifest: DataFrame, negative: str = "a",
                  positive: str = "b") -> DataFrame:
    """Articles of two camps with label 0.0 (negative camp) or 1.0 (positive camp)."""
    m = manifest.where(F.col("camp").isin(negative, positive)).select("outlet", "camp")
    return (articles.join(m, "outlet", "inner")
            .withColumn("label", F.when(F.col("camp") == positive, 1.0).otherwise(0.0)))


def split_train_test(df: DataFrame, key: str = "url", seed: int = 100, share: float = 0.7,
                     train: str = "train", test: str = "test") -> DataFrame:
    """Add ``bucket`` and ``side``; rows with equal keys share a side under any partitioning."""
    return (df.withColumn("bucket", split_bucket(key, seed))
            .withColumn("side", split_side(key, seed, share, train, test)))


def rebalance_corpus(df: DataFrame, n: int) -> DataFrame:
    """Round-robin the rows over exactly ``n`` partitions, rows unchanged."""
    return df.repartition(n)


def union_corpora(frames) -> DataFrame:
    """Bag union by column name (duplicates kept; column order may differ)."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def tagged_manifest(manifest: DataFrame, check: bool = True) -> DataFrame:
    """Manifest with a ``held_out`` flag (highest position of each stance camp)."""
    return holdout_outlets(manifest, STANCE_CAMPS, check=check)


def stance_cohorts(articles: DataFrame, manifest: DataFrame, negative: str = "a", positive: str = "b",
                   check: bool = True):
    """(main cohort, held-out cohort) of the stance task.

    Both carry outlet, camp, label and the article columns; held-out outlets
    never appear in the main cohort.
    """
    if check:
        require_unique_outlets(manifest)
    tagged = tagged_manifest(manifest.where(F.col("camp").isin(negative, positive)), check=check)
    m = tagged.select("outlet", "camp", "held_out")
    labelled = (articles.join(m, "outlet", "inner")
                .withColumn("label", F.when(F.col("camp") == positive, 1.0).otherwise(0.0)))
    main = labelled.where(~F.col("held_out")).drop("held_out")
    held = labelled.where(F.col("held_out")).drop("held_out")
    return main, held


def topic_cohort(articles: DataFrame, manifest: DataFrame, neutral: str = NEUTRAL_CAMP,
                 camps=STANCE_CAMPS, check: bool = True) -> DataFrame:
    """Neutral outlets (label 0.0) against the non-held-out stance outlets (label 1.0)."""
    if check:
        require_unique_outlets(manifest)
    tagged = tagged_manifest(manifest.where(F.col("camp").isin(neutral, *camps)), check=check)
    m = tagged.where(~F.col("held_out")).select("outlet", "camp")
    return (articles.join(m, "outlet", "inner")
            .withColumn("label", F.when(F.col("camp") == neutral, 0.0).otherwise(1.0)))


def cohort_sizes(articles: DataFrame, manifest: DataFrame, key: str = "url", seed: int = 100,
                 share: float = 0.7) -> DataFrame:
    """Rows and outlets of every task, split and label, computed before any fit."""
    require_unique_outlets(manifest)
    tagged = tagged_manifest(manifest.where(F.col("camp").isin(NEUTRAL_CAMP, *STANCE_CAMPS)))
    rows = articles.join(tagged.select("outlet", "camp", "held_out"), "outlet")
    neutral = F.col("camp") == NEUTRAL_CAMP
    stance_label = F.when(F.col("camp") == STANCE_CAMPS[1], 1.0).otherwise(0.0)

    def use(task, split, label):
        return F.struct(F.lit(task).alias("task"), split.alias("split"), label.alias("label"))

    side = split_side(key, seed, share, TRAIN, TEST)
    # An article of a stance outlet serves both tasks, unless its outlet is held out.
    uses = (F.when(neutral, F.array(use("topic", side, F.lit(0.0))))
            .when(F.col("held_out"), F.array(use("stance", F.lit(HELD_OUT), stance_label)))
            .otherwise(F.array(use("stance", side, stance_label), use("topic", side, F.lit(1.0)))))
    return (rows.select("outlet", F.inline(uses)).groupBy("task", "split", "label")
            .agg(F.count("*").alias("rows"), F.count_distinct("outlet").alias("outlets")))
