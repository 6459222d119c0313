"""The whole study from a folder of files: one JSON-lines file per outlet, a manifest and a keyword list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators import keywords as kw
from inkwell.operators.cohorts import load_corpus
from inkwell.plans.classification_jobs import REPORT_SCHEMA, accuracy_report
from inkwell.sources import store
from inkwell.sources.articles import load_json_files
from inkwell.sources.manifest import require_holdout_ready


def study_from_files(spark: SparkSession, folder: str, manifest: DataFrame, keywords: list[str], reports_dir: str) -> DataFrame:
    """Write the keyword report and the accuracy report, replacing earlier ones, and return both as one flat table.

    Files are named by outlet; those of outlets that the manifest doesn't list
    are ignored.  A malformed line stops the study, and so does a manifest that
    lists an outlet twice or has a stance camp with less than two outlets.
    """
    require_holdout_ready(manifest)
    articles = load_corpus(load_json_files(spark, folder), manifest).drop("camp", "position")
    store.write_report(kw.keyword_report(articles, keywords), f"{reports_dir}/keywords")
    store.write_report(accuracy_report(articles, manifest), f"{reports_dir}/accuracy")
    return read_study(spark, reports_dir)


def read_study(spark: SparkSession, reports_dir: str) -> DataFrame:
    """(report, subject, item, total_tokens, rate, accuracy): an outlet's keywords, or a task's splits."""
    rates = store.read_report(spark, f"{reports_dir}/keywords").select(
        F.lit("keywords").alias("report"), F.col("name").alias("subject"), "total_tokens", F.explode("tokens").alias("item", "rate"))
    accuracies = spark.read.schema(REPORT_SCHEMA).json(f"{reports_dir}/accuracy").select(
        F.lit("accuracy").alias("report"), F.col("task").alias("subject"), F.col("split").alias("item"), "accuracy")
    return rates.unionByName(accuracies, allowMissingColumns=True).select("report", "subject", "item", "total_tokens", "rate", "accuracy")
