"""Loading the standard tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkwell.functions.text import outlet_from_file
from inkwell.sources.manifest import keyword_list
from inkwell.sources.tables import read_table

ARTICLE_FIELDS = ("source_file", "title", "url", "timestamp", "content", "scraped_at")


def articles(spark: SparkSession, tables_dir: str, columns=ARTICLE_FIELDS) -> DataFrame:
    """Article rows with ``outlet``, limited to ``columns``."""
    cols = list(dict.fromkeys(["source_file", *columns]))
    df = read_table(spark, tables_dir, "articles").select(*cols)
    return df.withColumn("outlet", outlet_from_file("source_file"))


def manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "outlets").select("outlet", "camp", "position")


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def keywords(spark: SparkSession, tables_dir: str, list_name: str) -> list[str]:
    return keyword_list(read_table(spark, tables_dir, "keyword_lists"), list_name)
