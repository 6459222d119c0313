"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with the columns of ``documents``; the last one adds ``domain`` and ``copies``.
``run`` writes each stage's result to the work folder and starts the next one
from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm import jobs, language_id, secret_scan, simhash, string_tiling
from inkwell.llm.common import saved
from inkwell.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in a recognised language; a missing ``lang`` is filled in.

    If no document has a language to learn from, all texts with letters stay.
    """
    model = language_id.train(docs)
    if not model.families:
        return docs.where(language_id.has_letter("text"))
    found = language_id.identify(docs, model)
    lang = F.coalesce("lang", "language.lang_pred")
    return found.where(F.col("language.lang_pred") != language_id.UNKNOWN).withColumn("lang", lang).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return string_tiling.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials that look live; every document stays."""
    clean = secret_scan.redact_live(docs, secret_scan.find_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Choose documents, and how often to repeat them, for the target weights."""
    return jobs.mix_sources(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
