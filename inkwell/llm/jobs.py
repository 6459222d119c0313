"""The training-data operators applied to a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm import (
    language_id, language_model, mixing, pivot_search, repeated_windows, secret_scan, simhash, string_tiling, tokenizer_alignment,
    toxicity, vector_graph,
)
from inkwell.llm.common import in_fold, saved
from inkwell.sources.tables import read_table

# Every fourth document is kept from training, so that accuracy can be measured on it.
FOLDS, HELD_OUT = 4, 2
# Relative weights of the languages in the mix; sources of a language weigh the same.
LANGUAGE_WEIGHTS = {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}


def _digest(column) -> F.Column:
    return F.sha2(column, 256)


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind, all spans, and those that look live."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [count(kind) for kind in secret_scan.BASE_KINDS]
    return found.select("doc_id", *counts, _digest(listed(base)).alias("base_sha256"), listed("secrets").alias("spans"),
                        F.size(F.filter("secrets", lambda s: s["live"])).cast("bigint").alias("n_live"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate component."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, tables_dir: str, every: int = 100, k: int = 10) -> DataFrame:
    """The nearest other vectors of every hundredth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return vector_graph.nearest(vectors, vectors.where(F.col("vec_id") % every == 0), k=k)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents chosen for the training mix, with the number of copies of each."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_sources(docs).select("doc_id", "domain", "lang", "source", "copies")


def mix_sources(docs: DataFrame) -> DataFrame:
    """``docs`` mixed by domain, language and source; adds ``domain`` and ``copies``.

    Long documents form a domain of their own, so that they can't crowd out short ones.
    """
    domain = F.when(F.col("n_chars") >= 10_000, "long").otherwise("short")
    weights = [("short", 3.0), ("long", 1.0)]
    weights += [(f"{d}/{lang}", w) for d in ("short", "long") for lang, w in LANGUAGE_WEIGHTS.items()]
    table = docs.sparkSession.createDataFrame(weights, "node string, weight double")
    return mixing.mix(docs.withColumn("domain", domain), table, ["domain", "lang", "source"])


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~in_fold("doc_id", FOLDS, HELD_OUT))
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", in_fold("doc_id", FOLDS, HELD_OUT).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document under a model of nine tenths of them, beside a word-frequency baseline."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return language_model.score(docs.withColumn("held_out", in_fold("doc_id", 10, 0)), held_out_col="held_out")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of it that they cover."""
    return string_tiling.leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the passages that an earlier one already has."""
    found = repeated_windows.remove_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), _digest("kept_text").alias("kept_sha256"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document, learned from those outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.where(~in_fold("doc_id", FOLDS, HELD_OUT)))
    found = language_id.identify(docs.drop("lang"), model)
    return found.select("doc_id", in_fold("doc_id", FOLDS, HELD_OUT).alias("held_out"), "language.*")


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common its links are in the corpus."""
    vocabularies = tokenizer_alignment.read_vocabularies(tokenizer_dir)
    aligned = tokenizer_alignment.align(read_table(spark, tables_dir, "documents"), vocabularies)
    groups = F.when(F.col("groups") == "", "").otherwise(_digest("groups"))
    aligned = saved(aligned.withColumn("groups", groups).withColumnRenamed("groups", "groups_sha256"), "token-links")
    counted = tokenizer_alignment.with_pair_counts(aligned, tokenizer_alignment.count_pairs(aligned, vocabularies), vocabularies)
    return counted.select("doc_id", "n_a", "n_b", "n_groups", (F.col("n_a") + F.col("n_b") - F.col("n_groups")).alias("n_links"),
                          "n_best", "count_sum", "groups_sha256")


def highest_products(spark: SparkSession, tables_dir: str, every: int = 20, k: int = 20, scale: int = 64) -> DataFrame:
    """The exact best matches of every twentieth vector by inner product, with components in steps of 1/64."""
    vectors = read_table(spark, tables_dir, "embeddings").where(pivot_search.sound("embedding"))
    whole = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    found = pivot_search.top_products(whole, whole.where(F.col("vec_id") % every == 0), k=k)
    return found.withColumn("score", F.col("score").cast("bigint"))
