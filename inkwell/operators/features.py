"""Hashed term frequencies, IDF weights and TF-IDF.

Two equal representations are offered:

* MLlib vectors (:func:`feature_pipeline`), for model training: ``HashingTF``
  and ``IDF`` run in the JVM and keep vectors sparse.
* Bucket columns (:func:`hashed_rows`, :func:`idf_weights`, :func:`tfidf_rows`),
  for inspection: the same buckets as plain integers, so Spark can group,
  join and report per bucket.

IDF weight of a bucket over m rows: ln((m + 1) / (df + 1)) when at least
``min_doc_freq`` rows hold it, else 0.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions.hashing import NUM_BUCKETS, hashed_counts, token_bucket
from inkwell.functions.text import TOKEN_PATTERN, tokenize
from inkwell.session import reliable_checkpoint

MIN_DOC_FREQ = 5


def with_hashed_counts(df: DataFrame, content_col: str = "content", num_buckets: int = NUM_BUCKETS,
                       keep_tokens: bool = False) -> DataFrame:
    """Add ``tf`` = struct(buckets, counts) of each row's tokens."""
    out = df.withColumn("tokens", tokenize(content_col))
    out = out.withColumn("tf", hashed_counts("tokens", num_buckets))
    return out if keep_tokens else out.drop("tokens")


def hashed_rows(df: DataFrame, id_cols, content_col: str = "content",
                num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """One row per input row and bucket it uses: id columns, bucket, count."""
    h = with_hashed_counts(df.select(*id_cols, content_col), content_col, num_buckets)
    return (h.select(*id_cols, F.inline(F.arrays_zip(F.col("tf.buckets").alias("bucket"),
                                                     F.col("tf.counts").alias("count")))))


def idf_weights(df: DataFrame, content_col: str = "content", num_buckets: int = NUM_BUCKETS,
                min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """Document frequency and IDF weight of every bucket 0..num_buckets-1.

    Rows are hashed by ``HashingTF`` (binary, so a bucket counts once per
    row) and MLlib's ``Summarizer`` counts, per bucket, the rows holding it.
    Each task combines its rows into one vector of num_buckets counts, so the
    shuffle is one small vector per task and nothing leaves the JVM.
    """
    tokens = df.select(tokenize(content_col).alias("tokens"))
    binary = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_buckets, binary=True)
    summary = (binary.transform(tokens)
               .agg(Summarizer.metrics("numNonZeros", "count").summary(F.col("tf")).alias("s")))
    per_bucket = summary.select(F.col("s.count").alias("m"),
                                F.posexplode(vector_to_array("s.numNonZeros")).alias("bucket", "df"))
    weight = F.when(F.col("df") >= min_doc_freq,
                    F.log((F.col("m") + 1.0) / (F.col("df") + 1.0))).otherwise(F.lit(0.0))
    return per_bucket.select(F.col("bucket").cast("int"), F.col("df").cast("long").alias("doc_freq"),
                             weight.alias("weight"))


def tfidf_rows(df: DataFrame, id_cols, weights: DataFrame, content_col: str = "content",
               num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """One row per input row and bucket with a non-zero TF-IDF value.

    ``weights`` has one row per bucket (bounded by the number of buckets), so
    it is always broadcast.
    """
    rows = hashed_rows(df, id_cols, content_col, num_buckets)
    w = F.broadcast(weights.select("bucket", "weight"))
    return (rows.join(w, "bucket")
            .withColumn("value", F.col("count") * F.col("weight"))
            .where(F.col("value") != 0.0)
            .select(*id_cols, "bucket", "value"))


def weight_vector(weights: DataFrame, num_buckets: int = NUM_BUCKETS) -> list[float]:
    """The fitted weights as a list indexed by bucket (a model of num_buckets doubles)."""
    rows = weights.select("bucket", "weight").collect()
    if len(rows) != num_buckets:
        raise ValueError("expected one weight per bucket")
    out = [0.0] * num_buckets
    for r in rows:
        out[r.bucket] = float(r.weight)
    return out


def apply_weights(df: DataFrame, weights: list[float]) -> DataFrame:
    """Replace ``tf`` by aligned ``buckets`` / ``values`` arrays of non-zero TF-IDF."""
    wlit = F.lit([float(w) for w in weights])  # one array literal of num_buckets doubles
    pairs = F.arrays_zip(F.col("tf.buckets").alias("b"), F.col("tf.counts").alias("c"))
    scored = F.transform(pairs, lambda p: F.struct(p["b"].alias("b"),
                                                   (p["c"] * F.element_at(wlit, p["b"] + 1)).alias("v")))
    kept = F.filter(scored, lambda p: p["v"] != 0.0)
    return (df.withColumn("_kept", kept)
            .withColumn("buckets", F.col("_kept.b"))
            .withColumn("values", F.col("_kept.v"))
            .drop("_kept", "tf"))


def token_buckets(tokens: DataFrame, token_col: str = "token", num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Add the bucket of each token (same as ``HashingTF``)."""
    return tokens.withColumn("bucket", token_bucket(token_col, num_buckets))


def idf_by_token(articles: DataFrame, content_col: str = "content", num_buckets: int = NUM_BUCKETS,
                 min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """Document frequency of every token and of its bucket, with the bucket's weight."""
    per_row = articles.select(F.array_distinct(tokenize(content_col)).alias("_d"))
    token_df = (per_row.select(F.explode("_d").alias("token"))
                .groupBy("token").agg(F.count("*").alias("token_doc_freq")))
    weights = idf_weights(articles, content_col, num_buckets, min_doc_freq)
    return (token_buckets(token_df, "token", num_buckets)
            .join(F.broadcast(weights), "bucket")
            .select("token", "bucket", "token_doc_freq", F.col("doc_freq").alias("bucket_doc_freq"), "weight"))


def hash_collisions(articles: DataFrame, content_col: str = "content",
                    num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Distinct tokens, occurrences and most frequent token of every used bucket."""
    counts = (articles.select(F.explode(tokenize(content_col)).alias("token"))
              .groupBy("token").agg(F.count("*").alias("occurrences")))
    with_b = token_buckets(counts, "token", num_buckets)
    # the smallest (-occurrences, token) is the most frequent token, ties to the smallest by code point
    best = F.min_by("token", F.struct(-F.col("occurrences"), F.col("token")))
    return (with_b.groupBy("bucket")
            .agg(F.count("*").alias("distinct_tokens"),
                 F.sum("occurrences").cast("long").alias("occurrences"),
                 best.alias("top_token")))


def outlet_similarity(articles: DataFrame, content_col: str = "content",
                      num_buckets: int = NUM_BUCKETS, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """Cosine similarity of every pair of outlets' summed TF-IDF vectors.

    Vectors are summed per outlet by MLlib's ``Summarizer`` (a map-side
    combined aggregation of sparse vectors), giving one vector of
    num_buckets doubles per outlet.  Outlets then meet in the buckets that
    both use.  All of them also meet in one more bucket with weight 0, since
    the result has a row for every pair.
    """
    model = fit_features(articles, content_col, num_buckets, min_doc_freq)
    summed = (model.transform(articles.select("outlet", content_col))
              .groupBy("outlet").agg(Summarizer.sum(F.col("features")).alias("_sum"))
              .select("outlet", vector_to_array("_sum").alias("vec")))
    dense = summed.withColumn("norm", F.sqrt(F.aggregate("vec", F.lit(0.0), lambda acc, x: acc + x * x)))
    dense = dense.where(F.col("norm") > 0)
    dense = reliable_checkpoint(dense)
    parts = dense.select("outlet", "norm", F.posexplode(F.concat("vec", F.array(F.lit(0.0)))).alias("bucket", "value"))
    parts = parts.where((F.col("value") != 0) | (F.col("bucket") == num_buckets)).select(
        "outlet", "bucket", (F.col("value") / F.col("norm")).alias("value"))
    a = parts.select(F.col("outlet").alias("outlet_a"), "bucket", F.col("value").alias("va"))
    b = parts.select(F.col("outlet").alias("outlet_b"), "bucket", F.col("value").alias("vb"))
    return (a.join(b, "bucket").where("outlet_a < outlet_b").groupBy("outlet_a", "outlet_b")
            .agg(F.sum(F.col("va") * F.col("vb")).alias("similarity")))


def tokenizer_stage(content_col: str = "content", tokens_col: str = "tokens") -> SQLTransformer:
    """The tokenizer as a pipeline stage (a native SQL expression, not a JVM UDF)."""
    return SQLTransformer(statement=(
        f"SELECT *, coalesce(regexp_extract_all(lower({content_col}), '{TOKEN_PATTERN}', 0), "
        f"array()) AS {tokens_col} FROM __THIS__"))


def feature_pipeline(content_col: str = "content", num_buckets: int = NUM_BUCKETS,
                     min_doc_freq: int = MIN_DOC_FREQ) -> Pipeline:
    """Tokenize, hash into ``num_buckets`` and weight by IDF, as one estimator."""
    return Pipeline(stages=[
        tokenizer_stage(content_col, "tokens"),
        HashingTF(inputCol="tokens", outputCol="raw_features", numFeatures=num_buckets),
        IDF(inputCol="raw_features", outputCol="features", minDocFreq=min_doc_freq),
    ])


def fit_features(df: DataFrame, content_col: str = "content", num_buckets: int = NUM_BUCKETS,
                 min_doc_freq: int = MIN_DOC_FREQ) -> PipelineModel:
    return feature_pipeline(content_col, num_buckets, min_doc_freq).fit(df)
