"""Hashed term frequencies and IDF weights."""

import math

from pyspark.sql import functions as F

from inkwell.operators import features


def _six(spark):
    rows = [("the we but",)] * 4 + [("the we",), ("the",)]
    return spark.createDataFrame([(i, c) for i, (c,) in enumerate(rows)], "id int, content string")


def test_idf_fixture(spark):
    w = {r.bucket: (r.doc_freq, r.weight) for r in features.idf_weights(_six(spark)).collect()}
    assert len(w) == 10000
    assert w[6017] == (6, 0.0)
    assert w[1588][0] == 5 and math.isclose(w[1588][1], math.log(7 / 6), rel_tol=1e-12)
    assert w[2605] == (4, 0.0)
    assert w[0] == (0, 0.0)


def test_idf_equals_mllib(spark, sf001):
    arts = spark.read.parquet(f"{sf001}/articles.parquet").select("content")
    mine = {r.bucket: r.weight for r in features.idf_weights(arts).collect()}
    model = features.fit_features(arts).stages[-1]
    for b, v in enumerate(model.idf.toArray()):
        assert math.isclose(mine[b], v, rel_tol=1e-12, abs_tol=1e-12)


def test_hashed_rows_and_tfidf(spark):
    df = _six(spark)
    rows = {(r.id, r.bucket): r["count"] for r in features.hashed_rows(df, ["id"]).collect()}
    assert rows[(0, 6017)] == 1.0 and rows[(5, 6017)] == 1.0 and (5, 1588) not in rows
    weights = features.idf_weights(df)
    t = {(r.id, r.bucket): r.value for r in features.tfidf_rows(df, ["id"], weights).collect()}
    assert set(b for _, b in t) == {1588}
    assert math.isclose(t[(0, 1588)], math.log(7 / 6))


def test_hashed_rows_empty_and_null_content(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "a a")], "id int, content string")
    rows = [(r.id, r.bucket, r["count"]) for r in features.hashed_rows(df, ["id"]).collect()]
    assert rows == [(3, 6467, 2.0)]


def test_apply_weights_aligns_arrays(spark):
    df = _six(spark)
    weights = features.weight_vector(features.idf_weights(df))
    out = features.apply_weights(features.with_hashed_counts(df), weights).orderBy("id").collect()
    assert out[0].buckets == [1588] and math.isclose(out[0]["values"][0], math.log(7 / 6))
    assert out[5].buckets == []


def test_hash_collisions_law(spark, sf001):
    arts = spark.read.parquet(f"{sf001}/articles.parquet").select("content")
    coll = features.hash_collisions(arts)
    total = coll.agg(F.sum("distinct_tokens")).first()[0]
    distinct = arts.select(F.explode(F.regexp_extract_all(F.lower("content"), F.lit("[a-z0-9_]+"), 0))).distinct().count()
    assert total == distinct


def test_outlet_similarity_bounds(spark, sf001):
    arts = spark.read.parquet(f"{sf001}/articles.parquet").select(
        F.regexp_extract("source_file", r"([^/.]*)", 1).alias("outlet"), "content")
    rows = features.outlet_similarity(arts).collect()
    n = arts.select("outlet").distinct().count()
    assert len(rows) == n * (n - 1) // 2
    assert all(-1e-12 <= r.similarity <= 1 + 1e-12 and r.outlet_a < r.outlet_b for r in rows)
