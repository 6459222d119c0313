"""Jobs stop with a clear error on a manifest that cannot drive them."""

import pytest
from pyspark.sql import functions as F

from inkwell.operators.classify import CohortError
from inkwell.plans import classification_jobs, corpus_jobs, keyword_jobs
from inkwell.sources.manifest import ManifestError


def _tables(spark, sf0001, tmp_path, outlets):
    folder = tmp_path / "tables"
    for name in ("articles", "keyword_lists", "feed_lines"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(str(folder / f"{name}.parquet"))
    outlets.write.parquet(str(folder / "outlets.parquet"))
    return str(folder)


def test_outlet_listed_twice_stops_keyword_report(spark, sf0001, tmp_path):
    m = spark.read.parquet(f"{sf0001}/outlets.parquet")
    twice = m.unionByName(m.where(F.col("outlet") == "daily.courier"))
    tables = _tables(spark, sf0001, tmp_path, twice)
    with pytest.raises(ManifestError):
        keyword_jobs.keyword_report(spark, tables)
    with pytest.raises(ManifestError):
        corpus_jobs.load_corpus(spark, tables)
    found = {r.check for r in corpus_jobs.validate_manifest(spark, tables).collect()}
    assert "duplicate_outlet" in found


def test_one_outlet_camp_stops_classification(spark, sf0001, tmp_path):
    m = spark.read.parquet(f"{sf0001}/outlets.parquet")
    small = m.where((F.col("camp") != "a") | (F.col("position") == 0))
    tables = _tables(spark, sf0001, tmp_path, small)
    with pytest.raises(ManifestError):
        classification_jobs.classification_report(spark, tables)
    with pytest.raises(ManifestError):
        classification_jobs.stance_classification(spark, tables)


def test_one_class_training_rows_stop_the_fit(spark, sf0001, tmp_path):
    from inkwell.operators import classify
    arts = spark.read.parquet(f"{sf0001}/articles.parquet").select("url", "content")
    with pytest.raises(CohortError):
        classify.train_classifier(arts.withColumn("label", F.lit(1.0)))
