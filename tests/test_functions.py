"""Column expressions on small hand-built rows."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.ml.feature import HashingTF

from inkwell.functions.hashing import bucket_of, count_in_buckets, hashed_counts, token_bucket
from inkwell.functions.split import split_bucket, split_side
from inkwell.functions.text import is_blank, outlet_from_file, tokenize


@pytest.mark.parametrize("text,tokens", [
    ("Don't STOP-now", ["don", "t", "stop", "now"]),
    ("café naïve", ["caf", "na", "ve"]),
    ("a_b 3.14 £350m", ["a_b", "3", "14", "350m"]),
    ("", []),
    ("?! ...", []),
    ("日本語", []),
    (None, []),
    ("Don’t <p>x&amp;y</p>", ["don", "t", "p", "x", "amp", "y", "p"]),
])
def test_tokenize(spark, text, tokens):
    df = spark.createDataFrame([(text,)], "c string")
    assert df.select(tokenize("c")).first()[0] == tokens


@pytest.mark.parametrize("name,outlet", [
    ("daily.courier.json", "daily.courier"),
    ("test_upload.tmp.json", "test_upload.tmp"),
    ("northgate_herald.json", "northgate_herald"),
    ("dir/sub/a.json", "a"),
    ("noext", "noext"),
])
def test_outlet_from_file(spark, name, outlet):
    df = spark.createDataFrame([(name,)], "f string")
    assert df.select(outlet_from_file("f")).first()[0] == outlet


def test_is_blank(spark):
    df = spark.createDataFrame([(None,), ("",), ("  \t\n",), (" x ",)], "c string")
    assert [r[0] for r in df.select(is_blank("c")).collect()] == [True, True, True, False]


def test_split_buckets_match_known_values(spark):
    df = spark.createDataFrame([(str(k),) for k in range(6)] + [(None,)], "k string")
    rows = df.select(split_bucket("k"), split_side("k")).collect()
    assert [r[0] for r in rows] == [1418, 9704, 3746, 7686, 7857, 1995, None]
    assert [r[1] for r in rows] == ["train", "test", "train", "test", "test", "train", "train"]


def test_split_ignores_partitioning(spark, sf001):
    arts = spark.read.parquet(f"{sf001}/articles.parquet").select("url")
    a = arts.repartition(3).select("url", split_side("url").alias("s"))
    b = arts.repartition(7).select("url", split_side("url").alias("s"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bucket_of_matches_hashing_tf():
    words = ["the", "we", "but", "", "a", "ab", "abc", "abcd", "abcde", "café", "日本", "x" * 1001]
    htf = HashingTF(numFeatures=10000)
    assert list(bucket_of(words)) == [htf.indexOf(w) for w in words]
    assert list(bucket_of(["the", "we", "but"])) == [6017, 1588, 2605]


def test_hashed_counts_equal_hashing_tf_vectors(spark, sf0001):
    arts = spark.read.parquet(f"{sf0001}/articles.parquet").select("content")
    tok = arts.select(tokenize("content").alias("tokens"))
    ref = HashingTF(inputCol="tokens", outputCol="v", numFeatures=10000).transform(tok)
    rows = ref.select("v", hashed_counts("tokens").alias("h")).collect()
    for r in rows:
        assert list(r.v.indices) == list(r.h.buckets)
        assert list(r.v.values) == list(r.h.counts)


def test_token_bucket_column_keeps_nulls(spark):
    df = spark.createDataFrame([("the",), (None,), ("we",)], "t string")
    assert [r[0] for r in df.select(token_bucket("t")).collect()] == [6017, None, 1588]


def test_counting_words_takes_no_python_string_for_each():
    texts = pa.array([[f"word{i % 97}" for i in range(500)]] * 1000)
    tracemalloc.start()
    rows = count_in_buckets(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Half a million strings would take more than 25 MB, and numpy's numbers take 8 bytes a word for each step.
    assert len(rows) == 1000 and sum(rows[0]["counts"].as_py()) == 500 and peak < 25e6
