"""Streaming jobs over a landing folder of feed-line files.

Feed files (Parquet with ``source_file``, ``line``, ``received_at``) land in
one folder; Spark's file source picks them up in arrival order.  Every job
keeps its progress and state in a checkpoint folder, so stopping and
restarting resumes exactly where it left off: file sinks commit each batch
once, and aggregate tables are rewritten whole from the checkpointed state.

By default a job processes what has landed and stops (``availableNow``),
which suits scheduled runs; pass ``continuous=True`` to keep it running.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inkwell.functions.text import outlet_from_file
from inkwell.functions.timeparts import utc_day
from inkwell.operators.classify import with_probability
from inkwell.operators.keywords import keyword_entry_counts
from inkwell.sources.feed import parse_feed_lines
from inkwell.sources.manifest import STANCE_CAMPS

FEED_SCHEMA = "source_file string, line string, received_at timestamp"
# Declared, so that an outlet named 007 stays a string.
STREAM_SCHEMA = ("source_file string, received_at timestamp, title string, url string, timestamp bigint, content string, "
                 "outlet string")
STREAM_COLUMNS = ("outlet", "source_file", "received_at", "title", "url", "timestamp", "content")


def read_feed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of raw feed lines; a micro-batch takes all new files, or at most ``files_per_batch``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def parsed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed stream with parsed article fields, ``reason`` (null when good) and outlet."""
    return (parse_feed_lines(read_feed_stream(spark, landing_dir, files_per_batch))
            .withColumn("outlet", outlet_from_file("source_file")))


def _run(writer, continuous: bool, trigger_interval: str) -> StreamingQuery:
    if continuous:
        return writer.trigger(processingTime=trigger_interval).start()
    return writer.trigger(availableNow=True).start()


def _finish(queries, continuous: bool):
    if not continuous:
        for q in queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()
    return queries


def streaming_ingest(spark: SparkSession, landing_dir: str, store_dir: str, quarantine_dir: str,
                     checkpoint_dir: str, continuous: bool = False, trigger_interval: str = "1 minute",
                     files_per_batch: int | None = None):
    """Append good feed lines to an outlet-partitioned Parquet table; bad lines to quarantine.

    Two file-sink queries share the source; each commits a batch exactly once
    through its own checkpoint, so a restart neither loses nor repeats rows.
    """
    parsed = parsed_stream(spark, landing_dir, files_per_batch)
    good = (parsed.where(F.col("reason").isNull()).select(*STREAM_COLUMNS)
            .writeStream.format("parquet").partitionBy("outlet")
            .option("checkpointLocation", f"{checkpoint_dir}/store")
            .option("path", store_dir).outputMode("append"))
    bad = _quarantine(parsed, quarantine_dir, checkpoint_dir)
    return _finish([_run(good, continuous, trigger_interval), _run(bad, continuous, trigger_interval)],
                   continuous)


def _quarantine(parsed: DataFrame, quarantine_dir: str, checkpoint_dir: str):
    """A writer of the rejected lines and why they were rejected."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("source_file", "received_at", "reason", "line")
            .writeStream.format("json")
            .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
            .option("path", quarantine_dir).outputMode("append"))


LABELLED_SCHEMA = ("source_file string, received_at timestamp, url string, topic_probability double, stance_probability double, "
                   "prediction string")


def label_arriving_articles(spark: SparkSession, landing_dir: str, models_dir: str, store_dir: str, quarantine_dir: str,
                            checkpoint_dir: str, continuous: bool = False, trigger_interval: str = "1 minute",
                            files_per_batch: int | None = None):
    """Label each good feed line as neutral, or as leaning to camp a or b, with classifiers that were trained before.

    ``models_dir`` holds the classifiers ``topic`` and ``stance``; nothing is
    fitted on the feed, so a line's label doesn't depend on other lines.  Bad
    lines go to quarantine.  A restart neither loses nor repeats rows.  Read
    the result with :func:`labelled_articles`.
    """
    parsed = parsed_stream(spark, landing_dir, files_per_batch)
    scored = parsed.where(F.col("reason").isNull()).select("source_file", "received_at", "url", "content")
    for task in ("topic", "stance"):
        scored = with_probability(scored, PipelineModel.load(f"{models_dir}/{task}"), f"{task}_probability")
    prediction = (F.when(F.col("topic_probability") <= 0.5, "neutral").when(F.col("stance_probability") > 0.5, STANCE_CAMPS[1])
                  .otherwise(STANCE_CAMPS[0]))
    good = (scored.drop("content").withColumn("prediction", prediction).writeStream.format("parquet")
            .option("checkpointLocation", f"{checkpoint_dir}/labels").option("path", store_dir).outputMode("append"))
    bad = _quarantine(parsed, quarantine_dir, checkpoint_dir)
    return _finish([_run(good, continuous, trigger_interval), _run(bad, continuous, trigger_interval)], continuous)


def labelled_articles(spark: SparkSession, store_dir: str) -> DataFrame:
    """The rows committed by :func:`label_arriving_articles`."""
    return spark.read.schema(LABELLED_SCHEMA).parquet(store_dir)


def read_stream_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The rows committed by :func:`streaming_ingest` (uncommitted files are ignored)."""
    return spark.read.schema(STREAM_SCHEMA).parquet(store_dir).select(*STREAM_COLUMNS)


def _overwrite_table(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Complete-mode batches hold the whole result, so rewriting is idempotent.
        batch.write.mode("overwrite").parquet(path)
    return write


def keyword_counts_stream(spark: SparkSession, landing_dir: str, keywords, result_dir: str,
                          checkpoint_dir: str, continuous: bool = False,
                          trigger_interval: str = "1 minute", files_per_batch: int | None = None):
    """Running keyword counts and token totals per outlet, rewritten as a table each batch.

    The state holds one row per outlet and keyword plus one total row per
    outlet (token null), so it stays small however long the feed runs.
    """
    good = parsed_stream(spark, landing_dir, files_per_batch).where(F.col("reason").isNull())
    counts = keyword_entry_counts(good, keywords, ["outlet"])
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_overwrite_table(result_dir)))
    return _finish([_run(writer, continuous, trigger_interval)], continuous)


def keyword_counts_table(spark: SparkSession, result_dir: str) -> DataFrame:
    """(outlet, token, occurrences, total_tokens) from the running-count table."""
    state = spark.read.parquet(result_dir)
    totals = state.where(F.col("token").isNull()).select("outlet", F.col("occurrences").alias("total_tokens"))
    return (state.where(F.col("token").isNotNull()).join(totals, "outlet")
            .select("outlet", "token", F.col("occurrences").cast("long"),
                    F.col("total_tokens").cast("long")))


def daily_articles_stream(spark: SparkSession, landing_dir: str, result_dir: str, checkpoint_dir: str,
                          continuous: bool = False, trigger_interval: str = "1 minute",
                          files_per_batch: int | None = None):
    """Good lines per outlet and UTC publication day, late lines included."""
    good = (parsed_stream(spark, landing_dir, files_per_batch)
            .where(F.col("reason").isNull() & F.col("timestamp").isNotNull()))
    daily = (good.groupBy("outlet", utc_day("timestamp").alias("day"))
             .agg(F.count("*").alias("articles"), F.max("received_at").alias("last_received")))
    writer = (daily.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_overwrite_table(result_dir)))
    return _finish([_run(writer, continuous, trigger_interval)], continuous)


def watermarked_daily_articles_stream(spark: SparkSession, landing_dir: str, result_dir: str,
                                      checkpoint_dir: str, delay: str = "7 days",
                                      continuous: bool = False, trigger_interval: str = "1 minute",
                                      files_per_batch: int | None = None):
    """Daily counts per outlet that leave out lines landing more than ``delay`` after newer ones.

    Lateness is judged by when a line was received, not by its publication
    time, which outlets make up: old articles count, and one dated far in the
    future changes no other day.  Each batch writes the counts it changed, so
    the latest days are there at once; state of closed days is released.
    Read the result with :func:`watermarked_daily_articles`.
    """
    good = (parsed_stream(spark, landing_dir, files_per_batch)
            .where(F.col("reason").isNull() & F.col("timestamp").isNotNull())
            .withWatermark("received_at", delay))
    daily = (good.groupBy("outlet", utc_day("timestamp").alias("day"),
                          F.window("received_at", "1 day").alias("received"))
             .agg(F.count("*").alias("articles"), F.max("received_at").alias("last_received")))

    def write(batch: DataFrame, batch_id: int) -> None:
        # A batch that runs again after a stop replaces its own folder.
        batch.write.mode("overwrite").parquet(f"{result_dir}/batch={batch_id}")

    writer = (daily.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(write))
    return _finish([_run(writer, continuous, trigger_interval)], continuous)


def watermarked_daily_articles(spark: SparkSession, result_dir: str) -> DataFrame:
    """(outlet, day, articles, last_received) from the counts that the batches wrote."""
    # Counts of one day of arrivals only grow, so the largest is the newest.
    newest = (spark.read.parquet(result_dir).groupBy("outlet", "day", "received")
              .agg(F.max("articles").alias("articles"), F.max("last_received").alias("last_received")))
    return newest.groupBy("outlet", "day").agg(F.sum("articles").alias("articles"), F.max("last_received").alias("last_received"))
