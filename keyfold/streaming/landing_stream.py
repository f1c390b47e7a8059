"""Continuous landing ingestion and arrival monitoring.

Deliveries stream in arrival order. A delivery is late when its event time (the
time stamped in its batch id) lies more than ``late_after_hours`` before that of
a delivery that arrived earlier. Whether one did is looked up in a small table
with the first arrival of each event time, one row per batch stamp, so no
delivery has to be sorted. On-time deliveries that repeat an earlier kept one
(same batch, region and content) are dropped; kept ones are parsed and validated
exactly like batch ingestion. Valid records, quarantine and hourly counts are
written by the micro-batch itself, so readers only read them.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyfold.functions.batch_ids import stamp_time
from keyfold.operators import landing
from keyfold.operators.sizing import broadcast_if_small
from keyfold.sources.writers import write_tasks
from keyfold.streaming.epochs import read_epochs, write_epoch

LATE_AFTER_HOURS = 48
LATE_DELIVERY = "late_delivery"

_ARRIVAL = T.StructType([T.StructField("received_at", T.TimestampNTZType()), T.StructField("path", T.StringType())])
_STAMPS_SCHEMA = T.StructType([T.StructField("event_time", T.TimestampNTZType()), T.StructField("first", _ARRIVAL)])
# What identifies a kept delivery: its folder values and its text, by hash and length.
_KEPT_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.StringType()),
        T.StructField("region_code", T.StringType()),
        T.StructField("content_sha", T.StringType()),
        T.StructField("content_len", T.IntegerType()),
    ]
)
_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("record_index", T.IntegerType()),
        T.StructField("file_id", T.StringType()),
        T.StructField("region_code", T.StringType()),
        T.StructField("product_id", T.StringType()),
        *[T.StructField(f, T.DateType()) for f in landing.DATE_FIELDS],
        *[T.StructField(f, T.DoubleType()) for f in landing.NUMBER_FIELDS],
    ]
)
_HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("region_code", T.StringType()),
        T.StructField("deliveries", T.LongType()),
        T.StructField("content_chars", T.LongType()),
    ]
)
_QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("file_id", T.StringType()),
        T.StructField("region_code", T.StringType()),
        T.StructField("record_index", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)


def _late_from(stamps: DataFrame, late_after_hours: int) -> DataFrame:
    """Per event time, the arrival after which its deliveries are late.

    That is the first arrival among event times more than the allowed hours newer.
    """
    firsts = stamps.where("event_time IS NOT NULL").groupBy("event_time").agg(F.min("first").alias("first"))
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("event_time"))
    # One row per batch stamp: small enough for a window without partitions.
    newer = Window.orderBy("seconds").rangeBetween(late_after_hours * 3600 + 1, Window.unboundedFollowing)
    return firsts.withColumn("seconds", seconds).select("event_time", F.min("first").over(newer).alias("late_from"))


def _rejected(files: DataFrame, reason: str) -> DataFrame:
    return files.select(
        "path", "file_id", "region_code", F.lit(None).cast("int").alias("record_index"), F.lit(reason).alias("reason")
    )


def record_micro_batch(batch: DataFrame, epoch_id: int, root: str, late_after_hours: int = LATE_AFTER_HOURS) -> None:
    """Classify, parse and validate one micro-batch of deliveries and write its outputs."""
    spark = batch.sparkSession
    # The micro-batch feeds several outputs; keep it instead of reading the source again for each.
    rows = (
        batch.withColumn("event_time", stamp_time("file_id"))
        .withColumn("content_sha", F.sha2("content", 256))
        .withColumn("content_len", F.length("content"))
        .persist()
    )
    stamps = rows.groupBy("event_time").agg(F.min(F.struct("received_at", "path")).alias("first"))
    write_epoch(stamps, root, "stamps", epoch_id)
    late_from = _late_from(read_epochs(spark, root, "stamps", _STAMPS_SCHEMA, before=epoch_id + 1), late_after_hours).persist()
    late = F.coalesce(F.col("late_from") < F.struct("received_at", "path"), F.lit(False))
    marked = rows.join(broadcast_if_small(late_from), "event_time", "left").withColumn("late", late)
    on_time = marked.where(~F.col("late"))
    hourly = (
        on_time.groupBy(F.window("event_time", "1 hour").alias("w"), "region_code")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.sum("content_len").cast("bigint").alias("content_chars"))
        .select(F.col("w.start").alias("window_start"), "region_code", "deliveries", "content_chars")
    )

    # The first of each text, found by hash and without moving the texts, unless an earlier
    # micro-batch kept the same one.
    seen = read_epochs(spark, root, "kept", _KEPT_SCHEMA, before=epoch_id).drop("epoch")
    firsts = (
        on_time.groupBy(*_KEPT_SCHEMA.names)
        .agg(F.min(F.struct("received_at", "path")).alias("first"))
        .join(seen, _KEPT_SCHEMA.names, "left_anti")
        .select(*_KEPT_SCHEMA.names, F.col("first.path").alias("path"))
        # Spark doesn't join small partitions of what is kept in memory. Its size is known by now.
        .coalesce(write_tasks(rows.select("*")))
        .persist()
    )
    first_paths = broadcast_if_small(firsts.select("path"))
    parsed = landing.parsed_deliveries(rows.join(first_paths, "path", "left_semi")).drop("content").persist()
    records = landing.landing_records(parsed)
    repeated = on_time.join(first_paths, "path", "left_anti")
    quarantine = (
        _rejected(marked.where("late"), LATE_DELIVERY)
        .unionByName(_rejected(repeated, landing.DUPLICATE_DELIVERY))
        .unionByName(landing.rejected_content(parsed, records))
    )
    outputs = {"hourly": hourly, "kept": firsts.drop("path"), "records": landing.typed_records(records), "quarantine": quarantine}
    # Each output is small, and most of its time goes into planning and committing, so they are written side by side.
    with ThreadPool(len(outputs)) as pool:
        pool.map(inheritable_thread_target(spark)(lambda name: write_epoch(outputs[name], root, name, epoch_id)), outputs)
    for kept in (parsed, firsts, late_from, rows):
        kept.unpersist()


def start_landing_stream(
    stream: DataFrame, root: str, checkpoint_location: str, late_after_hours: int = LATE_AFTER_HOURS, available_now: bool = True
) -> StreamingQuery:
    def each(batch: DataFrame, epoch_id: int) -> None:
        record_micro_batch(batch, epoch_id, root, late_after_hours)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed valid records of every kept delivery."""
    return read_epochs(spark, root, "records", _RECORDS_SCHEMA).drop("epoch")


def stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Late and repeated deliveries, malformed files and invalid records, with reasons."""
    return read_epochs(spark, root, "quarantine", _QUARANTINE_SCHEMA).drop("epoch")


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries and content size per event-time hour and region, summed over epochs."""
    partial = read_epochs(spark, root, "hourly", _HOURLY_SCHEMA)
    return partial.groupBy("window_start", "region_code").agg(
        F.sum("deliveries").cast("bigint").alias("deliveries"), F.sum("content_chars").cast("bigint").alias("content_chars")
    )
