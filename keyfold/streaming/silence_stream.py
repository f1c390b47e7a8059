"""Alert when a region that delivers files regularly falls silent, while it still is.

Event time is the greatest arrival of any region, so an alert needs no further file of the
region. Each micro-batch first sums its arrivals up by region and hour, since no silence
begins and ends within an hour. What it remembers are a few arrivals of each region: the
newest, and the last one of each of its first days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyfold.streaming.epochs import drop_older_states, epoch_folder, read_epochs, read_latest_epoch, write_epoch

REGULAR_DAYS, SILENT_HOURS = 3, 48

_ALERTS_SCHEMA = T.StructType(
    [
        T.StructField("region_code", T.StringType()),
        T.StructField("silent_since", T.TimestampNTZType()),
        T.StructField("alert_at", T.TimestampNTZType()),
    ]
)
_ARRIVALS_SCHEMA = T.StructType(
    [
        T.StructField("region_code", T.StringType()),
        T.StructField("last", T.TimestampNTZType()),
        # Another arrival followed, or the silence since this one has been told.
        T.StructField("settled", T.BooleanType()),
        # This micro-batch found a silence since this arrival.
        T.StructField("silent", T.BooleanType()),
        T.StructField("kept", T.BooleanType()),
    ]
)


def _followed(batch: DataFrame, known: DataFrame, regular_days: int, silent_hours: int) -> DataFrame:
    """The arrivals that a silence follows, and those to remember."""
    # An arrival over a second older than one of an earlier micro-batch comes too late to count.
    arrivals = (
        batch.where("received_at IS NOT NULL")
        .crossJoin(F.broadcast(known.agg(F.max("last").alias("earlier"))))
        .where("earlier IS NULL OR received_at > earlier - INTERVAL 1 SECOND")
    )
    hours = arrivals.groupBy("region_code", F.to_date("received_at"), F.hour("received_at")).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last"), F.lit(False).alias("settled")
    )
    both = hours.select("region_code", "first", "last", "settled").unionByName(
        known.select("region_code", F.col("last").alias("first"), "last", "settled")
    )
    now = arrivals.select(F.col("received_at").alias("last")).unionByName(known.select("last")).agg(F.max("last").alias("now"))
    region = Window.partitionBy("region_code")
    # Of equal arrivals the settled one comes last, so that no silence is told again.
    in_order = region.orderBy("last", "settled")
    followed = (
        both.withColumn("day", F.to_date("last"))
        .withColumn("next", F.lead("first").over(in_order))
        .withColumn("next_day", F.lead("day").over(in_order))
        .withColumn("days", F.dense_rank().over(region.orderBy("day")))
        .crossJoin(F.broadcast(now))
    )
    over = F.coalesce("next", "now") > F.col("last") + F.make_dt_interval(hours=F.lit(silent_hours))
    newest = F.col("next").isNull()
    return (
        followed.withColumn("silent", over & (F.col("days") >= regular_days) & ~F.col("settled"))
        .withColumn("kept", newest | ((F.col("days") <= regular_days) & (F.col("day") < F.col("next_day"))))
        .withColumn("settled", F.col("settled") | F.col("silent") | ~newest)
        .where("silent OR kept")
        .select(*_ARRIVALS_SCHEMA.names)
    )


def follow_micro_batch(batch: DataFrame, epoch_id: int, root: str, regular_days: int = REGULAR_DAYS, silent_hours: int = SILENT_HOURS) -> None:
    """Write the silences of over ``silent_hours`` that have come to light with these arrivals.

    Only regions that had files on ``regular_days`` days by then count. A region that falls
    silent again gives another row.
    """
    if silent_hours < 1:
        raise ValueError("silent_hours must be at least 1")
    spark = batch.sparkSession
    known = read_latest_epoch(spark, root, "arrivals", _ARRIVALS_SCHEMA, before=epoch_id).where("kept")
    write_epoch(_followed(batch, known, regular_days, silent_hours), root, "arrivals", epoch_id)
    silent = spark.read.schema(_ARRIVALS_SCHEMA).parquet(epoch_folder(root, "arrivals", epoch_id)).where("silent")
    alert_at = F.col("last") + F.make_dt_interval(hours=F.lit(silent_hours))
    write_epoch(silent.select("region_code", F.col("last").alias("silent_since"), alert_at.alias("alert_at")), root, "alerts", epoch_id)
    drop_older_states(spark, root, "arrivals", epoch_id)


def start_silence_alerts(stream: DataFrame, path: str, checkpoint_location: str, available_now: bool = True, **limits: int) -> StreamingQuery:
    """Add alerts to those in ``path``. A restart goes on from the checkpoint and repeats none.

    ``stream`` holds region_code and received_at in order of arrival.
    """

    def each(batch: DataFrame, epoch_id: int) -> None:
        follow_micro_batch(batch, epoch_id, path, **limits)

    writer = stream.select("region_code", "received_at").writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_location)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def silence_alerts(spark: SparkSession, path: str) -> DataFrame:
    """All alerts so far."""
    return read_epochs(spark, path, "alerts", _ALERTS_SCHEMA).drop("epoch")
