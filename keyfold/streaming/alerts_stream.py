"""Alert when a key's supplied cost jumps against its previous supplied value.

Supplied rows (DELTA and FULL batches) stream in ascending batch order. Each
micro-batch is joined to what is remembered of its keys: their two newest
versions, one row per batch. One window per key then compares every version
with the one before it.

The files of one batch may arrive in several micro-batches. The version of the
first part is then only provisional, and a later part can change it. Two
remembered versions are enough to judge it again, and a judgement that differs
replaces the earlier one, so the alerts do not depend on how files are grouped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyfold.functions.batch_ids import is_snapshot
from keyfold.operators.merge import tie_order
from keyfold.streaming.epochs import drop_older_states, read_epochs, read_latest_epoch, write_epoch

# Relative change of the cost that raises an alert.
JUMP_THRESHOLD = 0.5

# Of several rows of a key in one batch, the greatest by these counts, nulls last.
_COSTS = ("cogs", "acogs", "ocogs")
# How many versions of a key are remembered: the newest, which may grow, and the one before it.
_REMEMBERED = 2


def alert_schema(key_fields: Sequence[T.StructField]) -> T.StructType:
    return T.StructType(
        [
            *key_fields,
            T.StructField("file_id", T.StringType()),
            T.StructField("prev_file_id", T.StringType()),
            T.StructField("prev_cogs", T.DoubleType()),
            T.StructField("cogs", T.DoubleType()),
        ]
    )


def _judgement_schema(key_fields: Sequence[T.StructField]) -> T.StructType:
    return T.StructType([*alert_schema(key_fields).fields, T.StructField("alert", T.BooleanType())])


def judge_micro_batch(
    batch: DataFrame, epoch_id: int, root: str, keys: Sequence[str], threshold: float = JUMP_THRESHOLD
) -> None:
    """Write the micro-batch's alerts, corrections of earlier ones, and the versions to remember."""
    spark = batch.sparkSession
    rows = batch.where(~is_snapshot("file_id")).select(*keys, "file_id", *_COSTS)
    known = read_latest_epoch(spark, root, "versions", rows.schema, before=epoch_id)
    both = rows.withColumn("new", F.lit(True)).unionByName(known.withColumn("new", F.lit(False)))
    # Every window below groups by the key or by more, so this is the only shuffle.
    by_key = both.repartition(*keys)
    per_batch = Window.partitionBy(*keys, "file_id")
    versions = (
        by_key.withColumn("rank", F.row_number().over(per_batch.orderBy(*tie_order(rows, _COSTS))))
        .withColumn("touched", F.max("new").over(per_batch))
        .withColumn("seen", ~F.min("new").over(per_batch))
        .where("rank = 1")
    )
    in_order = Window.partitionBy(*keys).orderBy("file_id")
    judged = (
        versions.withColumn("prev_file_id", F.lag("file_id").over(in_order))
        .withColumn("prev_cogs", F.lag("cogs").over(in_order))
        .withColumn("age", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("file_id"))))
        .persist()
    )
    jump = F.abs(F.col("cogs") - F.col("prev_cogs")) / F.abs(F.col("prev_cogs")) > F.lit(threshold)
    alert = F.coalesce((F.col("prev_cogs") != 0) & jump, F.lit(False))
    # A version judged before is written again even without an alert: it may take one back.
    judgements = judged.withColumn("alert", alert).where("touched AND (alert OR seen)")
    write_epoch(judgements.select(*keys, "file_id", "prev_file_id", "prev_cogs", "cogs", "alert"), root, "alerts", epoch_id)
    write_epoch(judged.where(F.col("age") <= _REMEMBERED).select(*rows.columns), root, "versions", epoch_id)
    drop_older_states(spark, root, "versions", epoch_id)
    judged.unpersist()


def cost_alerts(spark: SparkSession, root: str, key_fields: Sequence[T.StructField]) -> DataFrame:
    """All alerts so far, each by its latest judgement."""
    keys = [f.name for f in key_fields]
    judgements = read_epochs(spark, root, "alerts", _judgement_schema(key_fields))
    latest = Window.partitionBy(*keys, "file_id").orderBy(F.desc("epoch"))
    current = judgements.withColumn("rank", F.row_number().over(latest)).where("rank = 1 AND alert")
    return current.select(*alert_schema(key_fields).names)


def start_cost_alerts(
    stream: DataFrame,
    keys: Sequence[str],
    root: str,
    checkpoint_location: str,
    threshold: float = JUMP_THRESHOLD,
    available_now: bool = True,
) -> StreamingQuery:
    def each(batch: DataFrame, epoch_id: int) -> None:
        judge_micro_batch(batch, epoch_id, root, keys, threshold)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
