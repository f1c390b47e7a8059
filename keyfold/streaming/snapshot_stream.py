"""Keep the merged snapshot current as batches stream in.

After every micro-batch the new state is published whole: the newest row per
key (greatest batch id, then the tie order) of the previous state and the
arrived rows, at or above the newest FULL or SNAPSHOT id seen so far. A full
load or checkpoint thereby replaces the state (keys it lacks fall below the
base), and later DELTA rows replace or add keys. Both steps are maxima, so the
state does not depend on how files are grouped into micro-batches, not even when
one batch is split between two, and it equals the batch merge of the same rows.

A micro-batch reads one state and its own rows, never the earlier updates.
Restart safety comes from the streaming checkpoint (offsets) plus states that
are committed by one rename and kept when a micro-batch is replayed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyfold.functions.batch_ids import DELTA, batch_kind
from keyfold.operators.merge import newest_row_per_key
from keyfold.streaming.epochs import drop_older_states, read_epochs, read_latest_epoch, write_epoch

_BASES_SCHEMA = T.StructType([T.StructField("base", T.StringType())])


def publish_state(
    batch: DataFrame,
    epoch_id: int,
    state_root: str,
    keys: Sequence[str],
    tie_cols: Sequence[str],
    id_col: str = "file_id",
) -> None:
    """Merge one micro-batch into the state that the one before it published."""
    spark = batch.sparkSession
    bases = batch.where(batch_kind(id_col) != DELTA).agg(F.max(id_col).alias("base"))
    write_epoch(bases, state_root, "bases", epoch_id)
    base = read_epochs(spark, state_root, "bases", _BASES_SCHEMA, before=epoch_id + 1).agg(F.max("base")).first()[0]
    rows = read_latest_epoch(spark, state_root, "state", batch.schema, before=epoch_id).unionByName(batch)
    if base is not None:
        rows = rows.where(F.col(id_col) >= F.lit(base))
    write_epoch(newest_row_per_key(rows, keys, id_col, tie_cols), state_root, "state", epoch_id)
    drop_older_states(spark, state_root, "state", epoch_id)


def published_state(spark: SparkSession, state_root: str, schema: T.StructType) -> DataFrame:
    """The state as the last micro-batch published it."""
    return read_latest_epoch(spark, state_root, "state", schema)


def start_snapshot_upsert(
    stream: DataFrame,
    state_root: str,
    checkpoint_location: str,
    keys: Sequence[str],
    tie_cols: Sequence[str],
    id_col: str = "file_id",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what is there and stops."""

    def each(batch: DataFrame, epoch_id: int) -> None:
        publish_state(batch, epoch_id, state_root, keys, tie_cols, id_col)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
