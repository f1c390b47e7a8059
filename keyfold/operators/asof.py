"""What was known when: events beside the newest version of their key at the time.

Versions and events of a key are sorted into one sequence, and each event takes the last
version before it. A version counts until the next full load or checkpoint that lacks it,
which is a property of its batch, so no event is compared with every batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.functions.batch_ids import batch_stamp, is_delta
from keyfold.functions.keys import null_safe_key_match


def batch_lives(history: DataFrame, id_col: str = "file_id") -> DataFrame:
    """(batch, until): batches that some state holds, and the stamp of the batch that ends them.

    The windows run over distinct batch ids, one row each. Batches before the first full load
    or checkpoint are in no state.
    """
    base = F.when(~is_delta("batch"), F.col("batch"))
    order = Window.orderBy("batch")
    before = F.last(base, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first(base, ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing))
    ids = history.select(F.col(id_col).alias("batch")).distinct()
    return ids.select("batch", before.alias("since"), batch_stamp(after).alias("until")).where("since is not null").drop("since")


def known_at(
    history: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    stamp: Column,
    tie_cols: Sequence[str],
    id_col: str = "file_id",
) -> DataFrame:
    """``events`` with ``known``: the row of their key in the state at ``stamp``, or null.

    ``known`` holds ``tie_cols`` and the batch id. Null key parts equal each other. Only
    versions of keys that have events are moved, reduced to one a batch beforehand.
    """
    asked = events.select(*keys).distinct()
    rows = history.join(asked, null_safe_key_match(history, asked, keys), "left_semi")
    versions = rows.groupBy(*keys, id_col).agg(F.max(F.struct(*tie_cols)).alias("best"))
    versions = versions.join(batch_lives(history, id_col), F.col(id_col) == F.col("batch"))
    version = F.struct("best.*", F.col(id_col).alias(id_col), "until")
    versions = versions.select(*keys, batch_stamp(id_col).alias("at"), version.alias("version"), F.lit(None).cast(events.schema).alias("event"))
    asking = events.select(*keys, stamp.alias("at"), F.lit(None).cast(versions.schema["version"].dataType).alias("version"), F.struct("*").alias("event"))
    # Of one stamp, versions come first, by batch.
    order = Window.partitionBy(*keys).orderBy("at", F.col("event").isNotNull(), F.col(f"version.{id_col}"))
    last = F.last("version", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    found = versions.union(asking).withColumn("last", last).where("event is not null")
    holds = F.col("last.until").isNull() | (F.col("at") < F.col("last.until"))
    return found.select("event.*", F.when(holds, F.col("last").dropFields("until")).alias("known"))
