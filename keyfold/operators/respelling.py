"""Joining the rows of keys that were split over several spellings of one code."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.functions.batch_ids import is_snapshot
from keyfold.functions.keys import desc_nulls_last
from keyfold.operators import lineage


def join_spellings(
    state: DataFrame,
    history: DataFrame,
    fixes: Mapping[str, str],
    keys: Sequence[str],
    tie_cols: Sequence[str],
    checkpoint: str | None,
    code_col: str = "region_code",
) -> DataFrame:
    """``state`` with each code of ``fixes`` replaced, and one row where spellings then share a key.

    The row with the newest source stays, then the greatest by ``tie_cols``. A row taken over
    from ``checkpoint``, the newest one, is traced through ``history`` to the batch that supplied
    it. Only codes with several spellings are traced and compared; all other rows pass.
    """
    affected = F.col(code_col).isin(sorted({*fixes, *fixes.values()}))
    split = state.where(affected)
    source = F.col("file_id")
    if checkpoint is not None:
        related = history.where(affected)
        batches = lineage.chain_batch_ids(related, [checkpoint])
        chains = lineage.versions_by_key(related, keys, [], tie_cols, batch_ids=batches)
        origins = lineage.trace_origins(lineage.trace(chains, F.lit(checkpoint), keys), keys)
        origins = origins.select(*[F.col(k).alias(f"traced_{k}") for k in keys], F.col("origin_file_id").alias("__origin"))
        same = F.lit(True)
        for k in keys:
            same &= F.col(k).eqNullSafe(F.col(f"traced_{k}"))
        split = split.join(origins, same, "left").select(*state.columns, "__origin")
        source = F.when(is_snapshot("file_id"), F.coalesce("__origin", "file_id")).otherwise(F.col("file_id"))
    split = split.withColumn("__source", source).withColumn("__spelling", F.col(code_col)).replace(dict(fixes), subset=[code_col])
    key = Window.partitionBy(*keys)
    newest = key.orderBy(F.col("__source").desc(), *desc_nulls_last(tie_cols))
    ranked = split.withColumn("__rank", F.row_number().over(newest)).withColumn(
        "__alone", F.min("__spelling").over(key) == F.max("__spelling").over(key)
    )
    joined = ranked.where("__rank = 1 OR __alone").select(*state.columns)
    return state.where(~affected | F.col(code_col).isNull()).unionByName(joined)
