"""Keyed jobs over the current costs: adjustments, flagged keys and join clean-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.costs import COST_KEY, COST_PAYLOAD, HISTORY_COLUMNS
from keyfold.operators import keyed as ops
from keyfold.operators import merge as merge_ops
from keyfold.operators.merge import representative_row_per_key
from keyfold.plans.inputs import cost_history, table
from keyfold.plans.merge import BUILD_SNAPSHOT_SQL, EXTRACT_DELTA_SQL, snapshot

_KEY_EQ = """a.product_id = b.product_id AND a.region_code = b.region_code
       AND a.start_date = b.start_date AND a.end_date = b.end_date"""
_KEY_NULL_SAFE = """a.product_id IS NOT DISTINCT FROM b.product_id AND a.region_code IS NOT DISTINCT FROM b.region_code
       AND a.start_date IS NOT DISTINCT FROM b.start_date AND a.end_date IS NOT DISTINCT FROM b.end_date"""

UPSERT_SQL = f"""
WITH s AS ({BUILD_SNAPSHOT_SQL}),
a AS (
  SELECT * FROM cost_adjustments
  QUALIFY row_number() OVER (PARTITION BY product_id, region_code, start_date, end_date
                             ORDER BY adjusted_at DESC, adjustment_id DESC) = 1
)
SELECT product_id, region_code, start_date, end_date, cogs, acogs, ocogs,
       CAST(NULL AS VARCHAR) AS file_id, adjustment_id FROM a
UNION ALL
SELECT product_id, region_code, start_date, end_date, cogs, acogs, ocogs, file_id, CAST(NULL AS BIGINT)
FROM s b WHERE NOT EXISTS (SELECT 1 FROM a WHERE {_KEY_NULL_SAFE})
"""

KEY_JOIN_SQL = f"""
SELECT a.product_id, a.region_code, a.start_date, a.end_date, a.cogs, a.file_id, b.flag_id, b.reason, b.flagged_at
FROM ({BUILD_SNAPSHOT_SQL}) a JOIN bad_keys b ON {_KEY_EQ}
"""

DROP_SIDE_COLUMNS_SQL = f"""
SELECT a.* FROM ({BUILD_SNAPSHOT_SQL}) a JOIN bad_keys b ON {_KEY_EQ}
"""

EXCLUDE_BAD_KEYS_SQL = f"""
SELECT DISTINCT * FROM ({EXTRACT_DELTA_SQL}) a
WHERE NOT EXISTS (SELECT 1 FROM bad_keys b WHERE {_KEY_EQ})
"""

UNQUALIFY_COLUMNS_SQL = BUILD_SNAPSHOT_SQL


def current_adjustments(adjustments: DataFrame) -> DataFrame:
    """One adjustment per key: the latest, then the greatest id; re-sent copies count once."""
    return representative_row_per_key(adjustments, COST_KEY, ("adjusted_at", "adjustment_id"))


def upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manual adjustments applied over the current snapshot; an adjustment replaces its key's row."""
    current = snapshot(cost_history(spark, tables_dir)).select(
        *COST_KEY, *COST_PAYLOAD, "file_id", F.lit(None).cast("bigint").alias("adjustment_id")
    )
    adjustments = current_adjustments(table(spark, tables_dir, "cost_adjustments")).select(
        *COST_KEY, *COST_PAYLOAD, F.lit(None).cast("string").alias("file_id"), "adjustment_id"
    )
    return ops.upsert(current, adjustments, COST_KEY).select(
        *COST_KEY, *COST_PAYLOAD, "file_id", "adjustment_id"
    )


def key_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows matched with flagged keys (plain equality, one row per matching flag)."""
    current = snapshot(cost_history(spark, tables_dir))
    flags = table(spark, tables_dir, "bad_keys")
    joined = ops.key_join(current, flags, COST_KEY)
    return joined.select(
        *[current[k] for k in COST_KEY], current["cogs"], current["file_id"], flags["flag_id"], flags["reason"], flags["flagged_at"]
    )


def drop_side_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key join with every flag-side column dropped, key copies included."""
    current = snapshot(cost_history(spark, tables_dir))
    flags = table(spark, tables_dir, "bad_keys")
    return ops.drop_side_columns(ops.key_join(current, flags, COST_KEY), flags)


def exclude_bad_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct delta rows whose key is not flagged; rows with a null key part always stay."""
    delta = merge_ops.extract_delta(snapshot(cost_history(spark, tables_dir)))
    return ops.exclude_keys(delta, table(spark, tables_dir, "bad_keys"), COST_KEY).select(*HISTORY_COLUMNS)


def unqualify_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot selected through an alias, every column under its bare name."""
    return ops.unqualify_columns(snapshot(cost_history(spark, tables_dir)), "snap")
