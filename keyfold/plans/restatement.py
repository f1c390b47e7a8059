"""Restated costs: what was valid on a closing day, as booked then and as known now."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.costs import COST_KEY, COST_PAYLOAD, COST_TIE_ORDER
from keyfold.functions.batch_ids import batch_stamp
from keyfold.functions.keys import payload_differs
from keyfold.operators.merge import newest_row_per_key, state_of
from keyfold.plans.inputs import cost_history
from keyfold.plans.merge import snapshot_as_of_sql

CLOSING_DAYS = (dt.date(2024, 1, 31), dt.date(2024, 2, 29))


def _valid_rows(history: DataFrame, days: Sequence[dt.date], state: str) -> DataFrame:
    """Rows of a history's merged state under each of the days on which they are valid."""
    rows = newest_row_per_key(state_of(history, COST_KEY, tie_cols=COST_TIE_ORDER), COST_KEY, tie_cols=COST_TIE_ORDER)
    valid = F.filter(F.array(*map(F.lit, days)), lambda d: (F.col("start_date") <= d) & (d <= F.col("end_date")))
    return rows.withColumn("closing_day", F.explode(valid)).withColumn("state", F.lit(state))


def cost_restatement(spark: SparkSession, tables_dir: str, closing_days: Sequence[dt.date] = CLOSING_DAYS) -> DataFrame:
    """Costs valid on each closing day that have changed since, per product and region.

    Booked is what the batches stamped up to the end of that day gave, restated what all batches
    give. A cost known in one of the two states only is listed too. Both states are reduced in one
    aggregate, so that they need no join.
    """
    history = cost_history(spark, tables_dir)
    days = sorted(set(closing_days))
    rows = [_valid_rows(history, days, "restated")]
    for day in days:
        rows.append(_valid_rows(history.where(batch_stamp() <= F.lit(f"{day:%Y%m%d}T235959")), [day], "booked"))
    # The latest start is in force, then the earliest end.
    chosen = F.struct("start_date", -F.unix_date("end_date"), *COST_PAYLOAD, "file_id")
    picked = (
        reduce(DataFrame.unionByName, rows)
        .groupBy("closing_day", "product_id", "region_code")
        .agg(*[F.max(F.when(F.col("state") == s, chosen)).alias(s) for s in ("booked", "restated")])
    )
    booked, restated = ([F.col(f"{s}.{c}") for c in COST_PAYLOAD] for s in ("booked", "restated"))
    changed = F.col("booked").isNull() | F.col("restated").isNull() | payload_differs(booked, restated)
    values = [F.col(f"{s}.{c}").alias(f"{s}_{c}") for c in (*COST_PAYLOAD, "file_id") for s in ("booked", "restated")]
    return picked.where(changed).select("closing_day", "product_id", "region_code", *values)


def _valid_sql(last_id: str, day: dt.date) -> str:
    return f"""(
  SELECT product_id, region_code, cogs, acogs, ocogs, file_id FROM (
    SELECT * FROM ({snapshot_as_of_sql(last_id)})
    QUALIFY row_number() OVER (PARTITION BY product_id, region_code, start_date, end_date ORDER BY file_id DESC,
      cogs DESC NULLS LAST, acogs DESC NULLS LAST, ocogs DESC NULLS LAST, o_file_id DESC NULLS LAST) = 1)
  WHERE DATE '{day}' BETWEEN start_date AND end_date
  QUALIFY row_number() OVER (PARTITION BY product_id, region_code ORDER BY start_date DESC, end_date) = 1)"""


# Ids of one stamp end in nothing or a marker after a dot, so all of them sort below "<stamp>.~".
COST_RESTATEMENT_SQL = " UNION ALL ".join(
    f"""
SELECT DATE '{day}' AS closing_day, coalesce(b.product_id, r.product_id), coalesce(b.region_code, r.region_code),
       b.cogs, r.cogs, b.acogs, r.acogs, b.ocogs, r.ocogs, b.file_id, r.file_id
FROM {_valid_sql(f"{day:%Y%m%d}T235959.~", day)} b FULL JOIN {_valid_sql("~", day)} r
  ON b.product_id IS NOT DISTINCT FROM r.product_id AND b.region_code IS NOT DISTINCT FROM r.region_code
WHERE b.file_id IS NULL OR r.file_id IS NULL OR (b.cogs, b.acogs, b.ocogs) IS DISTINCT FROM (r.cogs, r.acogs, r.ocogs)
"""
    for day in CLOSING_DAYS
)
