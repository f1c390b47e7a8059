"""Review of manual cost adjustments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.costs import COST_KEY, COST_PAYLOAD, COST_TIE_ORDER
from keyfold.operators.asof import known_at
from keyfold.plans.inputs import cost_history, table

ADJUSTMENT_CONTEXT_SQL = """
WITH a AS (SELECT DISTINCT * EXCLUDE note, strftime(adjusted_at, '%Y%m%dT%H%M%S') AS t FROM cost_adjustments),
ids AS (SELECT DISTINCT file_id FROM cost_history),
s AS (
  SELECT adjustment_id, max(file_id) AS head,
         max(file_id) FILTER (WHERE file_id LIKE '%.FULL%' OR file_id LIKE '%.SNAPSHOT%') AS base
  FROM a JOIN ids ON split_part(file_id, '.', 1) <= t GROUP BY adjustment_id
)
SELECT a.adjustment_id, a.product_id, a.region_code, a.start_date, a.end_date, a.adjusted_at, a.cogs, a.acogs, a.ocogs,
       h.cogs, h.acogs, h.ocogs, h.file_id
FROM a LEFT JOIN s USING (adjustment_id)
LEFT JOIN cost_history h
  ON h.file_id BETWEEN s.base AND s.head AND h.product_id IS NOT DISTINCT FROM a.product_id
  AND h.region_code IS NOT DISTINCT FROM a.region_code AND h.start_date IS NOT DISTINCT FROM a.start_date
  AND h.end_date IS NOT DISTINCT FROM a.end_date
QUALIFY row_number() OVER (PARTITION BY a.adjustment_id ORDER BY h.file_id DESC NULLS LAST, h.cogs DESC NULLS LAST,
                           h.acogs DESC NULLS LAST, h.ocogs DESC NULLS LAST, h.o_file_id DESC NULLS LAST) = 1
"""


def adjustment_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each adjustment beside the cost that was known when it was made; re-sent copies count once."""
    adjustments = table(spark, tables_dir, "cost_adjustments").dropDuplicates(["adjustment_id"])
    adjustments = adjustments.select("adjustment_id", *COST_KEY, "adjusted_at", *COST_PAYLOAD)
    # Written like a batch stamp: 2024-03-01 02:00:00.5 becomes 20240301T020000.
    stamp = F.translate(F.substring(F.col("adjusted_at").cast("string"), 1, 19), " -:", "T")
    found = known_at(cost_history(spark, tables_dir), adjustments, COST_KEY, stamp, COST_TIE_ORDER)
    known = [F.col(f"known.{c}").alias(f"known_{c}") for c in (*COST_PAYLOAD, "file_id")]
    return found.select(*adjustments.columns, *known)
