"""Reporting jobs over the current costs, the product master and the region table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.costs import COST_KEY, COST_PAYLOAD, COST_TIE_ORDER
from keyfold.operators.merge import representative_row_per_key
from keyfold.operators.suggestions import similar_codes
from keyfold.operators.timeline import timeline
from keyfold.plans.inputs import cost_history, table
from keyfold.plans.merge import BUILD_SNAPSHOT_SQL, snapshot

# Default day of the as-of lookup.
AS_OF_DEFAULT = dt.date(2024, 3, 15)

PRODUCTS_CURRENT_SQL = """
SELECT DISTINCT * FROM products
QUALIFY rank() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1
"""

PRODUCTS_WITHOUT_COST_SQL = f"""
SELECT p.product_id, p.product_name, p.category FROM ({PRODUCTS_CURRENT_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM ({BUILD_SNAPSHOT_SQL}) s WHERE s.product_id = p.product_id)
"""

COSTS_WITHOUT_PRODUCT_SQL = f"""
SELECT s.product_id, s.region_code, s.start_date, s.end_date, s.cogs, s.file_id FROM ({BUILD_SNAPSHOT_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id)
"""

SNAPSHOT_ENRICHED_SQL = f"""
SELECT s.product_id, s.region_code, s.start_date, s.end_date, s.cogs, s.acogs, s.ocogs, s.file_id,
       p.product_name, p.category, r.country_code, r.currency
FROM ({BUILD_SNAPSHOT_SQL}) s
LEFT JOIN ({PRODUCTS_CURRENT_SQL}) p ON p.product_id = s.product_id
LEFT JOIN cost_regions r ON r.region_code = s.region_code
"""

COST_ROLLUP_BY_CATEGORY_COUNTRY_SQL = f"""
SELECT category, country_code, count(*) AS key_count, count(cogs) AS cogs_count, sum(cogs) AS cogs_sum,
       avg(cogs) AS cogs_avg, min(cogs) AS cogs_min, max(cogs) AS cogs_max, sum(acogs) AS acogs_sum
FROM ({SNAPSHOT_ENRICHED_SQL}) GROUP BY category, country_code
"""

REGION_ROLLUP_HIERARCHY_SQL = f"""
WITH RECURSIVE up(region_code, ancestor, depth) AS (
  SELECT region_code, region_code, 0 FROM cost_regions
  UNION ALL
  SELECT up.region_code, p.parent_code, up.depth + 1 FROM up JOIN cost_regions p ON p.region_code = up.ancestor
  WHERE p.parent_code IS NOT NULL AND up.depth < (SELECT count(*) FROM cost_regions)
),
pairs AS (SELECT DISTINCT region_code, ancestor FROM up),
per_region AS (SELECT region_code, count(*) AS n, sum(cogs) AS total FROM ({BUILD_SNAPSHOT_SQL}) GROUP BY region_code)
SELECT r.region_code, coalesce(sum(pr.n), 0) AS row_count, sum(pr.total) AS total_cogs
FROM cost_regions r
LEFT JOIN pairs ON pairs.ancestor = r.region_code
LEFT JOIN per_region pr ON pr.region_code = pairs.region_code
GROUP BY r.region_code
"""

COST_AS_OF_DATE_SQL = f"""
SELECT product_id, region_code, start_date, end_date, cogs, acogs, ocogs FROM ({BUILD_SNAPSHOT_SQL})
WHERE start_date IS NOT NULL AND end_date IS NOT NULL
  AND start_date <= DATE '{AS_OF_DEFAULT.isoformat()}' AND DATE '{AS_OF_DEFAULT.isoformat()}' <= end_date
QUALIFY row_number() OVER (PARTITION BY product_id, region_code ORDER BY start_date DESC, end_date ASC) = 1
"""


def products_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of each product of the master export."""
    return representative_row_per_key(table(spark, tables_dir, "products"), ["product_id"], ["updated_at"])


def products_without_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with no current cost row in any region."""
    current = snapshot(cost_history(spark, tables_dir)).select("product_id")
    products = products_current(spark, tables_dir)
    return products.join(current, "product_id", "left_anti").select("product_id", "product_name", "category")


def costs_without_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cost rows whose product is missing from the master (a null product counts as missing)."""
    current = snapshot(cost_history(spark, tables_dir))
    products = table(spark, tables_dir, "products").select("product_id").distinct()
    return current.join(products, current["product_id"] == products["product_id"], "left_anti").select(
        *COST_KEY, "cogs", "file_id"
    )


def product_id_suggestions(spark: SparkSession, tables_dir: str, most: int = 3) -> DataFrame:
    """For costed products that the master lacks, master products whose id differs by one typing error.

    Up to ``most`` for each, those first whose typical cost is closest (``cost_gap``, as a part of the
    larger one; null if the suggested product has no cost yet).
    """
    current = snapshot(cost_history(spark, tables_dir))
    costs = current.groupBy("product_id").agg(F.count("*").alias("cost_rows"), F.percentile_approx("cogs", 0.5).alias("cost"))
    known = table(spark, tables_dir, "products").select("product_id").distinct()
    unknown = costs.join(known, "product_id", "left_anti")
    similar = similar_codes(unknown, known, "product_id")
    found = unknown.join(similar, F.col("product_id") == F.col("code")).join(costs.select(F.col("product_id").alias("similar"), F.col("cost").alias("other")), "similar", "left")
    gap = F.try_divide(F.abs(F.col("cost") - F.col("other")), F.greatest(F.abs("cost"), F.abs("other")))
    order = Window.partitionBy("product_id").orderBy(F.asc_nulls_last("cost_gap"), "similar")
    ranked = found.withColumn("cost_gap", gap).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("product_id", "cost_rows", "rank", F.col("similar").alias("suggested_id"), "cost_gap")


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = snapshot(cost_history(spark, tables_dir))
    products = products_current(spark, tables_dir).select("product_id", "product_name", "category")
    regions = table(spark, tables_dir, "cost_regions").select("region_code", "country_code", "currency")
    return current.join(products, "product_id", "left").join(regions, "region_code", "left")


def snapshot_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current costs with product name and category, and region country and currency."""
    return _enriched(spark, tables_dir).select(
        *COST_KEY, *COST_PAYLOAD, "file_id", "product_name", "category", "country_code", "currency"
    )


def cost_rollup_by_category_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost statistics per product category and country, amounts in local currency."""
    return (
        _enriched(spark, tables_dir)
        .groupBy("category", "country_code")
        .agg(
            F.count(F.lit(1)).alias("key_count"),
            F.count("cogs").alias("cogs_count"),
            F.sum("cogs").alias("cogs_sum"),
            F.avg("cogs").alias("cogs_avg"),
            F.min("cogs").alias("cogs_min"),
            F.max("cogs").alias("cogs_max"),
            F.sum("acogs").alias("acogs_sum"),
        )
    )


def region_ancestors(spark: SparkSession, regions: DataFrame) -> DataFrame:
    """(region_code, ancestor) pairs of the region tree, each region its own ancestor.

    A recursive query over the parent pointers; the depth bound is the number
    of regions, so even a cyclic tree ends, each pair counted once.
    """
    regions.select("region_code", "parent_code").createOrReplaceTempView("keyfold_region_edges")
    return spark.sql(
        f"""
        WITH RECURSIVE up(region_code, ancestor, depth) MAX RECURSION LEVEL {regions.count() + 2} AS (
          SELECT region_code, region_code, 0 FROM keyfold_region_edges
          UNION ALL
          SELECT up.region_code, p.parent_code, up.depth + 1
          FROM up JOIN keyfold_region_edges p ON p.region_code = up.ancestor
          WHERE p.parent_code IS NOT NULL AND up.depth < (SELECT count(*) FROM keyfold_region_edges)
        )
        SELECT DISTINCT region_code, ancestor FROM up
        """
    )


def region_rollup_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows and total cost per region, including every region below it."""
    regions = table(spark, tables_dir, "cost_regions")
    # Aggregate per region first: the tree join then works on one row per region.
    per_region = (
        snapshot(cost_history(spark, tables_dir))
        .groupBy("region_code")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("cogs").alias("total"))
    )
    pairs = region_ancestors(spark, regions)
    rolled = (
        pairs.join(per_region, "region_code", "inner")
        .groupBy("ancestor")
        .agg(F.sum("n").alias("row_count"), F.sum("total").alias("total_cogs"))
    )
    return (
        regions.select("region_code")
        .join(rolled, regions["region_code"] == rolled["ancestor"], "left")
        .select(
            regions["region_code"],
            F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
            F.col("total_cogs"),
        )
    )


def cost_as_of_date(spark: SparkSession, tables_dir: str, day: dt.date = AS_OF_DEFAULT) -> DataFrame:
    """Cost valid on ``day`` per product and region; overlapping windows go to the latest start."""
    current = snapshot(cost_history(spark, tables_dir))
    d = F.lit(day)
    valid = current.where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("start_date") <= d) & (d <= F.col("end_date"))
    )
    w = Window.partitionBy("product_id", "region_code").orderBy(F.col("start_date").desc(), F.col("end_date").asc())
    return (
        valid.withColumn("__keyfold_rank", F.row_number().over(w))
        .where(F.col("__keyfold_rank") == 1)
        .select("product_id", "region_code", "start_date", "end_date", *COST_PAYLOAD)
    )


COST_TIMELINE_SQL = f"""
WITH w AS (
  SELECT * FROM ({BUILD_SNAPSHOT_SQL}) WHERE start_date <= end_date
  QUALIFY row_number() OVER (PARTITION BY product_id, region_code, start_date, end_date ORDER BY cogs DESC NULLS LAST,
                             acogs DESC NULLS LAST, ocogs DESC NULLS LAST, o_file_id DESC NULLS LAST) = 1
), points AS (
  SELECT product_id, region_code, start_date AS day FROM w UNION SELECT product_id, region_code, end_date + 1 FROM w
), spans AS (
  SELECT *, lead(day) OVER (PARTITION BY product_id, region_code ORDER BY day) AS next_day FROM points
), in_force AS (
  SELECT w.*, day, next_day FROM spans s JOIN w ON s.product_id IS NOT DISTINCT FROM w.product_id
    AND s.region_code IS NOT DISTINCT FROM w.region_code AND day BETWEEN start_date AND end_date
  QUALIFY row_number() OVER (PARTITION BY w.product_id, w.region_code, day ORDER BY start_date DESC, end_date) = 1
), marked AS (
  SELECT *, CASE WHEN lag(next_day) OVER o = day AND lag(start_date) OVER o = start_date AND lag(end_date) OVER o = end_date
                 THEN 0 ELSE 1 END AS starts
  FROM in_force WINDOW o AS (PARTITION BY product_id, region_code ORDER BY day)
), runs AS (SELECT *, sum(starts) OVER (PARTITION BY product_id, region_code ORDER BY day) AS run FROM marked)
SELECT product_id, region_code, min(day) AS valid_from, max(next_day) - 1 AS valid_to, start_date, end_date,
       any_value(cogs) AS cogs, any_value(acogs) AS acogs, any_value(ocogs) AS ocogs
FROM runs GROUP BY product_id, region_code, run, start_date, end_date
"""


def cost_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current costs as one timeline per product and region, for systems that take one cost a day."""
    current = snapshot(cost_history(spark, tables_dir))
    return timeline(current, ("product_id", "region_code"), "start_date", "end_date", COST_PAYLOAD, COST_TIE_ORDER)
