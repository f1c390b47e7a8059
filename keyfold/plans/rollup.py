"""Stored cost totals by product category and country, brought up to date by each merge.

Totals belong to a checkpoint and are stored under its id. The next merge changes only keys
that its new batches hold, so their old rows are taken out of the stored totals and their new
ones added. After a full load nothing carries over, and all rows are totalled again; so they
are when products or regions have changed since, because then rows change groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.costs import COST_KEY, COST_TIE_ORDER
from keyfold.functions.keys import null_safe_key_match
from keyfold.operators.catalog import READY, plan_merge
from keyfold.operators.merge import full_refresh, merge_history, newest_row_per_key
from keyfold.operators.totals import added_totals, totals_of
from keyfold.plans.inputs import cost_history, table
from keyfold.plans.reports import COST_ROLLUP_BY_CATEGORY_COUNTRY_SQL, products_current
from keyfold.sources.workspace import new_hidden_dir, new_run_dir, path_exists, rename

GROUPS, AMOUNTS = ("category", "country_code"), ("cogs", "acogs")

_OLD_STATE = "(SELECT * FROM cost_history WHERE file_id = (SELECT max(file_id) FROM cost_history WHERE file_id LIKE '%.SNAPSHOT%'))"
_OLD_TOTALS = f"""
SELECT category, country_code, count(*) AS key_count, count(cogs) AS cogs_count, sum(cogs) AS cogs_sum, sum(acogs) AS acogs_sum
FROM {_OLD_STATE} s
LEFT JOIN (SELECT DISTINCT * FROM products QUALIFY rank() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1) p USING (product_id)
LEFT JOIN cost_regions r ON r.region_code = s.region_code GROUP BY category, country_code
"""
ROLLUP_MAINTENANCE_SQL = f"""
WITH old AS ({_OLD_TOTALS}), merged AS ({COST_ROLLUP_BY_CATEGORY_COUNTRY_SQL}),
new AS (
  SELECT category, country_code, key_count, cogs_count, cogs_sum, acogs_sum FROM merged
  UNION ALL SELECT * FROM old WHERE NOT EXISTS (SELECT 1 FROM merged)
)
SELECT coalesce(n.category, o.category), coalesce(n.country_code, o.country_code), coalesce(n.key_count, 0),
       coalesce(n.cogs_count, 0), n.cogs_sum, n.acogs_sum, coalesce(o.key_count, 0), o.cogs_sum
FROM new n FULL JOIN old o
  ON n.category IS NOT DISTINCT FROM o.category AND n.country_code IS NOT DISTINCT FROM o.country_code
"""


class TotalsStore:
    """Totals by checkpoint id below one folder, for one state of products and regions."""

    def __init__(self, spark: SparkSession, root: str, products: DataFrame, regions: DataFrame):
        self.spark, self.products, self.regions = spark, products, regions
        # Tells masters apart, whatever the order of their rows.
        digests = [rows.agg(F.bit_xor(F.xxhash64(F.to_json(F.struct("*")))).alias("digest")).first().digest for rows in (products, regions)]
        self.root = f"{root.rstrip('/')}/masters{'-'.join(f'{(digest or 0) % 2**64:x}' for digest in digests)}"

    def grouped(self, costs: DataFrame) -> DataFrame:
        return costs.join(self.products, "product_id", "left").join(self.regions, "region_code", "left")

    def totals(self, costs: DataFrame, sign: int = 1) -> DataFrame:
        return totals_of(self.grouped(costs), GROUPS, AMOUNTS, sign)

    def holds(self, checkpoint: str) -> bool:
        return path_exists(self.spark, f"{self.root}/{checkpoint}")

    def save(self, checkpoint: str, totals: DataFrame, costs: DataFrame | None) -> None:
        """Store the totals and the rows of ``costs`` whose key repeats, since the next merge keeps one of each.

        Both appear in one rename; without ``costs``, no key repeats.
        """
        staging = new_hidden_dir(self.root, "staging")
        totals.coalesce(1).write.parquet(f"{staging}/totals")
        if costs is not None:
            several = costs.groupBy(*COST_KEY).count().where("count > 1")
            costs.join(several, null_safe_key_match(costs, several, COST_KEY), "left_semi").write.parquet(f"{staging}/repeated")
        if not rename(self.spark, staging, f"{self.root}/{checkpoint}"):
            raise OSError(f"could not store the totals of {checkpoint}")

    def read(self, checkpoint: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{checkpoint}/totals")

    def repeated(self, checkpoint: str) -> DataFrame | None:
        path = f"{self.root}/{checkpoint}/repeated"
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None


def maintain_totals(history: DataFrame, store: TotalsStore) -> tuple[DataFrame | None, DataFrame | None]:
    """Totals before and after the merge that ``history`` is ready for; None where there is no state.

    Those after it are stored under the id of the merge's checkpoint. A second run for the same
    merge finds them there and changes nothing.
    """
    plan = plan_merge(history)
    old = plan.latest_snapshot
    if old is not None and not store.holds(old):
        costs = full_refresh(history, old)
        store.save(old, store.totals(costs), costs)
    before = None if old is None else store.read(old)
    if plan.status != READY:
        return before, before
    if not store.holds(plan.snapshot_id):
        if old is not None and plan.low == old:
            store.save(plan.snapshot_id, _changed(history, store, old, plan.head), None)
        else:
            merged, _ = merge_history(history, COST_KEY, plan, tie_cols=COST_TIE_ORDER)
            store.save(plan.snapshot_id, store.totals(merged), merged)
    return before, store.read(plan.snapshot_id)


def _changed(history: DataFrame, store: TotalsStore, old: str, head: str) -> DataFrame:
    """Stored totals of ``old`` without the rows that later batches replace, and with the new ones."""

    def of_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return rows.join(keys, null_safe_key_match(rows, keys, COST_KEY), how)

    later = history.where((F.col("file_id") > F.lit(old)) & (F.col("file_id") <= F.lit(head)))
    new = newest_row_per_key(later, COST_KEY, tie_cols=COST_TIE_ORDER)
    parts = [store.read(old), store.totals(of_keys(full_refresh(history, old), later.select(*COST_KEY).distinct(), "left_semi"), -1), store.totals(new)]
    repeated = store.repeated(old)
    if repeated is not None:
        kept = of_keys(repeated, later.select(*COST_KEY).distinct(), "left_anti")
        parts += [store.totals(kept, -1), store.totals(newest_row_per_key(kept, COST_KEY, tie_cols=COST_TIE_ORDER))]
    return added_totals(parts, GROUPS)


def rollup_maintenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per category and country after the next merge, beside those of the last checkpoint."""
    products = products_current(spark, tables_dir).select("product_id", "category")
    regions = table(spark, tables_dir, "cost_regions").select("region_code", "country_code")
    store = TotalsStore(spark, new_run_dir(spark, "totals"), products, regions)
    before, after = maintain_totals(cost_history(spark, tables_dir), store)
    none = store.totals(cost_history(spark, tables_dir).limit(0))
    after, before = (none if totals is None else totals for totals in (after, before))
    old = [F.lit(0).cast("long").alias("old_key_count"), F.lit(0).cast("long").alias("old_cogs_count"), F.lit(0.0).alias("old_cogs_sum")]
    both = after.select(*GROUPS, "key_count", "cogs_count", "cogs_sum", "acogs_count", "acogs_sum", *old).unionByName(
        before.select(*GROUPS, *(F.col(c).alias(f"old_{c}") for c in ("key_count", "cogs_count", "cogs_sum"))), allowMissingColumns=True
    )
    sums = both.groupBy(*GROUPS).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in both.columns if c not in GROUPS))

    def known(amount: str) -> object:
        return F.when(F.col(f"{amount}_count") > 0, F.col(f"{amount}_sum"))

    return sums.select(
        *GROUPS, "key_count", "cogs_count", known("cogs").alias("cogs_sum"), known("acogs").alias("acogs_sum"), "old_key_count", known("old_cogs").alias("old_cogs_sum")
    )
