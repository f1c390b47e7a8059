"""Every job whose result is also stated in plain SQL returns exactly that SQL's rows on DuckDB."""

from __future__ import annotations

import pytest

from keyfold.plans import catalog, merge
from tests.oracle import assert_same_rows, rows_of, sql_rows

CASES = [
    ("batch_catalog", catalog.batch_catalog, catalog.BATCH_CATALOG_SQL),
    ("batch_kind", catalog.batch_kind, catalog.BATCH_KIND_SQL),
    ("batch_stamp", catalog.batch_stamp, catalog.BATCH_STAMP_SQL),
    ("latest_batch", catalog.latest_batch, catalog.LATEST_BATCH_SQL),
    ("latest_batch_of_kind", catalog.latest_batch_of_kind, catalog.LATEST_BATCH_OF_KIND_SQL),
    ("base_batch", catalog.base_batch, catalog.BASE_BATCH_SQL),
    ("replay_range", catalog.replay_range, catalog.REPLAY_RANGE_SQL),
    ("next_snapshot_id", catalog.next_snapshot_id, catalog.NEXT_SNAPSHOT_ID_SQL),
    ("merge_status", catalog.merge_status, catalog.MERGE_STATUS_SQL),
    ("unmerged_batches", catalog.unmerged_batches, catalog.UNMERGED_BATCHES_SQL),
    ("build_snapshot", merge.build_snapshot, merge.BUILD_SNAPSHOT_SQL),
    ("full_refresh", merge.full_refresh, merge.FULL_REFRESH_SQL),
    ("stamp_provenance", merge.stamp_provenance, merge.STAMP_PROVENANCE_SQL),
    ("extract_delta", merge.extract_delta, merge.EXTRACT_DELTA_SQL),
    ("snapshot_as_of_batch", merge.snapshot_as_of_batch, merge.SNAPSHOT_AS_OF_BATCH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(rows_of(job(spark, sf001)), sql_rows(sf001, sql))


def _more_cases():
    from keyfold.plans import io, landing, publish

    return [
        ("history_scan", io.history_scan, io.HISTORY_SCAN_SQL),
        ("empty_like", io.empty_like, io.EMPTY_LIKE_SQL),
        ("safe_read", io.safe_read, io.SAFE_READ_SQL),
        ("partitioned_write", io.partitioned_write, io.PARTITIONED_WRITE_SQL),
        ("merge_job", publish.merge_job, publish.MERGE_JOB_SQL),
        ("checkpoint_append", publish.checkpoint_append, publish.CHECKPOINT_APPEND_SQL),
        ("coalesced_write", publish.coalesced_write, publish.MERGE_JOB_SQL),
        ("bad_records", publish.bad_records, publish.BAD_RECORDS_SQL),
        ("publish_validated_delta", publish.publish_validated_delta, publish.PUBLISH_VALIDATED_DELTA_SQL),
        ("merge_rerun_after_failure", publish.merge_rerun_after_failure, publish.MERGE_JOB_SQL),
        ("duplicate_deliveries", landing.duplicate_deliveries, landing.DUPLICATE_DELIVERIES_SQL),
        ("landing_arrival_lag", landing.landing_arrival_lag, landing.LANDING_ARRIVAL_LAG_SQL),
    ]


@pytest.mark.parametrize("name", [c[0] for c in _more_cases()])
def test_io_and_publish_match_sql(spark, sf001, name):
    _, job, sql = next(c for c in _more_cases() if c[0] == name)
    assert_same_rows(rows_of(job(spark, sf001)), sql_rows(sf001, sql))


def _report_cases():
    from keyfold.plans import keyed, reports, restatement

    return [
        ("upsert", keyed.upsert, keyed.UPSERT_SQL),
        ("key_join", keyed.key_join, keyed.KEY_JOIN_SQL),
        ("drop_side_columns", keyed.drop_side_columns, keyed.DROP_SIDE_COLUMNS_SQL),
        ("exclude_bad_keys", keyed.exclude_bad_keys, keyed.EXCLUDE_BAD_KEYS_SQL),
        ("unqualify_columns", keyed.unqualify_columns, keyed.UNQUALIFY_COLUMNS_SQL),
        ("products_current", reports.products_current, reports.PRODUCTS_CURRENT_SQL),
        ("products_without_cost", reports.products_without_cost, reports.PRODUCTS_WITHOUT_COST_SQL),
        ("costs_without_product", reports.costs_without_product, reports.COSTS_WITHOUT_PRODUCT_SQL),
        ("snapshot_enriched", reports.snapshot_enriched, reports.SNAPSHOT_ENRICHED_SQL),
        ("cost_rollup_by_category_country", reports.cost_rollup_by_category_country, reports.COST_ROLLUP_BY_CATEGORY_COUNTRY_SQL),
        ("region_rollup_hierarchy", reports.region_rollup_hierarchy, reports.REGION_ROLLUP_HIERARCHY_SQL),
        ("cost_as_of_date", reports.cost_as_of_date, reports.COST_AS_OF_DATE_SQL),
        ("cost_restatement", restatement.cost_restatement, restatement.COST_RESTATEMENT_SQL),
        ("cost_timeline", reports.cost_timeline, reports.COST_TIMELINE_SQL),
    ]


@pytest.mark.parametrize("name", [c[0] for c in _report_cases()])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reports_match_sql(spark, data_root, name, scale):
    import os

    tables = os.path.join(data_root, scale)
    _, job, sql = next(c for c in _report_cases() if c[0] == name)
    assert_same_rows(rows_of(job(spark, tables)), sql_rows(tables, sql))
