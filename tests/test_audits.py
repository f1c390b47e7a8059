"""Hand-worked results of audit reports on small histories made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from keyfold.costs import HISTORY_SCHEMA
from keyfold.plans import catalog

DAY = dt.date(2024, 5, 1)

# The full load T1 and the delta T2 went into the checkpoint of T2; T3 is still to be merged.
MERGED = [
    ("a", 10.0, None, "T1.FULL"),
    ("b", 20.0, None, "T1.FULL"),
    ("b", 25.0, None, "T2"),
    ("a", 10.0, "T1.FULL", "T2.SNAPSHOT"),
    ("b", 25.0, "T2", "T2.SNAPSHOT"),
]
DELTA_HEAD = [*MERGED, ("a", 5.0, None, "T3"), ("c", 1.0, None, "T3")]
FULL_HEAD = [*DELTA_HEAD, ("a", 12.0, None, "T4.FULL"), ("b", 25.0, None, "T4.FULL")]
HEADS = {"snapshot": MERGED, "delta": DELTA_HEAD, "full": FULL_HEAD}


@pytest.fixture
def tables(spark, tmp_path):
    def write(rows):
        history = [(key, DAY, None, cost, cost, cost, parent, batch, "R") for key, cost, parent, batch in rows]
        spark.createDataFrame(history, HISTORY_SCHEMA).write.parquet(f"{tmp_path}/cost_history.parquet")
        return str(tmp_path)

    return write


@pytest.mark.parametrize(
    "head,expected",
    [
        ("snapshot", []),
        ("delta", []),
        # The full load came before T3 was merged.
        ("full", [("T3", 2, "T4.FULL")]),
    ],
)
def test_batches_that_no_checkpoint_took_in(spark, tables, head, expected):
    assert [tuple(r) for r in catalog.unmerged_batches(spark, tables(HEADS[head])).collect()] == expected


def test_a_late_batch_counts_as_unmerged(spark, tables):
    rows = [*MERGED, ("a", 7.0, None, "T1X"), ("a", 7.0, None, "T1X")]
    assert [tuple(r) for r in catalog.unmerged_batches(spark, tables(rows)).collect()] == [("T1X", 2, "T2.SNAPSHOT")]
