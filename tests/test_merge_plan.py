"""The merge plan's rules, on bounds alone (no Spark job needed)."""

from __future__ import annotations

import pytest

from keyfold.operators.catalog import EMPTY, NO_BASE, READY, UP_TO_DATE, MergePlan, choose_base


@pytest.mark.parametrize(
    "full,snapshot,base",
    [
        ("T2.FULL", "T1.SNAPSHOT", "T2.FULL"),
        ("T1.FULL", "T2.SNAPSHOT", "T2.SNAPSHOT"),
        ("T1.FULL", "T1.SNAPSHOT", "T1.SNAPSHOT"),  # equal stamps: the checkpoint wins
        (None, "T1.SNAPSHOT", "T1.SNAPSHOT"),
        ("T1.FULL", None, "T1.FULL"),
        (None, None, None),
    ],
)
def test_base_is_the_newer_stamp_with_checkpoints_winning_ties(full, snapshot, base):
    assert choose_base(full, snapshot) == base


@pytest.mark.parametrize(
    "plan,status,low,snapshot_id",
    [
        (MergePlan(None, None, None, None), EMPTY, None, None),
        (MergePlan("T3.SNAPSHOT", "T1.FULL", "T3.SNAPSHOT", "T2"), UP_TO_DATE, None, None),
        (MergePlan("T3.FULL", "T3.FULL", None, "T2"), READY, "T3.FULL", "T3.SNAPSHOT"),
        (MergePlan("T3", "T1.FULL", "T2.SNAPSHOT", "T3"), READY, "T2.SNAPSHOT", "T3.SNAPSHOT"),
        (MergePlan("T3", None, None, "T3"), NO_BASE, None, None),
        (MergePlan("T3", None, None, "T3", bootstrap=True), READY, None, "T3.SNAPSHOT"),
        (MergePlan("T3.full", None, None, "T3.full"), NO_BASE, None, None),
    ],
    ids=["empty", "snapshot_head", "full_head", "delta_on_base", "no_base", "bootstrap", "lower_case_full"],
)
def test_status_range_and_next_id(plan, status, low, snapshot_id):
    assert plan.status == status
    assert plan.low == low
    assert plan.snapshot_id == snapshot_id
