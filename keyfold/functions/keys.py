"""Key comparison and tie ordering.

Two notions of key equality coexist, as in SQL itself:

* grouping (windows, ``groupBy``, ``distinct``) treats null parts as equal, and
  null-safe joins (``<=>``) reproduce that across two frames;
* plain equality (``=``) never matches a null part, which is what an inner key
  join or a key-based exclusion uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition on every key part with ``<=>`` (null equals null)."""
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond


def plain_key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition on every key part with ``=`` (a null part never matches)."""
    cond = None
    for k in keys:
        term = left[k] == right[k]
        cond = term if cond is None else cond & term
    return cond


def desc_nulls_last(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in cols]


def payload_differs(a_cols: Sequence[Column], b_cols: Sequence[Column]) -> Column:
    """True when any pair differs, a null differing from any value."""
    cond = F.lit(False)
    for a, b in zip(a_cols, b_cols):
        cond = cond | ~a.eqNullSafe(b)
    return cond


def key_struct(keys: Sequence[str]) -> Column:
    """The key as one struct value, for counting distinct keys with nulls kept."""
    return F.struct(*[F.col(k) for k in keys])
