"""One timeline per group from validity windows that overlap.

Of the windows that hold a day, the one with the latest start is in force, then the
one with the earliest end. Sorted that way, a window is in force from its own start
until the next one starts or it ends, and comes back once later ones have ended. So
one pass over a group's sorted windows with a stack of open ones gives the timeline:
Spark sorts and spills, and a task holds only windows that are nested in each other.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python workers run this module's functions; ship them by value so that the
# package need not be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _sweep(n_group: int, names: list[str]):
    """Rows are (group columns, first day, last day, payload); runs add their own first and last day."""

    def runs_until(open_windows: list, day: int, limit: float) -> Iterator[tuple]:
        while open_windows and day < limit:
            top = open_windows[-1]
            if top[n_group + 1] < day:
                open_windows.pop()
                continue
            last = min(top[n_group + 1], limit - 1)
            yield (*top, day, last)
            day = last + 1

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, open_windows, day = None, [], 0
        fields = None

        def batch_of(runs: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*runs)) if runs else [()] * len(fields)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], names=names)

        for batch in batches:
            fields = [*batch.schema, pa.field("from", pa.int32()), pa.field("to", pa.int32())]
            runs = []
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if row[:n_group] != group:
                    runs += runs_until(open_windows, day, float("inf"))
                    group, open_windows = row[:n_group], []
                elif open_windows and open_windows[-1][n_group : n_group + 2] == row[n_group : n_group + 2]:
                    continue  # the same window again: the first one counts
                start = row[n_group]
                runs += runs_until(open_windows, day, start)
                open_windows.append(row)
                day = start
            yield batch_of(runs)
        if fields:
            yield batch_of(list(runs_until(open_windows, day, float("inf"))))

    return sweep


def timeline(
    rows: DataFrame, group_cols: Sequence[str], start: str, end: str, payload: Sequence[str], tie_cols: Sequence[str]
) -> DataFrame:
    """Longest runs of days on which one window is in force, as ``valid_from`` and ``valid_to``.

    Windows without both dates, or that end before they start, are left out. A window
    given twice counts once, with the greatest row by ``tie_cols``, nulls last.
    """
    windows = rows.where(F.col(start) <= F.col(end))
    in_order = windows.repartition(*group_cols).sortWithinPartitions(
        *group_cols, F.asc(start), F.desc(end), *[F.desc_nulls_last(c) for c in tie_cols]
    )
    days = in_order.select(*group_cols, F.unix_date(start).alias(start), F.unix_date(end).alias(end), *payload)
    schema = T.StructType([*days.schema.fields, T.StructField("valid_from", T.IntegerType()), T.StructField("valid_to", T.IntegerType())])
    runs = days.mapInArrow(_sweep(len(group_cols), schema.names), schema)
    return runs.select(
        *group_cols, *[F.date_from_unix_date(c).alias(c) for c in ("valid_from", "valid_to", start, end)], *payload
    )
