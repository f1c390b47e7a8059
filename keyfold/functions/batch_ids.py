"""Column expressions over batch ids.

A batch id reads ``yyyyMMdd'T'HHmmss`` optionally followed by a marker. The
markers are matched case-sensitively anywhere in the id, SNAPSHOT first, so
``T.full`` is an ordinary DELTA. Ids are only ever compared as binary strings,
which makes ``T < T.FULL < T.SNAPSHOT`` for one stamp ``T``: a checkpoint sorts
right after the batch it closes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Batch kinds and the id markers that select them.
DELTA = "DELTA"
FULL = "FULL"
SNAPSHOT = "SNAPSHOT"
FULL_MARKER = ".FULL"
SNAPSHOT_MARKER = ".SNAPSHOT"
KINDS = (DELTA, FULL, SNAPSHOT)


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def batch_kind(id_col: str | Column = "file_id") -> Column:
    """'SNAPSHOT', 'FULL' or 'DELTA' by marker; null for a null id."""
    c = _c(id_col)
    return (
        F.when(c.contains(SNAPSHOT_MARKER), F.lit(SNAPSHOT))
        .when(c.contains(FULL_MARKER), F.lit(FULL))
        .when(c.isNotNull(), F.lit(DELTA))
    )


def batch_stamp(id_col: str | Column = "file_id") -> Column:
    """Text before the first '.', or the whole id; never parsed as time."""
    return F.substring_index(_c(id_col), ".", 1)


def is_snapshot(id_col: str | Column = "file_id") -> Column:
    return _c(id_col).contains(SNAPSHOT_MARKER)


def is_full(id_col: str | Column = "file_id") -> Column:
    c = _c(id_col)
    return c.contains(FULL_MARKER) & ~c.contains(SNAPSHOT_MARKER)


def is_delta(id_col: str | Column = "file_id") -> Column:
    c = _c(id_col)
    return ~c.contains(FULL_MARKER) & ~c.contains(SNAPSHOT_MARKER)


def snapshot_id_for(head_col: str | Column) -> Column:
    """Id of the checkpoint that closes a head batch.

    A FULL head loses its '.FULL' and whatever follows it, a DELTA head gains
    '.SNAPSHOT', and a SNAPSHOT head needs no new checkpoint (null).
    """
    c = _c(head_col)
    return (
        F.when(c.contains(SNAPSHOT_MARKER), F.lit(None).cast("string"))
        .when(c.contains(FULL_MARKER), F.concat(F.substring_index(c, FULL_MARKER, 1), F.lit(SNAPSHOT_MARKER)))
        .otherwise(F.concat(c, F.lit(SNAPSHOT_MARKER)))
    )


def stamp_time(id_col: str | Column = "file_id") -> Column:
    """The id's first 15 characters read as a zone-free ``yyyyMMdd'T'HHmmss`` time.

    Built from its digit groups so that no session time zone is involved; an id
    that is not such a stamp gives null instead of an error.
    """
    c = _c(id_col)

    def part(pos: int, length: int) -> Column:
        return F.substring(c, pos, length).try_cast("int")

    return F.when(
        F.substring(c, 1, 15).rlike(r"^[0-9]{8}T[0-9]{6}$"),
        F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), part(14, 2)),
    )


# Plain-Python twins, used only on the few batch bounds collected to the driver.


def kind_of(file_id: str | None) -> str | None:
    if file_id is None:
        return None
    if SNAPSHOT_MARKER in file_id:
        return SNAPSHOT
    if FULL_MARKER in file_id:
        return FULL
    return DELTA


def stamp_of(file_id: str | None) -> str | None:
    return None if file_id is None else file_id.split(".", 1)[0]


def snapshot_id_of(head: str | None) -> str | None:
    kind = kind_of(head)
    if kind is None or kind == SNAPSHOT:
        return None
    if kind == FULL:
        return head[: head.index(FULL_MARKER)] + SNAPSHOT_MARKER
    return head + SNAPSHOT_MARKER
