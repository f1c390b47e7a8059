"""A set of query vectors scored against all vectors, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.llm.staging import task_count

# Vectors of a block at most, and those worth a task of their own; each block lists its own best.
BLOCK, WORTH = 32_768, 2_048
# Queries and vectors scored at a time.
QUERIES, ROWS = 256, 8_192
# Bounds of scores.
MOST, LEAST = 2**62, -(2**62)


def finite(vector: Column) -> Column:
    """Whether a vector is not null and all its components are finite."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))), F.lit(False))


def matrix_of(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    """Vectors of one length as rows of whole numbers: each component x becomes floor(scale * x)."""
    flat = vectors.combine_chunks()
    return np.floor(scale * flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(len(flat), -1)


def exact_as_floats(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether no inner product of the rows can lose a digit as a float."""
    return not a.size or not b.size or np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2**53


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows; those beyond MOST or LEAST count as these."""
    if exact_as_floats(a, b):
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, LEAST, MOST).astype(np.int64)


def best(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of the ``k`` highest allowed scores of each row, ties to smaller ids."""
    if np.count_nonzero(allowed) > 8 * k * len(allowed):
        held = np.where(allowed, scores, LEAST - 1)
        allowed = allowed & (held >= np.partition(held, -k, axis=1)[:, -k, None])
    i, j = np.nonzero(allowed)
    order = np.lexsort((ids[j], -scores[i, j], i))
    i, j = i[order], j[order]
    first = np.arange(len(i)) - np.searchsorted(i, i) < k
    return i[first], j[first]


def top(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each query's entries the ``k`` with the highest scores, ties to smaller ids."""
    order = np.lexsort((vec, -score, query))
    query, vec, score = query[order], vec[order], score[order]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[first], vec[first], score[first]


def tiles(n_queries: int, n_rows: int) -> Iterator[tuple[slice, slice]]:
    for q in range(0, n_queries, QUERIES):
        for r in range(0, n_rows, ROWS):
            yield slice(q, q + QUERIES), slice(r, r + ROWS)


def in_blocks(queries: DataFrame, rows: DataFrame, score: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``score`` of every block of ``queries`` with every block of ``rows``.

    Both need a column length, and only vectors of one length meet. Rows are dealt to
    blocks in turn, whatever they hold, so repeated or alike rows crowd no task.
    """
    down = max(1, -(-queries.count() // BLOCK))
    count = rows.count()
    across = max(1, min(task_count(rows), count // WORTH), -(-count // BLOCK))

    def dealt(side: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.monotonically_increasing_id(), F.lit(parts))
        return side.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    keys = ["length", "down", "across"]
    asked = dealt(queries, "down", down, "across", across).withColumn("across", F.col("across").cast("long")).groupBy(keys)
    held = dealt(rows, "across", across, "down", down).withColumn("down", F.col("down").cast("long")).groupBy(keys)
    return asked.cogroup(held).applyInArrow(score, schema)


def ranked(found: DataFrame, keys: list[str], id_col: str, k: int) -> DataFrame:
    """The ``k`` highest scores of each key with their rank, ties to smaller ids."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), id_col)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
