"""Exact search for the highest inner products, by a uniform threshold in three phases.

The dimensions are split into slices, and each slice of a block of vectors has its own
partial scores. First, the best partial scores of some vectors are gathered and totalled:
the k-th best total is a cutoff that no result can miss. A total reaches the cutoff only
if one of its slices reaches an equal share of it, so in the second phase each slice
names the vectors that do. Third, only these get their exact total.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.blocks import LEAST, best, exact_as_floats, finite, in_blocks, inner_products, matrix_of, ranked, tiles, top
from keyfold.llm.staging import staged

SLICES = 2
# One vector in so many joins the first phase. Any selection gives a safe cutoff.
GATHERED = 8
FOUND = "query_id long, vec_id long, score long"


def slices(matrix: np.ndarray) -> list[np.ndarray]:
    return np.array_split(matrix, min(SLICES, max(1, matrix.shape[1])), axis=1)


def listed(partial: list[np.ndarray], others: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """First phase: marks each slice's ``k`` best for every query."""
    marks = np.zeros_like(others)
    for part in partial:
        marks[best(part, others, ids, k)] = True
    return marks


def sufficient(partial: list[np.ndarray], others: np.ndarray, cutoff: np.ndarray) -> np.ndarray:
    """Second phase: marks what reaches an equal share of the cutoff in some slice."""
    share = -(-cutoff[:, None] // len(partial))
    return others & np.any([part >= share for part in partial], axis=0)


def scored(queries: pa.Table, rows: pa.Table, k: int, scale: int) -> pa.Table:
    """Exact totals of the ``k`` best of ``rows`` for each query, of those that its phase marks."""
    asked, ids = queries["id"].to_numpy(), rows["id"].to_numpy()
    found = [(asked[:0], ids[:0], ids[:0])]
    if len(asked) and len(ids):
        cutoff = queries["cutoff"].to_numpy() if "cutoff" in queries.column_names else None
        wanted, held = matrix_of(queries["vector"], scale), matrix_of(rows["vector"], scale)
        wanted, held = (slices(wanted), slices(held)) if exact_as_floats(wanted, held) else ([wanted], [held])
        for q, r in tiles(len(asked), len(ids)):
            partial = [inner_products(a[q], b[r]) for a, b in zip(wanted, held, strict=True)]
            others = asked[q, None] != ids[r]
            marks = listed(partial, others, ids[r], k) if cutoff is None else sufficient(partial, others, cutoff[q])
            i, j = np.nonzero(marks)
            found.append(top(asked[q][i], ids[r][j], sum(part[i, j] for part in partial), k))
    query, vec, total = top(*(np.concatenate(column) for column in zip(*found, strict=True)), k)
    return pa.table({"query_id": query, "vec_id": vec, "score": total})


def top_products(vectors: DataFrame, queries: DataFrame, k: int, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` that score highest for each query.

    A score is the inner product after each component x became floor(``scale`` * x). Ties
    go to smaller ids, and rows with the query's own id are left out. Null vectors, those
    with null or non-finite components and rows without an id take no part; only vectors
    of one length meet. A repeated row of ``vectors`` counts each time; of queries that
    share an id, the one with the greatest vector counts. Where fewer than ``k`` vectors were
    gathered first, a query is compared with all. Other columns are ignored.
    """

    def usable(rows: DataFrame) -> DataFrame:
        kept = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        return kept.where(F.col("id").isNotNull() & finite(F.col("vector"))).withColumn("length", F.size("vector"))

    rows = usable(vectors)
    asked = staged(usable(queries).groupBy("id").agg(F.max_by("vector", "vector").alias("vector")).withColumn("length", F.size("vector")), "queries")

    def search(asked: DataFrame, rows: DataFrame) -> DataFrame:
        found = in_blocks(asked, rows, lambda queries, part: scored(queries, part, k, scale), FOUND)
        return ranked(found, ["query_id"], "vec_id", k)

    gathered = search(asked, rows.where(F.pmod(F.xxhash64("id"), F.lit(GATHERED)) == 0))
    cutoffs = gathered.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("cutoff"))
    known = asked.join(cutoffs, "id", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(LEAST)))
    return search(staged(known, "queries"), rows).select("query_id", "rank", "vec_id", "score")
