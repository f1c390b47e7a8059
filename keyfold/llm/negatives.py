"""Hard negatives: vectors of another label that score high, but clearly less than a positive.

Every vector has a one-bit code: the signs of its components after a rotation, which are a
unit vector c. With the alignment a of the vector to its code, the vector is its length
times (a * c + e), where e is orthogonal to c and has the length sqrt(1 - a^2). The
differing bits of two codes give c1 * c2, and the Cauchy-Schwarz inequality bounds what the
residuals add. So each score lies in a known interval, and only vectors whose interval
reaches the wanted range are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.blocks import LEAST, MOST, QUERIES, ROWS, best, finite, in_blocks, inner_products, matrix_of, ranked, top
from keyfold.llm.staging import staged

CODED = "id long, label string, vector array<double>, length int, code binary, norm double, alignment double"
FOUND = "anchor_id long, place int, vec_id long, score long"


def rotation(length: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(length).normal(size=(length, length)))[0]


def codes(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row its code as bytes in multiples of eight, its length and its alignment to the code."""
    norm = np.linalg.norm(matrix, axis=1)
    turned = matrix / np.where(norm > 0, norm, 1)[:, None] @ rotation(matrix.shape[1])
    bits = np.packbits(turned > 0, axis=1)
    alignment = np.abs(turned).sum(axis=1) / np.sqrt(max(1, matrix.shape[1]))
    return np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))), norm, np.minimum(alignment, 1)


def coded(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    """Vectors as whole numbers, with their codes."""
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        lengths = rows["length"].to_numpy()
        for length in np.unique(lengths):
            part = rows.filter(pa.array(lengths == length))
            matrix = matrix_of(part["vector"], scale)
            code, norm, alignment = codes(matrix)
            columns = [part["id"], part["label"], pa.array(list(matrix), pa.list_(pa.float64())), part["length"]]
            columns += [pa.array([row.tobytes() for row in code], pa.binary()), pa.array(norm), pa.array(alignment)]
            yield from pa.table(dict(zip(("id", "label", "vector", "length", "code", "norm", "alignment"), columns, strict=True))).to_batches()


class Coded:
    """The vectors of a block with their codes."""

    def __init__(self, rows: pa.Table):
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy(zero_copy_only=False).astype(str)
        self.matrix = matrix_of(rows["vector"], 1)
        self.norm, self.alignment = rows["norm"].to_numpy(), rows["alignment"].to_numpy()
        self.code = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint64).reshape(len(self.ids), -1)


def intervals(a: Coded, at: slice, b: Coded, beside: slice) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the scores of some vectors of ``a`` with some of ``b``, from their codes."""
    differing = sum(np.bitwise_count(x[at, None] ^ y[beside]).astype(np.int32) for x, y in zip(a.code.T, b.code.T, strict=True))
    near = 1 - 2 * differing / max(1, a.matrix.shape[1])
    one, other = a.alignment[at, None], b.alignment[beside]
    rest, beyond = np.sqrt(1 - one**2), np.sqrt(1 - other**2)
    spread = np.sqrt(np.maximum(0, 1 - near**2)) * (one * beyond + other * rest) + rest * beyond
    # Room for what floats round off.
    size, spread = a.norm[at, None] * b.norm[beside], spread + 1e-9
    return size * (one * other * near - spread), size * (one * other * near + spread)


def scored(anchors: pa.Table, rows: pa.Table, k: int, same_label: bool) -> pa.Table:
    """For each range of an anchor (lows, highs), its ``k`` best vectors of the same or of other labels."""
    found = [(np.zeros(0, np.int64),) * 4]
    if len(anchors) and len(rows):
        asked, held = Coded(anchors), Coded(rows)
        lows, highs = (anchors[name].to_pylist() for name in ("lows", "highs"))
        places = max(map(len, lows))
        # An empty range where an anchor has fewer.
        lows = np.array([[*low, *[MOST] * (places - len(low))] for low in lows], np.int64)
        highs = np.array([[*high, *[LEAST] * (places - len(high))] for high in highs], np.int64)
        for start in range(0, len(asked.ids), QUERIES):
            q = slice(start, start + QUERIES)
            kept = [(np.zeros(0, np.int64),) * 3] * places
            for start_row in range(0, len(held.ids), ROWS):
                r = slice(start_row, start_row + ROWS)
                wanted = ((asked.labels[q, None] == held.labels[r]) == same_label) & (asked.ids[q, None] != held.ids[r])
                least, most = intervals(asked, q, held, r)
                wanted &= (most >= lows[q].min(axis=1)[:, None]) & (least <= highs[q].max(axis=1)[:, None])
                left = np.flatnonzero(wanted.any(axis=0))
                scores, wanted, ids = inner_products(asked.matrix[q], held.matrix[r][left]), wanted[:, left], held.ids[r][left]
                for place in range(places):
                    inside = wanted & (scores >= lows[q, place, None]) & (scores <= highs[q, place, None])
                    i, j = best(scores, inside, ids, k)
                    kept[place] = i, vec, score = top(*map(np.concatenate, zip(kept[place], (i, ids[j], scores[i, j]), strict=True)), k)
                    # Once k are known, only those as good as the last can enter.
                    full = np.flatnonzero(np.bincount(i, minlength=len(lows[q])) == k)
                    lows[start + full, place] = score[np.searchsorted(i, full, "right") - 1]
            found += [(asked.ids[q][i], np.full(len(i), place), vec, score) for place, (i, vec, score) in enumerate(kept)]
    columns = [np.concatenate(column) for column in zip(*found, strict=True)]
    return pa.table(dict(zip(("anchor_id", "place", "vec_id", "score"), columns, strict=True))).cast(
        pa.schema([("anchor_id", pa.int64()), ("place", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])
    )


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int, negatives: int, percent: tuple[int, int], scale: int,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    The positives of an anchor are the ``positives`` rows of its label that score highest.
    For each of them follow the ``negatives`` best rows of other labels whose score lies
    within ``percent`` of the positive's, both ends included. A score is the inner product
    after each component x became floor(``scale`` * x); ties go to smaller ids. Rows with
    the anchor's own id are left out. Null ids, labels and vectors and vectors with null or
    non-finite components take no part; only vectors of one length meet. A repeated row of
    ``vectors`` counts each time; of anchors that share an id, the one with the greatest
    label and vector counts. Other columns are ignored.
    """

    def prepared(rows: DataFrame) -> DataFrame:
        kept = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
        kept = kept.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite(F.col("vector"))).withColumn("length", F.size("vector"))
        return staged(kept.mapInArrow(lambda batches: coded(batches, scale), CODED), "coded")

    def search(asked: DataFrame, same_label: bool, k: int) -> DataFrame:
        found = in_blocks(asked, rows, lambda part, held: scored(part, held, k, same_label), FOUND)
        return ranked(found, ["anchor_id", "place"], "vec_id", k)

    rows, asked = prepared(vectors), prepared(anchors)
    one = F.max(F.struct("label", "vector", "length", "code", "norm", "alignment")).alias("own")
    asked = staged(asked.groupBy("id").agg(one).select("id", "own.*"), "anchors")
    everything = asked.withColumns({"lows": F.array(F.lit(LEAST)), "highs": F.array(F.lit(MOST))})
    found = staged(search(everything, True, positives), "positives")

    low, high = percent
    # Whole numbers, as scores are; decimals hold the products of the largest ones.
    score = F.col("score").cast("decimal(20,0)")
    found = found.withColumns({"low": F.ceil(score * low / 100).cast("long"), "high": F.floor(score * high / 100).cast("long")})
    entries = F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score", "low", "high"))).alias("entries")
    ranges = staged(found.groupBy(F.col("anchor_id").alias("id")).agg(entries), "ranges")
    ranged = asked.join(ranges, "id").withColumns({"lows": F.col("entries.low"), "highs": F.col("entries.high")}).drop("entries")
    mined = search(staged(ranged, "anchors"), False, negatives).withColumnRenamed("anchor_id", "id")
    positive = F.element_at("entries", F.col("place") + 1)
    return mined.join(ranges, "id").select(
        F.col("id").alias("anchor_id"), positive["vec_id"].alias("positive_id"), "rank",
        F.col("vec_id").alias("negative_id"), positive["score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )
