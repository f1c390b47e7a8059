"""Near-duplicate vectors by NN-descent: neighbours of neighbours are likely neighbours.

A first graph joins vectors on the same side of random planes. Each round then compares
all that stand in a common neighbourhood, and every vector keeps its best finds. Later rounds
also draw new planes, since a pair that stands apart from all others has no neighbours. Lists
that hold only links may hide more, so they grow. Links that no list has room for still
join what they connect: a component. Within components all links are counted exactly, in
blocks. Rounds go on until a brute-force count for a sample of vectors confirms the
links; if none does, all vectors are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.graph import connected_components, local_components
from keyfold.llm.staging import staged, task_count

# Neighbours a list starts with and grows to.
FEWEST, MOST = 8, 64
TREES, PLANES = 6, 30
# Vectors that stand together at first, and that are compared in one go at most.
LEAF, TOGETHER = 64, 256
# Vectors per block when links are counted, and vectors whose neighbourhoods share a task's call.
BLOCK, CALL = 2048, 2048
# Vectors that the audit counts links for by brute force, and rounds at most.
AUDITED, ROUNDS = 1024, 8


def unit(vectors: pd.Series) -> np.ndarray:
    matrix = np.array(vectors.tolist(), dtype=np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def usable(vector: Column) -> Column:
    """Not null, not zero, and all components finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def in_chunks(rows: DataFrame, keys: list[str], member: str) -> DataFrame:
    """``rows`` with a column chunk that splits each key's rows into parts of about TOGETHER."""
    sizes = rows.groupBy(keys).agg(F.ceil(F.count("*") / TOGETHER).alias("chunks"))
    return rows.join(sizes, keys).withColumn("chunk", F.pmod(F.xxhash64(member, *keys), F.col("chunks"))).drop("chunks")


def joined(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest pairs of ``ids`` that connect what the links ``i[k]-j[k]`` connect."""
    first = local_components(len(ids), i, j)
    later = np.flatnonzero(first != np.arange(len(ids)))
    return ids[later], ids[first[later]]


def best_pairs(rows: pd.DataFrame, keys: list[str], threshold: float) -> pd.DataFrame:
    """For each vector of a neighbourhood, those beside it that beat its list's last entry.

    Rows that are not ``listed`` tell what all links of the neighbourhood connect.
    """
    out, joins = [], []
    rows = rows.drop_duplicates([*keys, "id"]).sort_values("id", ignore_index=True)
    matrix, ids, size, least = unit(rows["vector"]), rows["id"].to_numpy(), rows["size"].to_numpy(), rows["least"].to_numpy()
    for at in rows.groupby(keys, sort=False).indices.values():
        if len(at) < 2:
            continue
        near = matrix[at] @ matrix[at].T
        np.fill_diagonal(near, -2)
        rank = min(int(size[at].max()), len(at) - 1)
        best = np.argpartition(-near, rank - 1, axis=1)[:, :rank]
        own = np.take_along_axis(near, best, axis=1)
        i, j = np.nonzero(own > least[at][:, None])
        out.append((ids[at[i]], ids[at[best[i, j]]], own[i, j]))
        joins.append(joined(ids[at], *np.nonzero(near >= threshold)))
    a, b, near = (np.concatenate(x) for x in zip(*out, strict=True)) if out else (ids[:0], ids[:0], least[:0])
    listed = pd.DataFrame({"id": a, "near": np.round(near, 6), "other": b, "linked": near >= threshold, "listed": True})
    a, b = (np.concatenate(x) for x in zip(*joins, strict=True)) if joins else (ids[:0], ids[:0])
    return pd.concat([listed, pd.DataFrame({"id": a, "near": 0.0, "other": b, "linked": True, "listed": False}).drop_duplicates()])


def merged(found: DataFrame, sizes: DataFrame) -> DataFrame:
    """(id, size, least, list, joined): each vector's best finds, and others of its component.

    A list of links only may be twice as long next.
    """
    best = F.collect_set(F.when(F.col("listed"), F.struct("near", "other", "linked")))
    lists = found.groupBy("id").agg(F.sort_array(best, asc=False).alias("list"), F.collect_set(F.when(~F.col("listed"), F.col("other"))).alias("joined"))
    lists = sizes.select("id", "size").join(lists, "id").withColumn("list", F.slice("list", F.lit(1), F.col("size")))
    full = F.size("list") == F.col("size")
    last = F.element_at("list", -1)
    grows = full & last["linked"] & (F.col("size") < MOST)
    least = F.when(full & ~grows, last["near"]).otherwise(F.lit(-2.0))
    return lists.select("id", F.when(grows, F.col("size") * 2).otherwise(F.col("size")).alias("size"), least.alias("least"), "list", "joined")


def beside(nodes: DataFrame, threshold: float, calls: int, turn: int = 0) -> DataFrame:
    """Pairs of vectors on the same side of some random planes, others for each ``turn``."""

    def sides(vectors: pd.Series) -> pd.Series:
        codes = []
        for vector in vectors:
            rng = PLANES_OF.setdefault(len(vector), np.random.default_rng([turn, len(vector)]).normal(size=(TREES, PLANES, len(vector))))
            codes.append(((rng @ np.nan_to_num(np.asarray(vector, np.float64)) > 0) @ (1 << np.arange(PLANES))).tolist())
        return pd.Series(codes)

    PLANES_OF: dict[int, np.ndarray] = {}
    counts = nodes.groupBy("label", "length").agg(F.greatest(F.lit(0), F.ceil(F.log2(F.count("*") / LEAF))).cast("int").alias("depth"))
    coded = nodes.join(counts, ["label", "length"]).withColumn("codes", F.pandas_udf(sides, "array<long>")("vector"))
    dealt = coded.select("id", "label", "length", "vector", "depth", F.posexplode("codes").alias("tree", "code"))
    dealt = dealt.withColumn("code", F.expr("code & (shiftleft(1L, depth) - 1)")).drop("depth")
    keys = ["label", "length", "tree", "code"]
    return compared(in_chunks(dealt, keys, "id").withColumn("size", F.lit(FEWEST)).withColumn("least", F.lit(-2.0)), [*keys, "chunk"], threshold, calls)


def compared(rows: DataFrame, keys: list[str], threshold: float, calls: int) -> DataFrame:
    """Pairs from every group of ``keys``; many small groups share one of the ``calls``."""
    rows = rows.withColumn("call", F.pmod(F.xxhash64(*keys), F.lit(calls)))
    return rows.groupBy("call").applyInPandas(
        lambda part: best_pairs(part, keys, threshold), "id long, near double, other long, linked boolean, listed boolean"
    )


def refined(nodes: DataFrame, graph: DataFrame, threshold: float, calls: int, turn: int) -> DataFrame:
    """The graph after comparing all vectors that are neighbours of the same one, either way."""
    edges = graph.select("id", F.explode("list").alias("entry")).select("id", "entry.*")
    around = edges.selectExpr("id centre", "other id").union(edges.selectExpr("other centre", "id"))
    around = around.union(graph.selectExpr("id centre", "id")).distinct()
    members = nodes.select("id", "vector").join(graph.select("id", "size", "least"), "id")
    finds = compared(in_chunks(around, ["centre"], "id").join(members, "id"), ["centre", "chunk"], threshold, calls)
    if turn:
        finds = finds.union(beside(nodes, threshold, calls, turn))
    known = edges.select("id", "near", "other", "linked", F.lit(True)).union(
        graph.select("id", F.lit(0.0), F.explode("joined"), F.lit(True), F.lit(False))
    )
    return staged(merged(finds.union(known), graph), "neighbours")


def links_of(graph: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect the components found so far."""
    listed = graph.select("id", F.explode("list").alias("entry")).where("entry.linked").selectExpr("id a", "entry.other b")
    return listed.union(graph.select("id", F.explode("joined")))


def in_blocks(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with low and high, which number two blocks; every two rows of a key meet in some."""
    sizes = rows.groupBy(keys).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    rows = rows.join(sizes, keys).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    rows = rows.withColumn("beside", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return rows.withColumns({"low": F.least("own", "beside"), "high": F.greatest("own", "beside")})


def all_links(nodes: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) that connect all components, from comparing all vectors of a label and length."""

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        matrix, own = unit(part["vector"]), part["own"].to_numpy()
        a, b = np.flatnonzero(own == part["low"].iloc[0]), np.flatnonzero(own == part["high"].iloc[0])
        i, j = np.nonzero(matrix[a] @ matrix[b].T >= threshold)
        return pd.DataFrame(dict(zip("ab", joined(part["id"].to_numpy(), a[i], b[j]), strict=True)))

    keys = ["label", "length"]
    return in_blocks(nodes, keys).groupBy(*keys, "low", "high").applyInPandas(compare, "a long, b long")


def counted_links(nodes: DataFrame, edges: DataFrame, threshold: float, calls: int) -> DataFrame:
    """(id, component, n_links) of linked vectors; links are counted among all of a component."""
    of = connected_components(edges).withColumnRenamed("node", "id")
    rows = in_blocks(of, ["component"]).join(nodes.select("id", "copies", "vector"), "id")
    rows = rows.withColumn("call", F.pmod(F.xxhash64("component"), F.lit(calls)))

    def count(part: pd.DataFrame) -> pd.DataFrame:
        matrix, copies, own = unit(part["vector"]), part["copies"].to_numpy(), part["own"].to_numpy()
        ids, low, high, n_links = part["id"].to_numpy(), part["low"].iloc[0], part["high"].iloc[0], np.zeros(len(part), np.int64)
        for at in part.groupby("component", sort=False).indices.values():
            a, b = at[own[at] == low], at[own[at] == high]
            linked = matrix[a] @ matrix[b].T >= threshold
            if low == high:
                np.fill_diagonal(linked, False)
            n_links[a] += linked @ copies[b]
            if low != high:
                n_links[b] += linked.T @ copies[a]
        return pd.DataFrame({"id": ids, "component": part["component"], "n_links": n_links})

    counts = rows.groupBy("call", "low", "high").applyInPandas(count, "id long, component long, n_links long")
    return staged(counts.groupBy("id", "component").agg(F.sum("n_links").alias("n_links")), "links")


def audited_recall(nodes: DataFrame, links: DataFrame, threshold: float) -> float:
    """Part of a sample's links, counted by brute force against all vectors, that ``links`` has."""
    sample = nodes.orderBy(F.xxhash64("id")).limit(AUDITED).select("id", "label", "length", "vector").toPandas()
    groups = {key: (part["id"].to_numpy(), unit(part["vector"])) for key, part in sample.groupby(["label", "length"])}
    shared = nodes.sparkSession.sparkContext.broadcast(groups)

    def count(batches):
        for batch in batches:
            for key, part in batch.groupby(["label", "length"]):
                if key in shared.value:
                    ids, asked = shared.value[key]
                    linked = (asked @ unit(part["vector"]).T >= threshold) & (ids[:, None] != part["id"].to_numpy())
                    yield pd.DataFrame({"id": ids, "there": linked @ part["copies"].to_numpy()})

    there = nodes.select("id", "label", "length", "copies", "vector").mapInPandas(count, "id long, there long")
    there = there.groupBy("id").agg(F.sum("there").alias("there")).where("there > 0").join(links, "id", "left")
    row = there.agg(F.sum(F.least("there", F.coalesce("n_links", F.lit(0)))).alias("found"), F.sum("there").alias("there")).first()
    return row.found / row.there if row.there else 1.0


def link_vectors(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``.

    Two vectors of one label and length are linked when their cosine is at least
    ``threshold``. Null, zero and non-finite vectors and those without a label have no
    links. ``component_id`` is the smallest id reachable, ``kept`` marks it. Equal
    vectors are compared once and count each; so do rows that repeat an id. A row with a
    null id has null in all columns but n_links, which is 0. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    compared_rows = rows.where(usable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull())
    nodes = compared_rows.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    nodes = staged(nodes.withColumn("length", F.size("vector")), "vectors")
    start = nodes.select("id", F.lit(FEWEST).alias("size"))
    calls = max(task_count(nodes), nodes.count() // CALL)
    graph = staged(merged(beside(nodes, threshold, calls), start), "neighbours")
    for turn in range(ROUNDS):
        graph = refined(nodes, graph, threshold, calls, turn)
        links = counted_links(nodes, links_of(graph), threshold, calls)
        if audited_recall(nodes, links, threshold) == 1:
            break
    else:
        links = counted_links(nodes, all_links(nodes, threshold), threshold, calls)
    found = nodes.join(links, "id", "left").select(
        "label", "vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    linked = compared_rows.join(found, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~usable(F.col("vector")) | F.col("label").isNull() | F.col("id").isNull())
    every = linked.union(alone.select("id", F.lit(0).cast("long"), "id"))
    return every.select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
