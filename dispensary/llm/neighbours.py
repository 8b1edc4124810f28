"""Approximate nearest neighbours by cosine in a tree of centres.

A bounded sample of vectors is split into clusters, each cluster into smaller
ones, and so on; the tree that results has at most ``MOST_LEAVES`` leaves and
travels to every task.  All vectors are indexed under their leaf.  A query
walks the tree best bin first: a priority queue holds the branches passed by,
and the nearest of them is opened next, until as many leaves are visited as
reach the recall wanted, which some queries compared with all vectors tell.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from dispensary.session import checkpoint_root

BRANCHES = 8
LEAF_VECTORS = 256
MOST_LEAVES = 4096
SAMPLE_VECTORS = 20_000
CALIBRATION_QUERIES = 64
RECALL = 0.98
PART_VECTORS = 4096
BLOCK_QUERIES = 2048
CLOSE = 1e-9


@dataclass
class Node:
    centre: np.ndarray
    children: list[Node]
    leaf: int = -1


def _clusters(vectors: np.ndarray, k: int, random: np.random.Generator) -> np.ndarray:
    """Cluster of each unit vector, by k-means on directions."""
    centres = vectors[random.choice(len(vectors), k, replace=False)]
    for _ in range(12):
        labels = (vectors @ centres.T).argmax(axis=1)
        for i in np.unique(labels):
            total = vectors[labels == i].sum(axis=0)
            centres[i] = total / (np.linalg.norm(total) or 1.0)
    return (vectors @ centres.T).argmax(axis=1)


def build_tree(vectors: np.ndarray, leaves: int, seed: int = 0) -> tuple[Node, int]:
    """A tree over unit vectors with about ``leaves`` leaves, and how many it has."""
    random, count = np.random.default_rng(seed), 0

    def grow(part: np.ndarray, share: float) -> Node:
        nonlocal count
        total = part.sum(axis=0) if len(part) else np.zeros(vectors.shape[1])
        node = Node(total / (np.linalg.norm(total) or 1.0), [])
        if share > 1 and len(part) > BRANCHES:
            labels = _clusters(part, min(BRANCHES, ceil(share)), random)
            groups = [part[labels == i] for i in np.unique(labels)]
            if len(groups) > 1:
                node.children = [grow(g, share * len(g) / len(part)) for g in groups]
                return node
        node.leaf, count = count, count + 1
        return node

    return grow(vectors, leaves), count


def nearest_leaf(root: Node, vectors: np.ndarray) -> np.ndarray:
    """The leaf that each unit vector falls in, always taking the nearest branch."""
    leaves = np.zeros(len(vectors), dtype=np.int32)
    todo = [(root, np.arange(len(vectors)))]
    while todo:
        node, rows = todo.pop()
        if not node.children:
            leaves[rows] = node.leaf
            continue
        nearest = (vectors[rows] @ np.stack([c.centre for c in node.children]).T).argmax(axis=1)
        todo += [(c, rows[nearest == i]) for i, c in enumerate(node.children) if (nearest == i).any()]
    return leaves


def best_bins(root: Node, vector: np.ndarray, most: int) -> list[int]:
    """The first ``most`` leaves that a best-bin-first walk visits."""
    queue, visited, tick = [(-1.0, 0, root)], [], 0
    while queue and len(visited) < most:
        node = heapq.heappop(queue)[2]
        while node.children:
            near = np.stack([c.centre for c in node.children]) @ vector
            best = int(near.argmax())
            for i, child in enumerate(node.children):
                if i != best:
                    tick += 1
                    heapq.heappush(queue, (-float(near[i]), tick, child))
            node = node.children[best]
        visited.append(node.leaf)
    return visited


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: neither null, empty nor zero, and all components finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def _matrix(vectors: pd.Series | list) -> np.ndarray:
    return np.array([np.asarray(v, dtype=np.float64) for v in vectors])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def best_cosines(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                 leaves: np.ndarray | None = None, visits: list[np.ndarray] | None = None) -> pd.DataFrame:
    """The ``k`` vectors nearest to each query but itself, ties to the smaller id.

    With ``leaves``, the leaf of each vector, a query is compared only with the leaves in its ``visits``.
    """
    if leaves is None:
        leaves, visits = np.zeros(len(ids), np.int32), [np.zeros(1, np.int32)] * len(queries)
    order = np.argsort(leaves, kind="stable")
    ids, vectors, leaves = ids[order], vectors[order], leaves[order]
    present, starts = np.unique(leaves, return_index=True)
    ends = [*starts[1:], len(leaves)]
    lengths, query_lengths = (np.sqrt((m * m).sum(axis=1)) for m in (vectors, queries))
    found = []
    for at in range(0, len(queries), 256):
        part = queries[at:at + 256]
        near = np.full((len(part), len(ids)), -np.inf)
        visited = np.stack([np.isin(present, v) for v in visits[at:at + 256]])
        for leaf, (start, end) in enumerate(zip(starts, ends)):
            asking = np.flatnonzero(visited[:, leaf])
            near[asking, start:end] = part[asking] @ vectors[start:end].T / lengths[start:end]
        near /= query_lengths[at:at + 256, None]
        near[query_ids[at:at + 256, None] == ids[None, :]] = -np.inf
        kth = np.partition(near, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(part), -2.0)
        for i, row in enumerate(near):
            # A product of matrices may round equal vectors differently, so near ties are computed one by one.
            some = np.flatnonzero(row >= max(kth[i] - CLOSE, -2.0))
            exact = (vectors[some] * part[i]).sum(axis=1) / (lengths[some] * query_lengths[at + i])
            best = np.lexsort((ids[some], -exact))[:k]
            found.append((np.full(len(best), query_ids[at + i]), ids[some][best], exact[best]))
    return pd.DataFrame({name: np.concatenate([f[i] for f in found]) if found else []
                         for i, name in enumerate(("query_id", "vec_id", "score"))})


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _visits_for_recall(vectors: DataFrame, root: Node, leaves: int, k: int) -> int:
    """Leaves to visit so that calibration queries find ``RECALL`` of their true neighbours."""
    dice = F.xxhash64(F.lit(11), "vec_id")
    rows = vectors.orderBy(dice, "vec_id").limit(CALIBRATION_QUERIES).collect()
    ids, queries = np.array([r["vec_id"] for r in rows]), _matrix([r["vector"] for r in rows])

    def against_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = _matrix(batch["vector"])
            best = best_cosines(ids, queries, batch["vec_id"].to_numpy(), own, k)
            yield best.merge(batch[["vec_id", "leaf"]].drop_duplicates("vec_id"), on="vec_id")

    near = vectors.mapInPandas(against_all, "query_id long, vec_id long, score double, leaf int")
    truth = _ranked(near, k).join(near.select("vec_id", "leaf").distinct(), "vec_id").collect()
    places = {int(i): {leaf: n for n, leaf in enumerate(best_bins(root, q, leaves))} for i, q in zip(ids, _unit(queries))}
    needed = sorted(places[r["query_id"]][r["leaf"]] + 1 for r in truth)
    return needed[ceil(RECALL * len(needed)) - 1] if needed else 1


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries`` that the index finds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine
    in double precision; ties go to the smaller id.  A query never finds a row
    with its own id.  Vectors that are null, empty, zero or hold a null or
    non-finite component take no part, on either side.  Where fewer than ``k``
    candidates exist, all are returned.  At most ``SAMPLE_VECTORS`` vectors fit
    the tree and ``CALIBRATION_QUERIES`` set the number of leaves to visit;
    every vector is indexed.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.where(usable(F.col(vector))).select(F.col(id).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    total = rows.count()
    if total == 0:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = min(1.0, 1.2 * SAMPLE_VECTORS / total)
    dice = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / (1 << 30)
    sample = rows.where(dice < share).limit(SAMPLE_VECTORS).toPandas() if share < 1 else rows.limit(SAMPLE_VECTORS).toPandas()
    sample = sample.sort_values("vec_id", kind="stable")
    root, leaves = build_tree(_unit(_matrix(sample["vector"])), min(MOST_LEAVES, ceil(total / LEAF_VECTORS)))
    tree = spark.sparkContext.broadcast(root)

    @F.arrow_udf("int")
    def leaf_of(lists: pa.Array) -> pa.Array:
        return pa.array(nearest_leaf(tree.value, _unit(_matrix(lists.to_pylist()))), pa.int32())

    indexed = rows.withColumn("leaf", leaf_of("vector")).checkpoint()
    visits = _visits_for_recall(indexed, root, leaves, k)

    # Leaves that follow each other in the tree share a bough, which one task searches; a bough with a large leaf
    # is dealt out in parts, so that no task gets all copies of one vector.
    sizes = np.zeros(leaves, dtype=np.int64)
    for row in indexed.groupBy("leaf").count().collect():
        sizes[row["leaf"]] = row["count"]
    boughs = (sizes.cumsum() - sizes) // PART_VECTORS
    parts = {int(b): ceil(sizes[boughs == b].max() / PART_VECTORS) or 1 for b in np.unique(boughs)}
    places = F.broadcast(spark.createDataFrame([(leaf, int(b), parts[int(b)]) for leaf, b in enumerate(boughs)],
                                               "leaf int, bough long, parts int"))

    @F.arrow_udf("array<struct<bough: long, parts: int, leaves: array<int>>>")
    def visits_of(lists: pa.Array) -> pa.Array:
        walks = (np.array(best_bins(tree.value, v, visits)) for v in _unit(_matrix(lists.to_pylist())))
        return pa.array([[{"bough": b, "parts": parts[b], "leaves": walk[boughs[walk] == b]}
                          for b in np.unique(boughs[walk]).tolist()] for walk in walks],
                        pa.list_(pa.struct({"bough": pa.int64(), "parts": pa.int32(), "leaves": pa.list_(pa.int32())})))

    # Queries are dealt into blocks, each of which meets all vectors, so that a task gets a bounded number of both.
    asking = (queries.where(usable(F.col(vector))).select(F.col(id).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
              .distinct())
    blocks = max(1, ceil(asking.count() / BLOCK_QUERIES))
    dealt = (indexed.join(places, "leaf").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .select("vec_id", "vector", "bough", "part", "block", F.array("leaf").alias("leaves"), F.lit(False).alias("asks")))
    asked = (asking.select("vec_id", "vector", F.inline(visits_of("vector")))
             .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("vec_id", "vector", "bough", "part", "block", "leaves", F.lit(True).alias("asks")))

    def within(rows: pd.DataFrame) -> pd.DataFrame:
        asked, there = rows[rows["asks"]], rows[~rows["asks"]]
        if asked.empty or there.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_cosines(asked["vec_id"].to_numpy(), _matrix(asked["vector"]), there["vec_id"].to_numpy(),
                            _matrix(there["vector"]), k, np.concatenate(there["leaves"].to_list()), asked["leaves"].to_list())

    found = dealt.unionByName(asked).groupBy("bough", "part", "block").applyInPandas(
        within, "query_id long, vec_id long, score double")
    return _ranked(found, k)
