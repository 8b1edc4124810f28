"""Exact top-k search by integer inner product over an impact-ordered index.

The index holds postings: for a level of impact and a dimension, the vectors
whose component there has that size, with its value.  A search adds up scores
level by level, the largest components first.  After each level the rest of a
vector can add no more than the product of two lengths, that of the rest and
that of the query.  Once this proves that only few vectors can still be among
the best, the search stops and scores exactly those from their full vectors.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from dispensary.session import checkpoint_root

SCALE = 256
LEVELS = 6
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 2048
GROUP = 128


def quantised(vector: Column) -> Column:
    """Components times 256, rounded down; null for a vector that is null or holds a null or non-finite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    return F.when(vector.isNotNull() & ~F.coalesce(bad, F.lit(False)), whole)


class ImpactIndex:
    """Postings of some integer vectors by descending impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.whole = ids[order], vectors[order].astype(np.int64)
        self.vectors = self.whole.astype(np.float64)
        self.lengths = np.sqrt((self.vectors ** 2).sum(axis=1))
        size = np.abs(self.vectors)
        # Impacts are quantised so that each level holds about as many postings.
        cuts = np.unique(np.quantile(size[size > 0], np.linspace(0, 1, LEVELS + 1)[1:-1])) if (size > 0).any() else []
        level = np.digitize(size, cuts, right=True)
        self.segments, self.rest = [], []
        for at in range(len(cuts), -1, -1):
            here = (level == at) & (size > 0)
            self.segments.append([(d, rows := np.flatnonzero(here[:, d]), self.vectors[rows, d])
                                  for d in range(self.vectors.shape[1]) if here[:, d].any()])
            self.rest.append(np.sqrt((np.where(level < at, self.vectors, 0) ** 2).sum(axis=1)))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
        """The ``k`` highest scores of each query, ties to the smaller id; a query's own id doesn't count."""
        found = []
        for at in range(0, len(queries), GROUP):
            part, own = queries[at:at + GROUP].astype(np.float64), query_ids[at:at + GROUP]
            scores = np.zeros((len(self.ids), len(part)))
            lengths = np.sqrt((part * part).sum(axis=1))
            mine = self.ids[:, None] == own[None, :]
            possible = ~mine
            for segments, rest in zip(self.segments, self.rest):
                for dimension, rows, values in segments:
                    scores[rows] += values[:, None] * part[:, dimension]
                # What is left to add, and what rounding may have cost so far.
                slack = (rest[:, None] * (1 + 1e-9) + self.lengths[:, None] * 1e-12) * lengths
                if len(self.ids) > k:
                    sure = np.where(mine, -np.inf, scores - slack)
                    needed = np.partition(sure, -k, axis=0)[-k]
                    possible = ~mine & (scores + slack >= needed)
                if possible.sum() <= 4 * k * len(part):
                    break
            if len(self.ids) and self.lengths.max() * lengths.max() >= 2.0 ** 63:
                raise OverflowError("an inner product may not fit in 64 bits")
            for i, query in enumerate(queries[at:at + GROUP].astype(np.int64)):
                rows = np.flatnonzero(possible[:, i])
                exact = self.whole[rows] @ query
                best = np.lexsort((self.ids[rows], -exact))[:k]
                found.append((np.full(len(best), own[i]), self.ids[rows][best], exact[best]))
        return pd.DataFrame({name: np.concatenate([f[i] for f in found]) if found else []
                             for i, name in enumerate(("query_id", "vec_id", "score"))})


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, id: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest integer inner product with each row of ``queries``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id, and a query never finds a row with its own id.  Vectors
    that are null or hold a null or non-finite component take no part.  Scores
    are exact; vectors so long that one may not fit in 64 bits are an error.  Where
    fewer than ``k`` candidates exist, all are returned.  Vectors and queries
    meet in blocks, each block of vectors with its own index.
    """
    checkpoint_root(vectors.sparkSession)

    def whole(rows: DataFrame) -> DataFrame:
        return (rows.select(F.col(id).cast("long").alias("id"), quantised(F.col(vector)).alias("vector"))
                .where("vector is not null and size(vector) > 0"))

    there, asked = whole(vectors), whole(queries).distinct()
    blocks = max(1, ceil(there.count() / BLOCK_VECTORS))
    groups = max(1, ceil(asked.count() / BLOCK_QUERIES))
    hashed = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = (there.withColumn("block", hashed(blocks)).withColumn("part", every(groups)).withColumn("asks", F.lit(False))
            .unionByName(asked.withColumn("block", every(blocks)).withColumn("part", hashed(groups))
                         .withColumn("asks", F.lit(True))))

    def within(rows: pd.DataFrame) -> pd.DataFrame:
        asked, there = rows[rows["asks"]], rows[~rows["asks"]]
        if asked.empty or there.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        index = ImpactIndex(there["id"].to_numpy(), np.stack(there["vector"].to_list()))
        return index.search(asked["id"].to_numpy(), np.stack(asked["vector"].to_list()), k)

    found = rows.groupBy("block", "part").applyInPandas(within, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
