"""Mixing sources to target weights by balanced sampling.

Every source gets a number of words to give.  A document is taken a whole
number of times for sure and once more with the chance that is left.  The cube
method turns those chances into decisions while it keeps two totals of each
source, words and documents: as long as more than two documents are undecided,
there is a direction in which the chances can move and both totals stay, and
they move along it until one of them is 0 or 1.  Blocks of documents are decided in parallel;
the two or so that each leaves over meet in the next, smaller round.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensary.llm.words import word_count
from dispensary.session import checkpoint_root

BLOCK_DOCUMENTS = 1000
MOST_COPIES = 3
SURE = 1e-9
ATTEMPTS = 5


def word_targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_COPIES) -> list[float]:
    """Share all words by weight; a source that would give over ``most`` times its words gives that, the others the rest."""
    targets, rest, still = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while still:
        weight = sum(weights[i] for i in still)
        over = {i for i in still if rest * weights[i] / weight > most * sizes[i]}
        for i in over or still:
            targets[i] = float(most * sizes[i]) if over else rest * weights[i] / weight
        if not over:
            break
        rest -= sum(targets[i] for i in over)
        still -= over
    return targets


def decide(sizes: np.ndarray, chances: np.ndarray, random: np.random.Generator, land: bool = False) -> np.ndarray:
    """Move chances to 0 or 1, keeping their sum and their sum weighted by size; at most two stay between.

    ``sizes`` begin with the largest.  The largest undecided document moves,
    and all others a little against it, so that what stays open at last is
    small.  With ``land`` that is rounded too, to the size nearest to what was
    due.
    """
    chances = chances.copy()
    chances[chances <= SURE] = 0.0
    chances[chances >= 1 - SURE] = 1.0
    while len(open_ := np.flatnonzero((chances > 0) & (chances < 1))) > 2:
        now = chances[open_]
        room = now * (1 - now)
        apart = sizes[open_] - (room @ sizes[open_]) / room.sum()
        spread = room @ apart**2
        slope = apart / spread if spread > SURE else np.zeros(len(now))
        # How far each document could move alone if the others make up for it.
        free = 1 - room * (1 / room.sum() + apart * slope)
        if not (free > SURE).any():
            break
        mover = int(np.argmax(free > SURE))
        way = -room * (1 / room.sum() + apart[mover] * slope)
        way[mover] += 1
        moving = np.abs(way) > 1e-15
        up, down = (1 - now)[moving] / np.abs(way[moving]), now[moving] / np.abs(way[moving])
        rises = way[moving] > 0
        ahead, back = np.where(rises, up, down), np.where(rises, down, up)
        forward = random.random() * (ahead.min() + back.min()) < back.min()
        now = now + (ahead.min() if forward else -back.min()) * way
        # The document that stopped the move is decided, whatever rounding says.
        stop = np.flatnonzero(moving)[(ahead if forward else back).argmin()]
        now[stop] = round(now[stop])
        chances[open_] = np.where(now <= SURE, 0.0, np.where(now >= 1 - SURE, 1.0, now))
    if land and len(open_):
        due = chances[open_] @ sizes[open_]
        choices = np.array([[n >> k & 1 for k in range(len(open_))] for n in range(1 << len(open_))], dtype=float)
        chances[open_] = choices[np.abs(choices @ sizes[open_] - due).argmin()]
    return chances


def decide_well(sizes: np.ndarray, chances: np.ndarray, random: np.random.Generator, land: bool = False) -> np.ndarray:
    """As :func:`decide`, once more where a document stays open that is large beside what is due.

    That happens where one document holds about as many words as all others
    can give or spare.
    """
    due, best, largest = chances @ sizes, chances, np.inf
    for _ in range(ATTEMPTS):
        found = decide(sizes, chances, random)
        left = sizes[(found > 0) & (found < 1)].max(initial=0)
        if left < largest:
            best, largest = found, left
        if largest * 100 <= due:
            break
    return decide(sizes, best, random, land)


def decide_many(sizes: np.ndarray, chances: np.ndarray, random: np.random.Generator, land: bool = False) -> np.ndarray:
    """As :func:`decide`, in time that grows with the number of documents and not with its square.

    While there are many undecided documents, they are dealt into groups that
    each leave two at most.
    """
    while len(open_ := np.flatnonzero((chances > SURE) & (chances < 1 - SURE))) > 4 * BLOCK_DOCUMENTS:
        chances = chances.copy()
        groups = ceil(len(open_) / BLOCK_DOCUMENTS)
        for group in range(groups):
            own = open_[group::groups]
            chances[own] = decide_well(sizes[own], chances[own], random)
    return decide_well(sizes, chances, random, land)


def mix(docs: DataFrame, weights: Sequence[float] = (1.0, 2.0, 3.0), id: str = "doc_id", text: str = "text",
        source: str = "source", most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: ``id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    as many words as there are in all documents; none gives over ``most``
    times its own.  A null text has no words.  Sizes per source go through the
    Spark driver, one row a source.  The decisions depend on ids, texts and
    ``seed`` alone, so a rerun agrees however the rows are stored.
    """
    checkpoint_root(docs.sparkSession)
    return _mixed(_sized(docs, F.lit(0), id, text, source), weights, most, seed).select(
        F.col("id").alias(id), F.col("source").alias(source), "size", "source_size", "target", "copies")


def _sized(docs: DataFrame, row: Column, id: str, text: str, source: str) -> DataFrame:
    """``row``, ``id``, ``source``, ``size`` in words, and ``mark``, which tells documents with one id, or without one, apart."""
    return docs.select(row.cast("long").alias("row"), F.col(id).alias("id"), F.col(source).alias("source"),
                       word_count(F.col(text)).alias("size"),
                       F.xxhash64(text).alias("mark")).checkpoint()


def _mixed(sized: DataFrame, weights: Sequence[float], most: int, seed: int) -> DataFrame:
    """``row``, ``id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` of each sized document."""
    spark = sized.sparkSession
    sources = sorted(sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect(),
                     key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = word_targets([r["size"] for r in sources], [weights[i % len(weights)] for i in range(len(sources))], most)
    plan = spark.createDataFrame(
        [(r["source"], n, r["size"], target, min(target / r["size"], float(most)) if r["size"] else 0.0,
          ceil(r["docs"] / BLOCK_DOCUMENTS)) for n, (r, target) in enumerate(zip(sources, targets))],
        "of string, number int, source_size long, target double, rate double, blocks int")
    rows = (sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("whole", F.floor("rate")).withColumn("chance", F.col("rate") - F.col("whole"))
            .withColumn("block", F.expr(f"pmod(xxhash64(id, mark, {int(seed)}), blocks)").cast("long")))

    def settle(land: bool):
        def block(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
            part = part.sort_values(["size", "id", "mark"], ascending=[False, True, True], kind="stable").reset_index(drop=True)
            random = np.random.default_rng([seed, int(key[0]), int(key[1]), int(land)])
            part["chance"] = decide_many(part["size"].to_numpy(), part["chance"].to_numpy(), random, land)
            return part
        return block

    working = rows.select("row", "id", "mark", "number", "size", "chance", "block")
    left, decided = ceil(max((r["docs"] for r in sources), default=1) / BLOCK_DOCUMENTS), []
    while True:
        land = left <= 1
        done = working.groupBy("number", "block").applyInPandas(settle(land), working.schema).checkpoint()
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        decided.append(done if land else done.where(~is_open))
        if land:
            break
        left = ceil(left / (BLOCK_DOCUMENTS // 2))
        working = done.where(is_open).withColumn("block", F.floor(F.col("block") / (BLOCK_DOCUMENTS // 2)))
    extra = decided[0]
    for more in decided[1:]:
        extra = extra.unionByName(more)
    facts = plan.drop("blocks")
    return (extra.join(facts, "number")
            .select("row", "id", F.col("of").alias("source"), "size", "source_size", "target",
                    (F.floor("rate") + F.round("chance")).cast("int").alias("copies")))


def apply_mix(docs: DataFrame, weights: Sequence[float] = (1.0, 2.0, 3.0), id: str = "doc_id", text: str = "text",
              source: str = "source", most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """The documents of the mix, each as often as it is taken; rows that share an id, or have none, are taken one by one."""
    checkpoint_root(docs.sparkSession)
    # Stored, so that every later read finds the same number at a row.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[F.col(c) for c in docs.columns]).alias("doc")).checkpoint()
    facts = rows.select("row", *[F.col("doc")[c].alias(name) for name, c in (("id", id), ("text", text), ("source", source))])
    copies = _mixed(_sized(facts, F.col("row"), "id", "text", "source"), weights, most, seed).where("copies > 0").select("row", "copies")
    return rows.join(copies, "row").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
