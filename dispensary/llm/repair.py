"""Repair of the turn structure of conversations.

A well-formed conversation has at most one leading system turn and then user
and assistant turns in pairs.  Crawled and logged conversations have blank,
repeated and cut-off turns and turns under the wrong role.  The repair keeps
each turn, gives it another role, deletes it or inserts an empty one, at the
lowest total cost.

A dynamic program over four states finds that cost: what the repaired part
ends with.  A turn acts on the costs of the states as a min-plus matrix that
depends on its role and fault alone, so a run of equal turns is one power of
its matrix, put together from cached squares.  A second walk over the runs
then reads off the edits.

Conversations are cut into segments of ``SEGMENT_TURNS`` turn numbers.  Only
one mark per turn comes together in one task for the dynamic program, as the
audit holds one letter per turn; the texts stay in their segments.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensary.llm.words import values

SEGMENT_BITS = 8
SEGMENT_TURNS = 1 << SEGMENT_BITS
WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5  # what edits cost, and leaving a cut-off text in
NEVER = 1 << 60

# Faults of a turn; capital letters are further copies of the row before.
FINE, BLANK, DUPLICATE, TRUNCATED = ".bdt"
DELETED = "bdBD"

# States: nothing yet, or the role initial of the last turn.  What an edit may add next is fixed by the state.
STATES = ("", "s", "u", "a")
NEXT_ROLE = {"": "u", "s": "u", "u": "a", "a": "u"}
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = {"": 0, "s": NEVER, "u": NEVER, "a": 0}
LEGAL_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}

Vector = tuple[int, ...]
Matrix = tuple[Vector, ...]


def _times(a: Matrix, b: Matrix) -> Matrix:
    """The min-plus product: the cheapest way through ``a`` and then ``b``."""
    return tuple(tuple(min(min(x + b[k][j] for k, x in enumerate(row)), NEVER) for j in range(len(STATES))) for row in a)


def _apply(matrix: Matrix, after: Vector) -> Vector:
    return tuple(min(min(x + y for x, y in zip(row, after)), NEVER) for row in matrix)


def _inserts() -> Matrix:
    """Costs of going from state to state by inserted turns alone."""
    step = tuple(tuple(0 if p == q else INSERT if NEXT_ROLE[p] == q else NEVER for q in STATES) for p in STATES)
    return _times(_times(step, step), step)


INSERTS = _inserts()


@lru_cache(maxsize=None)
def _transition(mark: tuple[str, str], doublings: int = 0) -> Matrix:
    """What 2 ** doublings turns with the same role initial and fault do to the states."""
    if doublings:
        half = _transition(mark, doublings - 1)
        return _times(half, half)
    role, fault = mark
    turn = []
    for state in STATES:
        costs = {state: DELETE}
        if fault not in DELETED:
            extra = CUT_OFF if fault == TRUNCATED else 0
            costs[NEXT_ROLE[state]] = REROLE + extra
            if role in FOLLOWERS[state]:
                costs[role] = extra
        turn.append(tuple(costs.get(q, NEVER) for q in STATES))
    return _times(INSERTS, tuple(turn))


def _advance(mark: tuple[str, str], count: int, after: Vector) -> Vector:
    """Costs before a run of equal turns, given those after it."""
    for bit in range(count.bit_length()):
        if count >> bit & 1:
            after = _apply(_transition(mark, bit), after)
    return after


def _edit(state: str, mark: tuple[str, str], now: Vector, after: Vector) -> tuple[str, str]:
    """The edits of one turn on a cheapest way, those with the least audit letters first, and the state they lead to.

    ``D`` deletes and ``K`` keeps the turn, ``U`` and ``A`` make it one of the
    user or the assistant, ``u`` and ``a`` insert an empty one before it.
    """
    role, fault = mark
    extra = CUT_OFF if fault == TRUNCATED else 0
    inserted = ""
    while True:
        cost = now[STATES.index(state)]
        new = NEXT_ROLE[state]
        if cost == DELETE + after[STATES.index(state)]:
            return inserted + "D", state
        if cost == INSERT + now[STATES.index(new)]:
            inserted, state = inserted + new, new
        elif role in FOLLOWERS[state] and cost == extra + after[STATES.index(role)]:
            return inserted + "K", role
        else:
            return inserted + new.upper(), new


def cheapest_edits(roles: str, faults: str, block: int = 1024) -> tuple[int, list[str]]:
    """The lowest cost and the edits of each turn; edits after the last turn are with the last."""
    runs = [(mark, len(list(same))) for mark, same in groupby(zip(roles, faults))]
    end = _apply(INSERTS, tuple(ENDS[s] for s in STATES))
    ahead = [end]
    for mark, count in reversed(runs):
        ahead.append(_advance(mark, count, ahead[-1]))
    cost, state, edits = ahead[-1][0], "", []
    for (mark, count), after in zip(runs, reversed(ahead[:-1])):
        for left in range(count, 0, -block):
            # Costs at each turn of a block, from its end back.
            size = min(block, left)
            costs = [_advance(mark, left - size, after)]
            for _ in range(size):
                costs.append(_apply(_transition(mark), costs[-1]))
            for at in range(size, 0, -1):
                edit, state = _edit(state, mark, costs[at], costs[at - 1])
                edits.append(edit)
    while edits and end[STATES.index(state)] != ENDS[state]:
        state = NEXT_ROLE[state]
        edits[-1] += state
    return cost, edits


@lru_cache(maxsize=50_000)
def _short_plan(roles: str, faults: str) -> tuple[int, list[str]]:
    return cheapest_edits(roles, faults)


AUDIT_LETTERS = str.maketrans("UAua", "RRII")
PLAN = ("struct<blank:bigint,duplicate:bigint,truncated:bigint,illegal:bigint,cost:bigint,"
        "edits:array<struct<segment:bigint,audit:string,moves:string>>>")
PLAN_TYPE = pa.struct([(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")] + [
    ("edits", pa.list_(pa.struct([("segment", pa.int64()), ("audit", pa.string()), ("moves", pa.string())])))])


def plan_conversation(segments: list[dict]) -> dict:
    """Faults, cost and edits of one conversation from the roles and faults of its segments.

    ``moves`` holds the edits of each distinct row of a segment, set off by
    commas; further copies of a row are always deleted and have none there.
    """
    roles = "".join(s["roles"] for s in segments)
    faults = "".join(s["faults"] for s in segments)
    cost, edits = (_short_plan if len(roles) <= 64 else cheapest_edits)(roles, faults)
    out, at = [], 0
    for segment in segments:
        own = edits[at:at + len(segment["roles"])]
        moves: list[str] = []
        for edit, fault in zip(own, segment["faults"]):
            if fault in "BD":
                moves[-1] += edit.replace("D", "")
            else:
                moves.append(edit)
        out.append({"segment": segment["segment"], "audit": "".join(own).translate(AUDIT_LETTERS), "moves": ",".join(moves)})
        at += len(own)
    lower = faults.lower()
    return {"blank": lower.count(BLANK), "duplicate": lower.count(DUPLICATE), "truncated": lower.count(TRUNCATED),
            "illegal": sum(pair not in LEGAL_PAIRS for pair in zip(roles, roles[1:])), "cost": cost, "edits": out}


def plan_conversations(conversations: pa.Array) -> pa.Array:
    return pa.array([plan_conversation(segments) for segments in values(conversations)], PLAN_TYPE)


def _repeats(rows: DataFrame) -> DataFrame:
    """Rows that say what an earlier turn said, and rows with copies, by segment; texts are digests here."""
    turns = (rows.groupBy("key", "segment", "turn", "role", F.unhex(F.md5("text")).alias("digest"))
             .agg(F.count(F.lit(1)).alias("copies")))
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    firsts = (turns.groupBy("key", "role", "digest").agg(F.min(place).alias("first"), F.sum("copies").alias("said"))
              .where("said > 1").drop("said"))
    late = turns.join(firsts, ["key", "role", "digest"]).withColumn("late", place > F.col("first")).where("late or copies > 1")
    return late.groupBy("key", "segment").agg(F.collect_list(F.struct("turn", "role", "digest", "copies", "late")).alias("repeats"))


def _marked(row: Column) -> Column:
    """A distinct row of a segment with one role initial and one fault letter per copy."""
    same = F.filter("repeats", lambda r: r["turn"].eqNullSafe(row["turn"]) & (r["role"] == row["role"])
                    & (r["digest"] == F.unhex(F.md5(row["text"]))))
    copies, late = F.coalesce(F.get(same, F.lit(0))["copies"], F.lit(1)), F.coalesce(F.get(same, F.lit(0))["late"], F.lit(False))
    said = F.rtrim(row["text"], F.lit(WHITE_SPACE))
    fault = (F.when(said == "", BLANK).when(late, DUPLICATE)
             .when(F.right(said, F.lit(1)).isin(*SENTENCE_ENDS), FINE).otherwise(TRUNCATED))
    initial = F.substring(row["role"], 1, 1)
    further = (copies - 1).cast("int")
    return F.struct(F.repeat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), copies.cast("int")).alias("roles"),
                    F.concat(fault, F.repeat(F.when(said == "", BLANK.upper()).otherwise(DUPLICATE.upper()), further)).alias("faults"))


def _repaired(row: Column, moves: Column) -> Column:
    """The turns that a row's edits leave."""
    def turn(move: Column) -> Column:
        role = F.when(move == "K", row["role"]).when(F.lower(move) == "u", "user").otherwise("assistant")
        return F.struct(role.alias("role"), F.when(move.isin("u", "a"), "").otherwise(row["text"]).alias("text"))
    return F.transform(F.filter(F.split(moves, ""), lambda m: m.isin("K", "U", "A", "u", "a")), turn)


def repair_conversations(records: DataFrame, id: str = "conv_id") -> DataFrame:
    """The faults of each conversation and its turns after the cheapest repair.

    ``records`` has one row per turn with ``id``, ``turn``, ``role`` and
    ``text``; other columns are left out.  Rows are ordered by ``turn``, null
    first, then by role and text.  Null roles and texts are empty.  Each row
    counts for its first fault: blank, duplicate (an earlier row, or a copy of
    this one, has the same role and text) or truncated (the text doesn't end a
    sentence).

    The result has one row for every ``SEGMENT_TURNS`` turn numbers that a
    conversation uses: ``id``, ``segment`` (their order), ``audit`` with a
    letter per edit (Keep, Rerole, Delete, Insert) and ``turns``, the repaired
    turns.  Repeated on each of them are the conversation's ``gaps`` (missing
    turn numbers), ``blank``, ``duplicate``, ``truncated``, ``illegal``
    (neighbouring roles that may not follow each other) and ``cost``.  Of the
    cheapest repairs, the one with the least audit is taken.
    """
    rows = records.select(F.struct(F.col(id).alias("id")).alias("key"), F.col("turn").cast("long").alias("turn"),
                          F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("segment", F.coalesce(F.shiftright("turn", SEGMENT_BITS), F.lit(-(1 << 62))))
    segments = (rows.groupBy("key", "segment").agg(F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("rows"))
                .join(_repeats(rows), ["key", "segment"], "left")
                .withColumn("repeats", F.coalesce("repeats", F.array())))
    marks = segments.select(
        "key", "segment", F.transform("rows", _marked).alias("marks"),
        F.array_compact(F.array_distinct(F.transform("rows", lambda r: r["turn"]))).alias("numbers"))
    marks = marks.select("key", F.array_min("numbers").alias("least"), F.array_max("numbers").alias("most"),
                         F.size("numbers").alias("numbers"),
                         F.struct("segment", F.array_join(F.transform("marks", lambda m: m["roles"]), "").alias("roles"),
                                  F.array_join(F.transform("marks", lambda m: m["faults"]), "").alias("faults")).alias("marks"))
    whole = marks.groupBy("key").agg(
        F.coalesce(F.max("most") - F.min("least") + 1 - F.sum("numbers"), F.lit(0)).cast("long").alias("gaps"),
        F.sort_array(F.collect_list("marks")).alias("marks"))
    plan = F.arrow_udf(plan_conversations, PLAN)
    whole = whole.select("key", "gaps", plan.asNondeterministic()("marks").alias("plan"))
    plans = whole.select("key", "gaps", *[F.col(f"plan.{c}").alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")],
                         F.explode("plan.edits").alias("own"))
    plans = plans.select("*", "own.*").drop("own")
    turns = F.flatten(F.zip_with("rows", F.split("moves", ","), _repaired))
    return segments.join(plans, ["key", "segment"]).select(
        F.col("key.id").alias(id), "segment", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", turns.alias("turns"))
