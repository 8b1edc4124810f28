"""Repair of conversations against a search over all edits, turn by turn."""

import hashlib
import random
from collections import defaultdict
from functools import lru_cache

import pytest

from dispensary.llm import queries, repair

AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def plain_faults(rows):
    """The fault of each (role, text), by reading them in order."""
    seen, out = set(), []
    for role, text in rows:
        said = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def plain_repair(rows):
    """Cost, audit and turns of the cheapest repair by trying every edit at every turn."""
    faults = plain_faults(rows)

    @lru_cache(maxsize=None)
    def best(at, state, inserts):
        found = []
        if at == len(rows):
            if state in ("", "a"):
                found.append((0, "", ()))
        else:
            role, text = rows[at]
            cost, audit, rest = best(at + 1, state, 0)
            found.append((cost + 2, "D" + audit, rest))
            if faults[at] not in ("blank", "duplicate"):
                extra = 5 if faults[at] == "truncated" else 0
                if role[:1] and role[:1] in AFTER[state]:
                    cost, audit, rest = best(at + 1, role[0], 0)
                    found.append((cost + extra, "K" + audit, (f"{role}:{text}", *rest)))
                for new in set(AFTER[state]) - {"s"}:
                    cost, audit, rest = best(at + 1, new, 0)
                    found.append((cost + extra + 1, "R" + audit, (f"{NAMES[new]}:{text}", *rest)))
        if inserts < 3:
            for new in set(AFTER[state]) - {"s"}:
                cost, audit, rest = best(at, new, inserts + 1)
                found.append((cost + 5, "I" + audit, (f"{NAMES[new]}:", *rest)))
        return min(found, default=(1 << 40, "", ()))

    return best(0, "", 0) if rows else (0, "", ())


def plain_report(rows):
    """What the report says of one conversation, from its rows of turn, role and text."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    said = [(role or "", text or "") for _, role, text in rows]
    turns = {turn for turn, *_ in rows if turn is not None}
    faults, pairs = plain_faults(said), zip(said, said[1:])
    cost, audit, lines = plain_repair(said)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum((a[:1], b[:1]) not in {("s", "u"), ("u", "a"), ("a", "u")} for (a, _), (b, _) in pairs), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_rows(dice, count):
    """Conversations made up for this test, with every fault and odd value."""
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "cut off", " \n", "", None, "é. ", "Ask,\n", "So.", "Then.", "Now."]
    for conv in range(count):
        turn = 0
        for _ in range(dice.choice([1, 2, 3, 5, 8, 13])):
            turn += dice.choice([0, 1, 1, 1, 2, 300])
            row = (conv, None if dice.random() < 0.05 else turn, dice.choice(roles), dice.choice(texts))
            yield from [row] * dice.choice([1, 1, 1, 1, 2, 4])


def test_report_equals_plain_search(spark):
    rows = list(made_up_rows(random.Random(3), 400)) + [(None, 1, "user", "Who?"), (None, 2, "assistant", "Me.")]
    records = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = records.selectExpr("conv_id").union(spark.sql("select 1000L"))
    expected = defaultdict(list)
    for conv, *row in rows:
        expected[conv].append(row)
    got = {r[0]: tuple(r[1:]) for r in queries.repair_digests(records, whole).collect()}
    assert got == {conv: plain_report(of) for conv, of in expected.items()} | {1000: plain_report([])}


def test_long_runs_and_other_columns(spark):
    """Runs longer than a block, and input columns named like those that the repair uses itself."""
    edits = repair.cheapest_edits("u" * 5000, "." * 5000)
    assert edits[0] == 2500 and len(edits[1]) == 5000
    assert repair.cheapest_edits("ua" * 3000, ".." * 3000) == (0, ["K"] * 6000)
    rows = spark.range(4000).selectExpr("7 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') role",
                                        "concat(id, '.') text", "1 as segment", "2 as key", "3 as plan")
    parts = repair.repair_conversations(rows).orderBy("segment").collect()
    assert len(parts) == 16 and {p.cost for p in parts} == {0}
    assert [t.text for p in parts for t in p.turns] == [f"{i}." for i in range(4000)]


@pytest.mark.parametrize("runs", [1, 7, 64, 1025])
def test_powers_equal_single_steps(runs):
    for role in "sua?":
        for fault in ".bdt":
            after = (3, 1, 4, 1)
            for _ in range(runs):
                after = repair._apply(repair._transition((role, fault)), after)
            assert after == repair._advance((role, fault), runs, (3, 1, 4, 1))


def test_no_rows(spark):
    assert repair.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
