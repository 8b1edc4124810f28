"""Source mixing: targets, balance and repeatable decisions."""

import random
import time

import numpy as np
import pytest

from dispensary.llm import mixing


def test_targets_stop_at_three_times_the_source():
    assert mixing.word_targets([100, 100, 100], [1, 2, 3]) == pytest.approx([50, 100, 150])
    # The second source may give 30 words; the others share what it leaves by weight 1 to 3.
    assert mixing.word_targets([500, 10, 490], [1, 2, 3]) == pytest.approx([242.5, 30, 727.5])
    assert mixing.word_targets([0, 0], [1, 2]) == [0, 0]
    assert mixing.word_targets([], []) == []


def test_decisions_keep_both_totals():
    random_ = np.random.default_rng(1)
    sizes = np.sort(random_.integers(1, 5000, 700))[::-1]
    chances = random_.random(700)
    decided = mixing.decide(sizes, chances, random_)
    assert ((decided > 0) & (decided < 1)).sum() <= 2
    assert decided.sum() == pytest.approx(chances.sum())
    assert (decided * sizes).sum() == pytest.approx((chances * sizes).sum())
    assert set(mixing.decide(sizes, chances, random_, land=True)) <= {0.0, 1.0}


def test_mix(spark):
    dice = random.Random(2)
    rows = [(i, "w " * min(2000, int(1 / (dice.random() + 1e-4)) + 3), dice.choice(["a", "a", "a", "b", "c", None]), 0)
            for i in range(5000)]
    rows += [(5000, None, "a", 0), (5001, "", "d", 0), (5002, "only text here", "e", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mixed = mixing.mix(docs).collect()
    again = mixing.mix(docs.repartition(3)).collect()
    assert sorted((r.doc_id, r.copies) for r in mixed) == sorted((r.doc_id, r.copies) for r in again)
    assert len(mixed) == len(rows) and all(0 <= r.copies <= 3 for r in mixed)
    for source in ("a", "b", "c", None):
        own = [r for r in mixed if r.source == source]
        assert sum(r["size"] * r.copies for r in own) == pytest.approx(own[0].target, rel=0.01)
    taken = mixing.apply_mix(docs)
    assert taken.columns == docs.columns
    assert taken.count() == sum(r.copies for r in mixed)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_documents_that_share_an_id_are_taken_one_by_one(spark):
    rows = [(None if i % 2 else 7, f"t{i} " * (i % 9 + 1), "ab"[i % 3 > 0]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.apply_mix(docs, weights=(2.0, 1.0)).collect()
    words = sum(len(text.split()) for _, text, _ in rows)
    for source, share in (("a", 2 / 3), ("b", 1 / 3)):
        assert sum(len(r.text.split()) for r in taken if r.source == source) == pytest.approx(words * share, rel=0.01)
    assert {r.doc_id for r in taken} == {None, 7}


def test_very_many_documents_in_one_block_take_bounded_time():
    random_ = np.random.default_rng(5)
    sizes = np.sort(random_.integers(1, 5000, 60_000))[::-1]
    chances = random_.random(len(sizes))
    began = time.monotonic()
    decided = mixing.decide_many(sizes, chances, random_, land=True)
    assert time.monotonic() - began < 20  # deciding them all at once takes minutes
    assert set(decided) <= {0.0, 1.0}
    assert abs(decided.sum() - chances.sum()) <= 2
    assert (decided * sizes).sum() == pytest.approx((chances * sizes).sum(), rel=1e-4)
