"""Repeated passages and near duplicates against brute force, on texts made up for the test."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from dispensary.llm import components, mixing, simhash, substring

WORDS = ["red", "green", "blue", "salt", "über", "stone", "x", "river"]


def made_up_texts():
    dice = random.Random(3)
    new = lambda n: [dice.choice(WORDS) + str(dice.randrange(50)) for _ in range(n)]
    passage, long_text = new(60), new(400)
    texts = [" ".join(new(30) + passage[a:b] + new(20)) for a, b in ((0, 60), (0, 35), (5, 40), (0, 34), (20, 60))]
    texts += [" ".join(long_text), " ".join(long_text), "\n".join(long_text[:200] + ["changed"] + long_text[201:])]
    texts += ["a " * 100, "a b " * 60, " ".join(passage), None, "", " \t\n", "one", " ".join(new(3000))]
    texts += ["no\x85break\xa0here " * 3, " ".join(new(34)), "TWO words", "two  words"]
    return texts


def kept_by_brute_force(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    for w in words:
        keep = [True] * len(w)
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                keep[i:i + window] = [False] * window
        yield len(w), keep.count(False), " ".join(x for x, k in zip(w, keep) if k)


def test_repeated_passages(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    for window in (35, 10, 70):
        rows = substring.remove_repeated_passages(docs.repartition(5), window=window).orderBy("doc_id").collect()
        assert [(r.n_words, r.n_removed, r.kept) for r in rows] == list(kept_by_brute_force(texts, window))


def test_rows_repeated_whole_are_copies(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (1, text), (2, "short")], "doc_id long, text string")
    rows = substring.remove_repeated_passages(docs).collect()
    assert sorted((r.doc_id, r.n_removed) for r in rows) == [(1, 40), (1, 40), (2, 0)]
    assert substring.remove_repeated_passages(docs.limit(0)).count() == 0


def test_window_lengths_double():
    for window in (5, 16, 35, 50, 200):
        lengths = substring.levels(window)
        assert lengths[-1] == window
        assert all(a < b <= 2 * a for a, b in zip(lengths, lengths[1:]))


def groups_by_brute_force(ids, prints, most):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i, a in zip(ids, prints):
            for j, b in zip(ids, prints):
                if bin((a ^ b) & (2**64 - 1)).count("1") <= most and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_near_duplicate_groups(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(100 - i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    rows = simhash.near_duplicate_groups(docs).collect()
    ids, prints = [r.doc_id for r in rows], [r.fingerprint for r in rows]
    assert len(rows) == len(texts)
    assert {r.doc_id: r.component_id for r in rows} == groups_by_brute_force(ids, prints, simhash.MAX_BITS)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in rows})
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    twice, unnamed, both = (" ".join(f"{name}{i}" for i in range(40)) for name in ("twice", "unnamed", "both"))
    rows = [(1, twice, "a"), (1, twice, "a"), (None, unnamed, "a"), (3, both, "b"), (None, both, "b"), (1, "other text", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("more", F.create_map("source", "text"))
    kept = simhash.drop_near_duplicates(docs)
    want = [(1, twice), (None, unnamed), (3, both), (1, "other text")]
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(want)
    assert all(r.n_removed == 0 for r in substring.remove_repeated_passages(kept).collect())
    # Sources that give what they hold are taken whole, each row once.
    taken = mixing.apply_mix(kept.withColumn("source", F.lit("a")), weights=(1.0,))
    assert Counter((r.doc_id, r.text) for r in taken.collect()) == Counter(want)


def test_close_pairs_finds_every_pair_once(spark):
    dice = random.Random(8)
    base = [dice.getrandbits(64) for _ in range(20)] + [0, 2**64 - 1]
    values = set(base)
    for value in base:
        for _ in range(15):
            near = value
            for bit in dice.sample(range(64), dice.randrange(1, 6)):
                near ^= 1 << bit
            values.add(near)
    signed = [v - 2**64 if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for most in (1, 3, 5):
        want = {(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (2**64 - 1)).count("1") <= most}
        assert {tuple(r) for r in simhash.close_pairs(frame, most).collect()} == want


def test_component_labels(spark):
    chain = [(i, i + 1) for i in range(40)]
    links = spark.createDataFrame([*chain, (40, 3), (99, 98), (98, 99), (7, 7), (None, 1), (200, 200)], "a long, b long")
    labels = {r.node: r.component for r in components.component_labels(links).collect()}
    assert labels == {**{i: 0 for i in range(1, 41)}, 99: 98} | {k: v for k, v in labels.items() if k == v}
    assert components.component_labels(links.limit(0)).count() == 0
