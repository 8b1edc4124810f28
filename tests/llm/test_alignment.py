"""Token alignment against a plain comparison of all tokens, with ids from the tokenizers' own library."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from dispensary.llm import alignment

FILES = ["byte_bpe_50k.json", "piece_bpe_32k.model"]


@pytest.fixture(scope="module")
def files():
    return [open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb").read() for name in FILES]


def plain_tokens(files, texts):
    """(id, first byte, end) of each token of A and B, or nothing where the pieces don't spell the text."""
    a = tokenizers.Tokenizer.from_str(files[0].decode())
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    letters = alignment.byte_of_letter()
    for text in texts:
        out = []
        for ids, spell in ((a.encode(" " + (text or ""), add_special_tokens=False).ids, lambda i: bytes(letters[c] for c in a.id_to_token(i))),
                           (b.encode(text or ""), lambda i: alignment.piece_bytes(b.id_to_piece(i)))):
            ends = np.cumsum([0, *[len(spell(i)) for i in ids]]).tolist()
            out.append((b"".join(map(spell, ids)), [*zip(ids, ends, ends[1:])]))
        same = text and out[0][0] == out[1][0] == (" " + text).encode()
        yield (out[0][1], out[1][1]) if same else ([], [])


def plain_groups(a, b):
    ends = sorted({e for *_, e in a} & {e for *_, e in b})
    inside = lambda tokens, low, high: ",".join(str(i) for i, _, e in tokens if low < e <= high)
    return ";".join(f"{inside(a, low, high)}|{inside(b, low, high)}" for low, high in zip([0, *ends], ends)), len(ends)


def made_up_texts():
    dice = random.Random(9)
    points = [*range(32, 127), 10, 9, 0x2581, *range(0xE0, 0x100), *range(0x1F300, 0x1F340)]
    texts = ["", None, " ", "  a  b", "\n\n  x \n y", "a▁b", "<s> </s> <unk> <|endoftext|> <0x0A>", "don't  we'll\r\n",
             "unbelievably tokenizers" * 40, "\x00\x1c a", "same text here", "same text here", "é" * 300]
    return texts + ["".join(chr(dice.choice(points)) for _ in range(dice.choice([3, 40, 200])))
                    for _ in range(150)]


@pytest.mark.parametrize("overlaps", [100, 4_000_000])
def test_equals_plain_comparison(spark, files, monkeypatch, overlaps):
    """The same in blocks of a few documents and in one block for each task."""
    monkeypatch.setattr(alignment, "BLOCK_OVERLAPS", overlaps)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id int, text string, block int").repartition(3)
    tokens = [*plain_tokens(files, texts)]
    linked = [[(x, y) for x, s, e in a for y, t, f in b if s < f and t < e] for a, b in tokens]
    counts = Counter(pair for pairs in linked for pair in pairs)
    highest = Counter()
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    rows = {row.doc_id: row for row in alignment.align_tokenizers(docs, *files).collect()}
    assert len(rows) == len(texts)
    for i, ((a, b), pairs) in enumerate(zip(tokens, linked)):
        groups, n_groups = plain_groups(a, b)
        assert tuple(rows[i]) == (i, len(a), len(b), n_groups, len(pairs), groups,
                                  sum(counts[p] == highest[p[1]] for p in pairs), sum(counts[p] for p in pairs))


def test_ranks_equal_binary_search():
    dice = np.random.default_rng(1)
    for _ in range(50):
        size = int(dice.integers(1, 5000))
        ends = np.flatnonzero(dice.random(size) < dice.random()) + 1
        some = np.append(ends, size + 1)
        other = np.append(np.flatnonzero(dice.random(size) < dice.random()) + 1, size + 1)
        assert (alignment.end_ranks(some, other) == np.searchsorted(other, some)).all()


def test_no_documents(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokenizers(docs, *files).count() == 0
