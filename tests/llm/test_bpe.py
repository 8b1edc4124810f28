"""Byte-level BPE against the tiktoken library, and back to the text."""

import os
import random

import pytest
import tiktoken

from dispensary.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def odd_texts(codec):
    dice = random.Random(5)
    tokens = [token.decode("latin-1") for token in codec.ranks]
    points = [*range(1, 0x3000), *range(0x1F300, 0x1F700)]
    texts = ["", None, " ", "\n\n \n", "a" * 5000, "ab" * 3000, " " * 3000, "-" * 777 + "x", "it's  we'll\tgo\r\n",
             "\x1c\x1d a\x85b\xa0 c", "<|endoftext|>"]
    texts += ["".join(chr(dice.choice(points)) for _ in range(80)) for _ in range(200)]
    return texts + ["".join(dice.choice(tokens) for _ in range(25)) for _ in range(300)]


def test_same_ids_as_merging_and_exact_round_trip(spark, vocabulary):
    codec = bpe.Codec(vocabulary)
    merged = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    texts = odd_texts(codec)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    assert sorted(rows, key=lambda r: r.doc_id) == sorted(bpe.encode_and_decode(docs, vocabulary).select("doc_id", "text", "ids", "decoded").collect(), key=lambda r: r.doc_id)
    for row in rows:
        assert list(row.ids) == merged.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()


def test_no_documents(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(docs, vocabulary), vocabulary).count() == 0
