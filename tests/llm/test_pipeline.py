"""All stages over small corpora with odd columns and values."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

LETTERS = {"aa": "abcdefgh ", "zz": "stuvwxyz "}


def made_up_text(dice, language, words=60):
    """Words of random letters, made up for this test."""
    return " ".join("".join(dice.choice(LETTERS[language].strip()) for _ in range(6)) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    dice = random.Random(1)
    passage = made_up_text(dice, "aa", 50)
    rows = [(i, made_up_text(dice, language), language, "web") for i, language in enumerate(["aa", "zz"] * 20)]
    rows += [(100, rows[0][1], "aa", "web"), (101, f"{made_up_text(dice, 'aa', 90)} {passage}", "aa", "web"),
             (102, f"{passage} {made_up_text(dice, 'aa', 90)}", "aa", "web"), (103, made_up_text(dice, "aa", 20_000), "aa", "web")]
    # Columns named like those that the stages use themselves.
    more = [F.lit(5).alias(c) for c in ("row", "_row", "spans", "_spans", "doc", "key", "copies", "block")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").select("*", *more), passage


def run_stages(spark, docs, folder, count=5):
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:count]):
        stage(spark, docs, "").write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


@pytest.mark.parametrize("labelled", [True, False])
def test_stages_keep_clean_documents_whole(spark, documents, tmp_path, labelled):
    docs, passage = documents
    docs = docs if labelled else docs.withColumn("lang", F.lit(None).cast("string"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    cut = {i: " ".join(t.replace(passage, "").split()) if i in (101, 102) else t for i, t in texts.items() if i != 100}
    kept = run_stages(spark, docs, tmp_path, 4)
    assert kept.columns == docs.columns
    rows = kept.collect()
    # One source alone is taken whole.
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(cut.items())
    assert {(r.row, r._row, r.spans, r.doc) for r in rows} == {(5, 5, 5, 5)}
    encoded = corpus_pipeline.encode_texts(spark, kept, "").collect()
    assert all(r.round_trip and r.n_tokens == len(r.ids) > 0 for r in encoded) and len(encoded) == len(cut)


def test_tables_without_rows_or_texts(spark, documents, tmp_path):
    docs, _ = documents
    assert run_stages(spark, docs.limit(0), tmp_path / "none").count() == 0
    blank = docs.limit(3).withColumn("text", F.lit(None).cast("string"))
    run_stages(spark, blank, tmp_path / "blank")
