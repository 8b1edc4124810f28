"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before kept, as they were written
to Parquet, and returns documents with the same columns; the last returns
token ids.  ``run`` applies all of them to a folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.llm import bpe, language, mixing, simhash, substring
from dispensary.llm.queries import default_vocabulary, read_table
from dispensary.session import scratch_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a known language, which replaces the given one; rejected texts go.

    Where no document has a language, none can be learned, and all stay as they are.
    """
    models = language.fit(language.sample_texts(docs))
    if not models.languages:
        return docs
    judged = language.identify(docs, models).where("accepted")
    return judged.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that occur more than once; texts without any stay as they are."""
    # The number of characters is counted anew, so it isn't carried along.
    cut = substring.remove_repeated_passages(docs.drop("n_chars"))
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    cut = cut.withColumn("text", text)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of the sources takes them."""
    return mixing.apply_mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    decoded = bpe.encode_and_decode(docs, default_vocabulary())
    whole = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", whole.alias("round_trip"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_copies),
    ("repeated-passage removal", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is written under the checkpoint folder."""
    docs = read_table(spark, folder, "documents")
    target = scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
