"""The operators of this subpackage applied to a folder of tables.

Every function takes a Spark session and a folder that holds the tables as
``<name>.parquet``, reads whole tables and returns one row per document,
vector or page it was asked about.  Long results such as token ids are given
by their SHA-256 digest.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.llm import (alignment, bpe, chat, language, mixing, neighbours, repair, simhash, substring,
                            token_counts, topk, urls, warc)
from dispensary.session import scratch_folder

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
ALIGNED_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
URL_RULES = [("org/", urls.ALLOW), ("example.org/es/", urls.BLOCK), ("example.org/en/1", urls.BLOCK),
             ("com/fr/", urls.ALLOW), ("com/de/", urls.BLOCK)]
QUERY_STEP = 50  # vectors whose id is a multiple of this are looked up among all others


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def default_vocabulary() -> bytes:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def token_digests(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text they decode to."""
    coded = bpe.encode_and_decode(docs.select("doc_id", "text"), vocabulary)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again."""
    return token_digests(read_table(spark, folder, "documents"), default_vocabulary())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    mixed = mixing.mix(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def is_held_out(id: Column) -> Column:
    """A fifth of the documents, by a checksum of the id, from which language models don't learn."""
    return F.crc32(id.cast("string")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document by models learned from the documents that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    models = language.fit(language.sample_texts(docs.where(~is_held_out(F.col("doc_id")))))
    return language.identify(docs, models).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 35 words that occur more than once."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return substring.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours by cosine of every fiftieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def best_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth vector with others."""
    vectors = read_table(spark, folder, "embeddings")
    return topk.top_products(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each crawled page, judged by its URL."""
    return urls.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def tokens_per_line(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, encoded as part of the whole."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), default_vocabulary())


def conversation_digests(records: DataFrame) -> DataFrame:
    """Digests of each conversation's turns and of its text under the loss mask, both read back from the formatted text."""
    formatted = chat.format_conversations(records)
    read = formatted.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), "formatted",
                            chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def repair_digests(records: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost and audit of the repair of each of ``conversations``, and the digest of its repaired turns.

    A conversation without rows in ``records`` has zeros and an empty audit.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    parts = (repair.repair_conversations(records).groupBy(F.struct("conv_id").alias("key"))
             .agg(*[F.max(c).alias(c) for c in counts],
                  F.sort_array(F.collect_list(F.struct("segment", "audit", lines.alias("lines")))).alias("parts")))
    joined = F.array_join(F.flatten(F.transform("parts", lambda p: p["lines"])), "\n")
    return (conversations.select(F.struct("conv_id").alias("key")).distinct().join(parts, "key", "left")
            .select("key.conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                    F.coalesce(F.array_join(F.transform("parts", lambda p: p["audit"]), ""), F.lit("")).alias("audit"),
                    F.sha2(F.coalesce(joined, F.lit("")), 256).alias("repaired_sha256")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives under the checkpoint folder, as read back from them."""
    target = scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), target)
    return warc.read_archives(spark, target, with_data=False).where("last").select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers lie to each other in every document."""
    files = [bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name)) for name in ALIGNED_FILES]
    return alignment.align_tokenizers(read_table(spark, folder, "documents"), *files, digest=True).withColumnRenamed(
        "groups", "groups_sha256")
