"""The training-data jobs: each ``job(spark, tables) -> DataFrame`` over a folder of tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm import (
    chat, decontamination, divergence, language, lines, packing, quality, repeats, sharding, shingles, vectors, warc,
)
from cabmeter.llm.common import cut, read_table
from cabmeter.session import checkpoint_root

VOCABULARY = "word_bpe_49k.json"
END_OF_TEXT = 2


def share(key: str, parts: int) -> Column:
    """A stable part number of a row, from its key's text."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(parts))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, tables, "documents")
    held_out = share("doc_id", 4) == 2
    features = cut(quality.text_features(docs, F.col("doc_id"), F.col("text")))
    model = quality.train(features, read_table(spark, tables, "labels").filter(~held_out), "doc_id", "quality")
    scored = quality.score(features, model).withColumnRenamed("key", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def documents_without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """Documents with the lines that repeat across their source cut out."""
    return lines.drop_boilerplate(read_table(spark, tables, "documents"), F.col("source"), "text")


def page_number(record_id: Column) -> Column:
    return F.regexp_extract(record_id, r"<urn:page:(\d+)", 1).cast("long")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Web pages written to archives and read back, with the size and digest of each payload."""
    path = f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}"
    warc.write_pages(read_table(spark, tables, "pages"), F.col("page_id"), F.col("url"), F.col("html"), path,
                     date="2026-01-01T00:00:00Z")
    found = cut(warc.read_pages(spark, path).select(
        page_number(F.col("record_id")).alias("page_id"), F.octet_length("payload").cast("long").alias("own_bytes"),
        F.when(F.col("record_type") == "revisit", F.substring_index("digest", ":", -1))
        .otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        "record_type", page_number(F.col("refers_to")).alias("refers_to")))
    stored = found.filter("record_type = 'response'").select(
        F.col("page_id").alias("stored_id"), F.col("payload_digest").alias("stored_digest"),
        F.col("own_bytes").alias("stored_bytes")).distinct()
    same = (F.col("refers_to") == F.col("stored_id")) & (F.col("payload_digest") == F.col("stored_digest"))
    return found.join(stored, same, "left").select(
        "page_id", F.coalesce("stored_bytes", "own_bytes").alias("payload_bytes"), "payload_digest", "record_type",
        "refers_to")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Documents cut and packed into sequences of at most 4096 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = packing.pack(read_table(spark, tables, "documents"), F.col("doc_id"), F.col("text"), vocabulary, END_OF_TEXT)
    return pieces.select(F.col("key").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "step_group")


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of each document, with shards of at most 128 MB of text."""
    docs = read_table(spark, tables, "documents")
    return sharding.assign_shards(docs, F.col("doc_id"), F.octet_length("text")).withColumnRenamed("key", "doc_id")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, tables, "documents")
    held_out = share("doc_id", 3) == 1
    trees = language.train(docs.filter(~held_out), F.col("lang"), F.col("text"), F.col("doc_id"))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identified(spark, trees, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles have a similarity of 0.85 or more."""
    docs = read_table(spark, tables, "documents")
    found = shingles.similar_groups(docs, F.col("doc_id"), F.col("text"), words=4, percent=85)
    return found.select(F.col("key").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def similar_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.98 or more, as groups with the smallest id kept."""
    found = vectors.similar_vectors(read_table(spark, tables, "embeddings"), F.col("vec_id"), F.col("embedding"), F.col("label"))
    return found.select(F.col("key").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("key") == F.col("component")).alias("kept"))


def repaired_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """Conversations with their roles put in a legal order, rendered turn by turn."""
    turns = read_table(spark, tables, "conversations")
    found = chat.repair_conversations(turns, F.col("conv_id"), F.col("turn"), F.col("role"), F.col("text"))
    return found.withColumn("conversation", F.col("conversation").cast("long")).withColumnRenamed("conversation", "conv_id")


def leaked_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and the similarity."""
    found = decontamination.leaked_items(
        read_table(spark, tables, "documents"), F.col("doc_id"), F.col("text"),
        read_table(spark, tables, "benchmark"), F.col("item_id"), F.col("text"))
    return found.withColumnRenamed("key", "doc_id").withColumnRenamed("item", "item_id")


def source_wording(spark: SparkSession, tables: str) -> DataFrame:
    """Sources compared by the terms they use: with each other, and with their whole language."""
    docs = read_table(spark, tables, "documents")
    return divergence.source_divergence(spark, docs, F.col("lang"), F.col("source"), F.col("text"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without the passages that occur more than once."""
    found = repeats.remove_repeats(read_table(spark, tables, "documents"), F.col("doc_id"), F.col("text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["high"] - s["low"])
    return found.select(F.col("key").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
