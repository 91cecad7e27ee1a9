"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before kept, written as Parquet and
read again, so a run can be taken up after any stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm import decontamination, language, lines, packing, shingles
from cabmeter.llm.common import cut, read_table, small_side
from cabmeter.llm.queries import END_OF_TEXT, VOCABULARY
from cabmeter.session import checkpoint_root


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but those whose ``doc_id`` is in the one column of ``ids``."""
    gone = small_side(cut(ids.toDF("gone").distinct()), 16)
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sets each document's language; documents without a letter go.

    Where no document names its language, none can be learnt, and ``lang`` is null.
    """
    trees = language.train(docs, F.col("lang"), F.col("text"), F.col("doc_id"))
    written = docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.identified(spark, trees, F.col("text")).getField("lang_pred")
    return written.withColumn("lang", F.nullif(found, F.lit(language.UNDETERMINED)))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts lines that repeat across a source; every document stays."""
    cleaned = lines.drop_boilerplate(docs, F.col("source"), "text").drop("dropped_lines")
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of similar ones.

    Documents without text or id are similar to none and stay. Of rows that share an id, all stay or all go.
    """
    groups = shingles.similar_groups(docs, F.col("doc_id"), F.col("text"))
    return without(docs, groups.filter("key != component").select("key"))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark, with all rows of their id; those without text or id stay."""
    found = decontamination.leaked_items(docs, F.col("doc_id"), F.col("text"), read_table(spark, sf_dir, "benchmark"),
                                         F.col("item_id"), F.col("text"))
    return without(docs, found.select("key"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, packed into sequences of at most 4096; a document without text is its end token."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return packing.pack(docs, F.col("doc_id"), F.col("text"), vocabulary, END_OF_TEXT).withColumnRenamed("key", "doc_id")


STAGES = [
    ("language", identify_language),
    ("boilerplate lines", remove_boilerplate),
    ("near duplicates", remove_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; the result of each is kept below ``spark.checkpoint.dir``."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for n, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
