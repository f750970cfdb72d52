"""Builds packed training sequences from raw documents.

Each stage takes (spark, docs, data_dir) and works on all documents that the one
before it kept. Between stages, documents are written to shared storage and read
again. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import mixing, ngram_join, packing, quality, substring_dedup
from churnscope.llm.jobs import LANGUAGE_TARGETS, read
from churnscope.llm.stage import stored
from churnscope.llm.tokens import default_tokenizer_dir


def _row_key() -> Column:
    """A number for each different pair of id and text; never null, as ids may be."""
    return F.xxhash64("doc_id", "text")


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.good_documents(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies (0.8 of 5-word shingles): the
    one with the least id. Rows without an id come last, and of rows with the same
    id and text one stays."""
    keyed = docs.withColumn("_key", _row_key())
    groups = ngram_join.similar_groups(keyed.select(F.col("_key").alias("doc_id"), "text"), shingle_words=5, percent=80)
    rows = keyed.groupBy("_key", "doc_id").agg(F.count("*").alias("n"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_key", "n")).alias("first")
    kept = (groups.select(F.col("doc_id").alias("_key"), "component_id").distinct().join(rows, "_key")
            .groupBy("component_id").agg(first).select("first._key", "first.n"))
    kept = stored(kept, "kept-rows")
    # Only rows that occur more than once have to be brought together.
    single, repeated = (keyed.join(kept.where(n), "_key", "left_semi") for n in ("n = 1", "n > 1"))
    return single.unionAll(repeated.dropDuplicates(["_key"])).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has too."""
    return (substring_dedup.remove_repeated(docs, window=50)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def mixed_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the mix of languages asks for."""
    keyed = docs.withColumn("_key", _row_key())
    rows = keyed.withColumn("doc_id", F.col("_key"))
    copies = mixing.mix(rows, mixing.labelled_sample(rows, "lang"), LANGUAGE_TARGETS).select(F.col("doc_id").alias("_key"), "copies")
    taken = keyed.join(copies.where("copies > 0"), "_key")
    return taken.withColumn("copy", F.explode(F.expr("sequence(1, copies)"))).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all documents in training sequences of 4096 tokens."""
    return packing.packed_documents(docs, f"{default_tokenizer_dir()}/word_bpe_49k.json", end_id=1, capacity=4096)


STAGES = [
    ("quality rules", good_documents),
    ("n-gram Jaccard join", one_of_each_group),
    ("substring dedup", without_repeated_passages),
    ("mixing sources to target weights", mixed_languages),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
