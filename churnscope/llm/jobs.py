"""Corpus jobs over the tables of a data folder, as functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import (
    exact_search, html_text, mixing, neighbours, ngram_join, packing, quality, source_terms, substring_dedup,
    token_files, toxicity, vector_codes,
)
from churnscope.llm.tokens import default_tokenizer_dir


#: Shares of all tokens that each language gets in the training corpus.
LANGUAGE_TARGETS = {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates at which documents are taken so that languages meet their shares."""
    docs = read(spark, data_dir, "documents")
    return mixing.mix(docs, mixing.labelled_sample(docs, "lang"), LANGUAGE_TARGETS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.quality_verdicts(read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces placed in training sequences of 4096 tokens."""
    return packing.packed_documents(read(spark, data_dir, "documents"),
                                    f"{default_tokenizer_dir()}/word_bpe_49k.json", end_id=1, capacity=4096)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 of their 3-word shingles."""
    return ngram_join.similar_groups(read(spark, data_dir, "documents"), shingle_words=3, percent=90)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from four fifths of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    return toxicity.score_documents(docs, toxicity.fit_labelled(docs, read(spark, data_dir, "labels")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest_neighbours(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document loses to earlier ones, and a digest of what stays."""
    return substring_dedup.word_digests(substring_dedup.remove_repeated(
        read(spark, data_dir, "documents").select("doc_id", "text"), window=50))


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and sum up each document's tokens."""
    return token_files.token_file_documents(read(spark, data_dir, "documents"),
                                            f"{default_tokenizer_dir()}/byte_bpe_50k.json", end_id=2)


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ from each other, and the terms that set them apart."""
    return source_terms.source_divergence(read(spark, data_dir, "documents"))


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 vectors of the largest whole-number product with every fiftieth one, found exactly."""
    return exact_search.exact_top_products(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors as codes of eight bytes, with what the codes lose."""
    return vector_codes.code_report(read(spark, data_dir, "embeddings"))
