"""Corpus jobs over the tables of a folder: each reads whole tables, applies one
operator of this package, and returns a small row per document, page or vector."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    embedding_neighbours,
    exact_duplicates,
    html_text,
    near_duplicates,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    ranked_search,
    repeated_passages,
    source_mixing,
    url_filter,
    vector_codes,
)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus with its sources at smoothed weights: repeated and shuffled."""
    documents = _table(spark, source_dir, "documents")
    return source_mixing.mix_sources(documents, source_mixing.repetition_rates(documents))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds personal data or words that disclose it."""
    found = personal_data.personal_data(_table(spark, source_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = personal_data.written_spans(F.col("spans"))
    added = personal_data.written_spans(F.col("words"))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(base.cast("binary"), 256).alias("base_sha256"),
        F.concat_ws(",", F.nullif(base, F.lit("")), added).alias("spans"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of each document, learned from the labels not held out."""
    return quality_classifier.quality_scores(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicates of each document, and the one to keep."""
    return near_duplicates.near_duplicates(_table(spark, source_dir, "documents"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The visible text of each page."""
    return html_text.page_texts(_table(spark, source_dir, "pages"))


def similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicates of each vector, counted and grouped."""
    return embedding_neighbours.vector_links(_table(spark, source_dir, "embeddings"))


def unrepeated_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere."""
    return repeated_passages.remove_repeated(_table(spark, source_dir, "documents"))


def document_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the current policy."""
    base = quality_rules.passes("base-1")
    ledger = quality_rules.rule_ledger(_table(spark, source_dir, "documents"))
    return ledger.withColumns({"base_failed": ~base, "kept": base & quality_rules.passes("web-1")})


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's url is blocked, by rule or by the link graph."""
    return url_filter.judge_urls(_table(spark, source_dir, "pages"))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of equal texts of each document, and the one to keep."""
    return exact_duplicates.exact_duplicates(_table(spark, source_dir, "documents"))


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    items = _table(spark, source_dir, "benchmark")
    return ranked_search.ranked_documents(_table(spark, source_dir, "documents"), items)


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """A short code for each vector, and what it loses."""
    return vector_codes.vector_codes(_table(spark, source_dir, "embeddings"))


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer file's content; by default byte_bpe_50k.json in the folder
    that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the sequences."""
    return packed_pieces(_table(spark, source_dir, "documents"))


def packed_pieces(documents: DataFrame) -> DataFrame:
    """The place of each piece, with a checksum of its ids in their stead."""
    packed = packing.pack(packing.token_pieces(documents, tokenizer_definition()))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
