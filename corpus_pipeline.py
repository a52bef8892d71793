"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before kept, and its result is
stored before the next one starts, so that a lost executor costs one stage at
most.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import jobs, near_duplicates, personal_data, quality_classifier, source_mixing


def _take_few_rows(spark: SparkSession) -> None:
    """Let Python workers take a thousand rows at a time for the rest of the
    session.  Ten thousand documents at once, Spark's default, take several
    hundred megabytes more in each executor."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score, learned from the labels, passes."""
    _take_few_rows(spark)
    return quality_classifier.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, which share at least 80
    percent of their shingles."""
    _take_few_rows(spark)
    return near_duplicates.drop_near_duplicates(docs, percent=80)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with personal data, and words that disclose it, replaced."""
    return personal_data.redact(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that the sources reach their weights, shuffled."""
    return source_mixing.mix_sources(docs, source_mixing.repetition_rates(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    _take_few_rows(spark)
    return jobs.packed_pieces(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("personal_data", without_personal_data),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents.  Stage results are stored under
    the session's checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
