"""A training corpus from raw documents: filters in stages, then sequences.

Each stage takes (spark, docs, data_dir) with the columns of the table ``documents`` and returns the
documents it keeps with the same columns; the last one returns packed sequences.  Every stage's result is
written as Parquet and read by the next one.

A null text counts as empty: no filter rejects it, and it is packed as one separator.  Nulls in other columns
and columns beyond those of ``documents`` stay as they are.  An empty table gives an empty result.  Ids must
be unique.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast.llm import decontamination, ngram_join, packing, secret_scan, toxicity
from regioncast.llm.staging import Staging, join_checked
from regioncast.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame, job: str) -> DataFrame:
    """``docs`` without the documents whose doc_id is in ``rejected``."""
    rejected = Staging(docs.sparkSession, job).table(rejected.select("doc_id").distinct(), "rejected")
    return join_checked(docs, rejected, "doc_id", 16, "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labels of the documents given, does not reject."""
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    return _without(docs, toxicity.score(docs, model).where(F.col("score") >= toxicity.THRESHOLD), "drop-toxic")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    found = ngram_join.near_duplicates(docs)
    return _without(docs, found.where("doc_id != component_id"), "drop-near-duplicates")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``."""
    return _without(docs, decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark")), "drop-leaks")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with each secret in their texts replaced by ``[secret]`` and n_chars to match."""
    columns = docs.columns
    found = secret_scan.find_secrets(docs, secret_scan.train_character_models(docs))
    secrets = F.col(found.columns[-1])
    masked = found.withColumn("text", F.when(F.size(secrets) > 0, secret_scan.masked(F.col("text"), secrets)).otherwise(F.col("text")))
    if "n_chars" in columns:
        masked = masked.withColumn("n_chars", F.when(F.size(secrets) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return masked.select(*columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return packing.pack_sequences(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``data_dir``."""
    staging = Staging(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staging.table(stage(spark, docs, data_dir), name)
    return docs
