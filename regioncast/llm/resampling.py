"""Importance resampling of documents towards good text.

Two bag-of-n-gram models over hashed word pairs and words are counted: one of the documents labelled
good (the target) and one of all documents (the raw text).  A document's weight is the likelihood ratio
of the two.  Adding Gumbel noise to the log weights and keeping the largest sums draws documents without
replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast.llm.staging import Staging, join_checked
from regioncast.llm.text import shingles, text_words
from regioncast.sources.tables import read_table

BUCKETS = 1 << 14


def _features(words: np.ndarray) -> np.ndarray:
    """Buckets of a text's words and word pairs."""
    grams = np.concatenate((words, shingles(words, 2))) if len(words) > 1 else words
    return (grams >> np.uint64(50)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), dtype=np.int64)
    for batch in batches:
        good = batch.column("good").to_numpy(zero_copy_only=False)
        for row, _, words, offsets in text_words(batch.column("text"), fold=True):
            for k, (a, b) in enumerate(zip(offsets, offsets[1:])):
                own = np.bincount(_features(words[a:b]), minlength=BUCKETS)
                counts[0] += own
                if good[row + k]:
                    counts[1] += own
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(BUCKETS)), pa.array(counts[0]), pa.array(counts[1])], names=["bucket", "raw", "target"]
    )


def _weigh(ratio: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, rows, words, offsets in text_words(batch.column("text"), fold=True):
                weights = [float(ratio[_features(words[a:b])].sum()) for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, rows), pa.array(weights, pa.float64())], names=["doc_id", "log_weight"]
                )

    return weigh


def _largest(rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``key``, ties by doc_id; only counts of key ranges are collected."""
    low, high = rows.agg(F.min("key"), F.max("key")).first()
    above = rows.limit(0)
    while k > 0 and low is not None:
        step = (high - low) / 1000
        if step <= abs(high) * 1e-12:
            break
        part = F.least(F.floor((F.col("key") - low) / step), F.lit(999))
        inside = rows.where(F.col("key").between(low, high))
        counts = {r[0]: r[1:] for r in inside.groupBy(part).agg(F.count("*"), F.min("key"), F.max("key")).collect()}
        taken = 0
        for bin_ in sorted(counts, reverse=True):
            if taken + counts[bin_][0] > k:
                break
            taken += counts[bin_][0]
        else:
            return above.union(inside)
        above, k = above.union(inside.where(F.col("key") > counts[bin_][2])), k - taken
        low, high = counts[bin_][1:]
        if counts[bin_][0] <= 10_000:
            break
    last = rows.where(F.col("key").between(low, high)) if low is not None else rows
    return above.union(last.orderBy(F.desc("key"), "doc_id").limit(k))


def resample(docs: DataFrame, good: DataFrame, share: float, seed: int = 0, job: str = "resampling") -> DataFrame:
    """(doc_id, log_weight): ``share`` of the documents, drawn towards the text of the documents in ``good``.

    ``docs`` needs doc_id (unique) and text, ``good`` doc_id; other columns are ignored.  Texts that are
    null, empty or without words have weight one.  Without any good document all weights are near one.
    """
    staging = Staging(docs.sparkSession, job)
    docs = docs.select("doc_id", "text")
    marked = staging.table(good.select("doc_id").distinct().withColumn("good", F.lit(True)), "good")
    marked = join_checked(docs, marked, "doc_id", 16, "left").withColumn("good", F.coalesce("good", F.lit(False)))
    totals = marked.mapInArrow(_count, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target"))
    counts = np.ones((BUCKETS, 2))
    for bucket, raw, target in totals.collect():  # one row a bucket
        counts[bucket] += raw, target
    ratio = np.log(counts[:, 1] / counts[:, 1].sum()) - np.log(counts[:, 0] / counts[:, 0].sum())
    weights = docs.mapInArrow(_weigh(ratio), "doc_id long, log_weight double")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / F.lit(float(1 << 53))
    keyed = staging.table(weights.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))), "weights")
    return _largest(keyed, round(share * keyed.count())).select("doc_id", "log_weight")


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample of ``documents`` towards those labelled good, as large as their share among the labels."""
    labels = read_table(spark, data_dir, "labels")
    share = labels.agg(F.avg("quality")).first()[0] or 0.0
    return resample(read_table(spark, data_dir, "documents"), labels.where("quality = 1"), share)
