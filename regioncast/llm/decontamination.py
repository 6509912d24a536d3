"""Benchmark items inside documents: size-partitioned MinHash containment search, verified exactly.

An item leaks into a document when at least 80 % of the item's distinct five-word shingles occur in
it.  Items are a few dozen words and documents can be very long, so the similarity of the whole sets
says nothing; what counts is the share of the item's own shingles.

1. Items are partitioned by the size of their shingle set.  Each partition's signature is its items'
   smallest shingle hashes, as many as guarantee that a document holding 80 % of an item holds at
   least one of them: one more than the shingles that may be missing at the partition's largest size.
2. Every document's shingles are looked up among the signatures.  Documents that hit none are done.
3. The candidates are verified by counting the item's shingles that occur in the document.

An item of fewer than five words is one run by itself.  If there are any, documents are also cut into runs
of these items' lengths.

Everything runs as DataFrame functions.  Signatures and items are broadcast only if their counted size
is small; else both sides are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast.llm.staging import Staging, join_checked
from regioncast.sources.tables import read_table

SHINGLE_WORDS = 5
#: Share of an item's shingles, in percent, from which a document counts as holding it.
MIN_PERCENT = 80


def _words(text: Column) -> Column:
    """The words of a text, A-Z as a-z; none for null."""
    plain = F.translate(
        F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\x0c\r", "abcdefghijklmnopqrstuvwxyz     "
    )
    return F.filter(F.split(plain, " "), lambda w: w != "")


def _shingles(words: Column, size: int = SHINGLE_WORDS) -> Column:
    """Hashes of the runs of ``size`` words of an array of words, in order; a shorter array is one run."""
    last = F.greatest(F.size(words) - (size - 1), F.lit(1))
    runs = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, F.lit(size))))
    return F.when(F.size(words) > 0, runs).otherwise(F.array().cast("array<bigint>"))


def _text_shingles(text: Column, short: Sequence[int] = ()) -> Column:
    """Hashes of the five-word runs of a text, and of its runs of each length in ``short``."""

    def runs(words: Column) -> Column:
        return F.concat(_shingles(words), *(_shingles(words, n) for n in short)) if short else _shingles(words)

    # as a lambda's argument the words are made once a text, and not again for every run
    return F.get(F.transform(F.array(_words(text)), runs), F.lit(0))


def _signatures(items: DataFrame) -> DataFrame:
    """(shingle, item_id): the smallest hashes of each item, as many as its size partition needs."""
    sized = items.withColumn("n", F.size("shingles"))
    # partitions double in size; all items of one take as many hashes as its largest may need
    largest = F.least(F.pow(F.lit(2), F.ceil(F.log2("n"))), F.lit(2) * F.col("n")).cast("int")
    missing = F.floor(largest * (100 - MIN_PERCENT) / 100).cast("int")
    return sized.select("item_id", F.explode(F.slice(F.array_sort("shingles"), F.lit(1), missing + 1)).alias("shingle"))


def find_leaks(docs: DataFrame, items: DataFrame, job: str = "benchmark-leaks") -> DataFrame:
    """(doc_id, item_id, n_shared, n_item) for every document that holds a benchmark item.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are ignored.  Equal items
    are reported each.  Documents and items without words match nothing; an item of one to four words
    matches every document that holds these words in a row.
    """
    staging = Staging(docs.sparkSession, job)
    sets = items.select(
        "item_id", F.array_distinct(_text_shingles(F.col("text"))).alias("shingles"), F.size(_words(F.col("text"))).alias("n_words")
    )
    sets = staging.table(sets, "items").where(F.size("shingles") > 0)
    signatures = staging.table(_signatures(sets).select("shingle").distinct(), "signatures")
    members = sets.select("item_id", F.size("shingles").alias("n_item"), F.explode("shingles").alias("shingle"))
    members = staging.table(members, "members")

    short = [r.n_words for r in sets.where(F.col("n_words") < SHINGLE_WORDS).select("n_words").distinct().collect()]
    docs = docs.select("doc_id", "text")
    runs = docs.select("doc_id", F.explode(_text_shingles(F.col("text"), short)).alias("shingle"))
    hits = join_checked(runs, signatures, "shingle", 16, "left_semi")
    candidates = staging.table(hits.select("doc_id").distinct(), "candidates")
    # the candidates' shingles that any item has; equal ones within a document count once
    held = join_checked(docs, candidates, "doc_id", 16)
    held = held.select("doc_id", F.explode(_text_shingles(F.col("text"), short)).alias("shingle"))
    shared = join_checked(held, members, "shingle", 32).distinct()
    return (
        shared.groupBy("doc_id", "item_id", "n_item")
        .agg(F.count("*").alias("n_shared"))
        .where(F.col("n_shared") * 100 >= F.col("n_item") * MIN_PERCENT)
        .select("doc_id", "item_id", "n_shared", F.col("n_item").cast("long").alias("n_item"))
    )


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the table ``benchmark`` inside the rows of ``documents``."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
