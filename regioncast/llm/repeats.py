"""Passages that repeat across documents: exact repeats of 13 or more consecutive words.

Every run of 13 words (a window) that also starts in a document with a smaller id is a repeat, and the
words it covers are removed from the later document.  Equal windows are found as in a partitioned suffix
tree, whose suffixes are split into groups that fit into memory by a prefix they share, with one change:
a window is filed under the smallest of its nine five-word prefixes (its anchor) instead of its first
one.  Equal windows have equal anchors, and neighbouring windows mostly share theirs, so that one row
carries several windows and a corpus needs a fifth of the rows.  Inside a group, windows that agree to
the full depth of 13 words meet in one node, where the smallest document keeps the passage.

Copies that lie in one batch are settled before the shuffle: only the smallest document's windows are
sent on, so a passage that very many documents share costs one row a batch.

A common phrase in ever different surroundings gives its anchor more windows than one task can hold.
Windows are therefore counted by anchor first, and those of large anchors are each filed under their own
hash, which spreads them over the groups and still brings equal windows together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast.llm.staging import Staging
from regioncast.llm.text import mix, shingles, text_slices, text_words
from regioncast.sources.tables import read_table

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
#: Bytes of text whose windows are compared before the shuffle, and at a time after it.
BATCH_BYTES = 8 << 20
#: Tasks that compare windows, at most; a task reads its windows by anchor, so any number of them will do.
MOST_TASKS = 20_000
#: Windows of one anchor, about as many as a batch has, from which they are spread over the groups.
ANCHOR_WINDOWS = BATCH_BYTES // 6

_SPAN = WINDOW_WORDS - ANCHOR_WORDS + 1
_ROWS = "anchor int, doc_id long, first int, prints binary, n int"


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Offsets at which a new run of equal rows begins, and the end."""
    new = np.zeros(len(columns[0]), dtype=bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.append(np.flatnonzero(new), len(new))


def _later(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each key also belongs to a smaller id."""
    if not len(keys):
        return np.zeros(0, dtype=bool)
    order = np.argsort(keys)
    at = _runs(keys[order])
    least = np.minimum.reduceat(ids[order], at[:-1])
    out = np.empty(len(keys), dtype=bool)
    out[order] = ids[order] > np.repeat(least, np.diff(at))
    return out


def _batch_rows(parts: list[tuple[np.ndarray, ...]], large: np.ndarray) -> pa.RecordBatch:
    """Windows of some documents as rows: repeats settled here, and the others by anchor.

    ``large`` has a bit for each remainder of anchors; set, their windows are filed under their own hash.
    """
    windows, anchors, ids, firsts = (np.concatenate(p) for p in zip(*parts))
    remainders = anchors % np.uint64(8 * len(large))
    spread = large[remainders // np.uint64(8)] >> (remainders % np.uint64(8)).astype(np.uint8) & 1
    anchors = np.where(spread == 1, windows, anchors)
    later = _later(windows, ids)
    at = _runs(later, ids, np.where(later, np.uint64(0), anchors), firsts - np.arange(len(firsts)))
    starts = at[:-1]
    settled = later[starts]
    counts = np.diff(at)
    prints = windows[~later]
    sizes = np.where(settled, 0, counts) * prints.itemsize
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    # settled rows need no group; their document's id spreads them.  Whole hashes tell the windows apart,
    # so half of the anchor is enough to deal them out
    keys = np.where(settled, mix(ids[starts].view(np.uint64)), anchors[starts]).astype(np.uint32).view(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(keys),
            pa.array(ids[starts]),
            pa.array(firsts[starts].astype(np.int32)),
            pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(prints)]),
            pa.array(counts.astype(np.int32)),
        ],
        names=["anchor", "doc_id", "first", "prints", "n"],
    )


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """For each document with windows: their hashes, anchors, document id and first words."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for row, _, words, offsets in text_words(batch.column("text"), fold=False):
            for k, (a, b) in enumerate(zip(offsets, offsets[1:])):
                if b - a < WINDOW_WORDS:
                    continue
                windows = shingles(words[a:b], WINDOW_WORDS)
                prefixes = shingles(words[a:b], ANCHOR_WORDS)
                anchors = np.lib.stride_tricks.sliding_window_view(prefixes, _SPAN).min(axis=1)
                yield windows, anchors, np.full(len(windows), ids[row + k]), np.arange(len(windows))


def _file_windows(large: Broadcast):
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, ...]] = []
        held = 0
        for part in _windows(batches):
            parts.append(part)
            held += len(part[0])
            if held * 6 >= BATCH_BYTES:
                yield _batch_rows(parts, large.value)
                parts, held = [], 0
        if parts:
            yield _batch_rows(parts, large.value)

    return file


def _large_anchors(docs: DataFrame, groups: int) -> np.ndarray:
    """A bit for each remainder of anchors, set where they have too many windows to hold at a time.

    Anchors with equal remainders are counted together: none is missed, and a small one that shares its
    remainder with a large one is spread too, which changes no result.
    """
    remainders = 8 * groups

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(remainders, dtype=np.int64)
        for _, anchors, _, _ in _windows(batches):
            np.add.at(total, (anchors % np.uint64(remainders)).view(np.int64), 1)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["remainder", "n"])

    counts = docs.mapInArrow(count, "remainder long, n long").groupBy("remainder").agg(F.sum("n").alias("n"))
    large = np.zeros(groups, dtype=np.uint8)
    for r in counts.where(F.col("n") > ANCHOR_WINDOWS).toLocalIterator():
        large[r.remainder // 8] |= 1 << r.remainder % 8
    return large


def _anchor_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by anchor in groups of whole anchors, each with about as many windows as a batch of text."""
    held, windows = [], 0
    for batch in batches:
        held.append(batch)
        windows += batch.column("prints").nbytes // 8
        if windows >= ANCHOR_WINDOWS:
            table = pa.Table.from_batches(held)
            anchors = table.column("anchor").to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1]))
            if whole:
                yield table.slice(0, whole)
                held = table.slice(whole).combine_chunks().to_batches()
                windows = sum(b.column("prints").nbytes // 8 for b in held)
    if held:
        yield pa.Table.from_batches(held)


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows (doc_id, first, n) from rows sorted by anchor."""
    for table in _anchor_groups(batches):
        settled = pc.equal(pc.binary_length(table.column("prints")), 0)
        yield from table.filter(settled).select(["doc_id", "first", "n"]).to_batches()
        table = table.filter(pc.invert(settled))
        ids, first, n = (table.column(c).to_numpy() for c in ("doc_id", "first", "n"))
        prints = np.frombuffer(b"".join(table.column("prints").to_pylist()), dtype=np.uint64)
        row = np.repeat(np.arange(len(n)), n)
        later = _later(prints, ids[row])
        at = _runs(later, row)
        starts, counts = at[:-1], np.diff(at)
        within = starts - (np.cumsum(n) - n)[row[starts]]
        keep = later[starts]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids[row[starts]][keep]),
                pa.array((first[row[starts]] + within)[keep].astype(np.int32)),
                pa.array(counts[keep].astype(np.int32)),
            ],
            names=["doc_id", "first", "n"],
        )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, passages): the word ranges (start, end exclusive) of each document that repeat an
    earlier document's words, overlapping where windows do.  Documents without any are left out.

    ``docs`` needs doc_id (unique) and text; other columns are ignored.  A null or empty text has no words.
    """
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, -(-size // BATCH_BYTES))
    # what one batch holds needs no spreading
    large = _large_anchors(docs, groups) if groups > 1 else np.zeros(1, dtype=np.uint8)
    runs = (
        docs.mapInArrow(_file_windows(docs.sparkSession.sparkContext.broadcast(large)), _ROWS)
        .repartition(min(groups, MOST_TASKS), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_find_repeats, "doc_id long, first int, n int")
    )
    passage = F.struct(F.col("first").alias("start"), (F.col("first") + F.col("n") + (WINDOW_WORDS - 1)).alias("end"))
    return runs.groupBy("doc_id").agg(F.collect_list(passage).alias("passages"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its repeated passages."""
    for batch in batches:
        passages = batch.column("passages")
        for row, rows, data, offsets in text_slices(batch.column("text")):
            texts, words, removed = [], [], []
            for k in range(rows):
                own = data[offsets[k] : offsets[k + 1]].tobytes().split()
                words.append(len(own))
                if passages[row + k].is_valid:
                    change = np.zeros(len(own) + 1, dtype=np.int64)
                    spans = passages[row + k].values
                    np.add.at(change, spans.field("start").to_numpy(), 1)
                    np.add.at(change, spans.field("end").to_numpy(), -1)
                    own = [own[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                removed.append(words[-1] - len(own))
                texts.append(b" ".join(own))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(row, rows),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                    pa.array(words, pa.int64()),
                    pa.array(removed, pa.int64()),
                ],
                names=["doc_id", "text", "n_words", "n_removed"],
            )


def remove_repeats(docs: DataFrame, job: str = "repeats") -> DataFrame:
    """(doc_id, text, n_words, n_removed): every document's kept words, joined by one space.

    A document with no words left, or none to begin with, has an empty text.
    """
    staging = Staging(docs.sparkSession, job)
    passages = staging.table(repeated_passages(docs), "passages")
    joined = docs.select("doc_id", "text").join(passages.hint("shuffle_hash"), "doc_id", "left")
    return joined.mapInArrow(_cut, "doc_id long, text string, n_words long, n_removed long")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each row of ``documents``, and a digest of those kept."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
