"""Near-duplicate documents: a join under the Jaccard distance of word shingles.

Two documents link when the sets of their five-word shingles lie within distance 0.2 (similarity
0.8).  The join works in the metric space of that distance:

1. **Same sets collapse.**  Documents with equal shingle sets become one class, so any number of
   copies costs one member below.
2. **Regions.**  Nearly all pairs of documents have distance 1, where the triangle inequality rules
   nothing out, so members first meet in cells of four min-wise hashes.  A pair within the threshold
   misses all 32 cells with probability below 10^-7.  The smallest member of a cell is its pivot,
   and all members of cells with the same pivot form that pivot's region.
3. **Inside a region** more pivots are chosen until every member lies within the threshold of one;
   each member belongs to its nearest pivot (a Voronoi region) and is linked to it.  By the triangle
   inequality a member can link into another Voronoi region only if it lies within its own distance
   window there; such boundary members are compared exactly with the members inside the window, and
   only while the two sides are not yet connected.
4. **Large regions** are split into chunks, each with a copy of the pivot.  Members within the
   threshold are linked and done; the others, and the members in their window, meet again chunk by
   chunk, so no task holds more than two chunks.

Links are enough to connect what belongs together; the components follow from them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast.llm.components import connected_components
from regioncast.llm.staging import Staging, join_checked
from regioncast.llm.text import mix, shingles, text_words
from regioncast.sources.tables import read_table

SHINGLE_WORDS = 5
#: Similarity in percent from which two documents link.
MIN_PERCENT = 80
CELLS = 32
HASHES_PER_CELL = 4
#: Shingles of a region that one task compares at once.
CHUNK_SHINGLES = 1_000_000

_random = np.random.default_rng(7919)
_FACTORS = _random.integers(0, 2**31, CELLS * HASHES_PER_CELL, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, CELLS * HASHES_PER_CELL, dtype=np.uint32)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, two checksums and the cells of each document's shingle set."""
    for batch in batches:
        for row, rows, words, offsets in text_words(batch.column("text"), fold=True):
            sets = [np.unique(shingles(words[a:b], SHINGLE_WORDS)) for a, b in zip(offsets, offsets[1:])]
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            sums = np.zeros((2, rows), dtype=np.uint64)
            cells = np.zeros((rows, CELLS), dtype=np.uint64)
            if len(full):
                flat = np.concatenate(sets)
                at = (np.cumsum(sizes) - sizes)[full]
                sums[0, full] = np.add.reduceat(flat, at)
                sums[1, full] = np.add.reduceat(mix(flat + np.uint64(1)), at)
                short = (flat >> np.uint64(32)).astype(np.uint32)
                for k in range(CELLS):
                    key = np.full(len(full), k + 1, dtype=np.uint64)
                    for j in range(k * HASHES_PER_CELL, (k + 1) * HASHES_PER_CELL):
                        value = short * _FACTORS[j]
                        value ^= _SHIFTS[j]
                        key = mix(key + np.minimum.reduceat(value, at))
                    cells[full, k] = key
            lists = pa.ListArray.from_arrays(
                np.arange(0, rows * CELLS + 1, CELLS, dtype=np.int32), pa.array(cells.reshape(-1).view(np.int64))
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(row, rows),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(sums[0].view(np.int64)),
                    pa.array(sums[1].view(np.int64)),
                    lists,
                ],
                names=["doc_id", "n_shingles", "sum_a", "sum_b", "cells"],
            )


class _Region:
    """Shingle sets of one region, coded as small integers, and exact distances between them."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.ends = np.cumsum(self.sizes)
        values, codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.codes = codes.astype(np.int32)
        self.marks = np.zeros(len(values), dtype=np.int32)

    def _own(self, i: int) -> np.ndarray:
        return self.codes[self.ends[i] - self.sizes[i] : self.ends[i]]

    def shared(self, i: int, others: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Sizes of intersection and union of set ``i`` with all sets, or with ``others``."""
        own = self._own(i)
        self.marks[own] = 1
        if others is None:
            common = np.add.reduceat(self.marks[self.codes], self.ends - self.sizes)
            sizes = self.sizes
        else:
            common = np.array([self.marks[self._own(j)].sum() for j in others], dtype=np.int64)
            sizes = self.sizes[others]
        self.marks[own] = 0
        return common, sizes + self.sizes[i] - common


def _linked(common: np.ndarray, union: np.ndarray) -> np.ndarray:
    return 100 * common >= MIN_PERCENT * union


def region_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links (as positions) that connect exactly the sets connected by pairs within the threshold."""
    near = 1 - MIN_PERCENT / 100 + 1e-9
    region = _Region(sets)
    n = len(sets)
    root = list(range(n))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links: list[tuple[int, int]] = []

    def link(i: int, j: int) -> None:
        a, b = find(i), find(j)
        if a != b:
            root[max(a, b)] = min(a, b)
            links.append((i, j))

    home = np.full(n, -1)
    nearest = np.full(n, np.inf)
    windows = []  # for each pivot, the members near enough to link into its region, and their distances
    for i in range(n):
        if home[i] >= 0 and nearest[i] <= near:
            continue
        common, union = region.shared(i)
        distance = 1 - common / union
        for j in np.flatnonzero(_linked(common, union)):
            link(i, int(j))
        closer = distance < nearest
        home[closer], nearest[closer] = len(windows), distance[closer]
        inside = np.flatnonzero(distance <= 2 * near)
        windows.append((inside, distance[inside]))
    for pivot, (members, distance) in enumerate(windows):
        own = home[members] == pivot
        core, core_distance = members[own], distance[own]
        for j, at in zip(members[~own], distance[~own]):
            roots = np.array([find(int(i)) for i in core]) if len(core) else core
            others = core[(np.abs(core_distance - at) <= near) & (roots != find(int(j)))]
            for start in range(0, len(others), 64):
                some = others[start : start + 64]
                common, union = region.shared(int(j), some)
                for i in some[_linked(common, union)]:
                    link(int(i), int(j))
    return links


def _read_members(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Members of one group by ascending id, and their shingle sets."""
    table = table.sort_by("member").combine_chunks()
    sets = []
    for _, _, words, offsets in text_words(table.column("text").chunk(0), fold=True):
        sets += [np.unique(shingles(words[a:b], SHINGLE_WORDS)) for a, b in zip(offsets, offsets[1:])]
    return table.column("member").to_numpy(), sets


_LINKS = "pivot long, a long, b long, distance double"


def _links_table(pivot: int, a: np.ndarray, b: np.ndarray, distance: np.ndarray) -> pa.Table:
    return pa.table(
        [pa.array(np.full(len(a), pivot)), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(distance, pa.float64())],
        names=["pivot", "a", "b", "distance"],
    )


def _join_chunk(table: pa.Table) -> pa.Table:
    """Links inside a region that is one chunk; else every member's distance to the pivot."""
    pivot, chunks = table.column("pivot")[0].as_py(), table.column("chunks")[0].as_py()
    ids, sets = _read_members(table)
    if chunks == 1:
        pairs = np.array(region_links(sets), dtype=np.int64).reshape(-1, 2)
        return _links_table(pivot, ids[pairs[:, 0]], ids[pairs[:, 1]], np.zeros(len(pairs)))
    common, union = _Region(sets).shared(int(np.searchsorted(ids, pivot)))
    near = _linked(common, union)
    distance = np.where(near, 0.0, 1.0) + (1 - common / union)
    return _links_table(pivot, np.full(len(ids), pivot), ids, distance)


def _join_part(table: pa.Table) -> pa.Table:
    """Links among the members of two chunks of a region."""
    ids, sets = _read_members(table)
    pairs = np.array(region_links(sets), dtype=np.int64).reshape(-1, 2)
    return _links_table(0, ids[pairs[:, 0]], ids[pairs[:, 1]], np.zeros(len(pairs)))


def _regions(sketches: DataFrame, staging: Staging) -> DataFrame:
    """(pivot, member, n_shingles, chunk, chunks): the members of every region with two or more."""
    cells = sketches.select(F.col("doc_id").alias("member"), "n_shingles", F.explode("cells").alias("cell"))
    pivots = cells.groupBy("cell").agg(F.min("member").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    pivots = staging.table(pivots.select("cell", "pivot"), "pivots")
    members = join_checked(cells, pivots, "cell", 16).select("pivot", "member", "n_shingles").distinct()
    members = staging.table(members, "members")
    sizes = members.groupBy("pivot").agg(
        F.ceil(F.sum("n_shingles") / F.lit(CHUNK_SHINGLES)).cast("int").alias("chunks")
    )
    members = members.join(sizes, "pivot")
    chunk = F.pmod(F.xxhash64("member"), F.col("chunks")).cast("int")
    every = F.sequence(F.lit(0), F.col("chunks") - 1)
    return members.select(
        "pivot", "member", "n_shingles", "chunks",
        F.explode(F.when(F.col("pivot") == F.col("member"), every).otherwise(F.array(chunk))).alias("chunk"),
    )


def _open_parts(open_members: DataFrame, distances: DataFrame) -> DataFrame:
    """(pivot, member, left, right): what is still open in large regions, dealt to pairs of chunks.

    ``distances`` has each member's distance to its pivot, plus one where it is not linked to it.
    Linked members take part only inside the window of the nearest open member.
    """
    near = 1 - MIN_PERCENT / 100 + 1e-9
    window = open_members.groupBy("pivot").agg((F.min("distance") - 1 - near).alias("window"))
    left = distances.join(window, "pivot").where("distance > 1 or distance >= window").drop("window")
    parts = left.groupBy("pivot").agg(F.ceil(F.sum("n_shingles") / F.lit(CHUNK_SHINGLES)).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64(F.lit(1), "member"), F.col("parts")).cast("int")
    return (
        left.join(parts, "pivot")
        .select("pivot", "member", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("pivot", "member", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )


def near_duplicates(docs: DataFrame, job: str = "near-duplicates") -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    ``docs`` needs doc_id (unique) and text; other columns are ignored.  A-Z count as a-z.  A text of
    one to four words is one shingle.  A null or empty text, or one without words, has no shingles and
    is its own component.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    staging = Staging(spark, job)
    docs = docs.select("doc_id", "text")
    sketches = staging.table(
        docs.mapInArrow(_sketch, "doc_id long, n_shingles long, sum_a long, sum_b long, cells array<long>"), "sketches"
    )
    same = ["n_shingles", "sum_a", "sum_b"]
    full = sketches.where("n_shingles > 0")
    classes = staging.table(
        full.groupBy(*same).agg(F.min("doc_id").alias("doc_id"), F.min_by("cells", "doc_id").alias("cells")), "classes"
    )
    regions = staging.table(_regions(classes, staging), "regions")
    placed = join_checked(docs.withColumnRenamed("doc_id", "member"), regions, "member", 40)
    found = staging.table(
        placed.select("pivot", "chunk", "chunks", "member", "text").groupBy("pivot", "chunk").applyInArrow(_join_chunk, _LINKS),
        "found",
    )
    links = found.where("distance < 1").select("a", "b")
    open_members = found.where("distance > 1")
    if not open_members.isEmpty():
        sized = found.join(regions.select("pivot", F.col("member").alias("b"), "n_shingles", "chunks").distinct(), ["pivot", "b"])
        distances = sized.where("chunks > 1").select("pivot", F.col("b").alias("member"), "distance", "n_shingles")
        parts = staging.table(_open_parts(open_members, distances.distinct()), "parts")
        again = join_checked(docs.withColumnRenamed("doc_id", "member"), parts, "member", 32)
        links = links.union(
            again.groupBy("pivot", "low", "high").applyInArrow(_join_part, _LINKS).select("a", "b")
        )
    components = connected_components(links, staging)
    roots = (
        classes.select(*same, F.col("doc_id").alias("node"))
        .join(components, "node", "left")
        .select(*same, F.coalesce("component", "node").alias("component_id"))
    )
    return sketches.join(roots, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the table ``documents``."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
