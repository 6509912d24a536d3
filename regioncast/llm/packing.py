"""Documents packed into training sequences by a grouping genetic algorithm.

Texts are encoded and cut into pieces of at most one sequence.  Pieces that fill a sequence are done.
The others are dealt to islands of bounded size, each of which evolves a few packings of its pieces:
crossover puts whole well-filled sequences of one packing into another, removes the sequences that held
the same pieces, and places the displaced pieces where they fit best.  Each island keeps its elite, the
sequences that are all but full; the pieces of the others migrate to a next round of fewer islands,
until one island holds what is left.
"""

from __future__ import annotations

import os
import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast.llm.encoding import encode
from regioncast.llm.staging import Staging
from regioncast.sources.tables import read_table

SEQUENCE_TOKENS = 2048
ISLAND_PIECES = 4096
POPULATION = 4
GENERATIONS = 8
#: Free tokens up to which a sequence belongs to the elite; every round allows eight times as many.
ELITE_FREE = 2

Packing = list[list[int]]


def _place(pieces: list[int], lengths: list[int], packing: Packing) -> Packing:
    """``packing`` with more pieces, each where the least room stays free, or in a new sequence."""
    room: list[list[int]] = [[] for _ in range(SEQUENCE_TOKENS + 1)]
    open_rooms = 0
    for k, own in enumerate(packing):
        free = SEQUENCE_TOKENS - sum(lengths[i] for i in own)
        room[free].append(k)
        open_rooms |= 1 << free
    for i in pieces:
        fitting = open_rooms >> lengths[i]
        if fitting:
            free = lengths[i] + (fitting & -fitting).bit_length() - 1
            k = room[free].pop()
            if not room[free]:
                open_rooms ^= 1 << free
            packing[k].append(i)
        else:
            free, k = SEQUENCE_TOKENS, len(packing)
            packing.append([i])
        room[free - lengths[i]].append(k)
        open_rooms |= 1 << (free - lengths[i])
    return packing


def _fitness(packing: Packing, lengths: list[int]) -> tuple[int, int]:
    """Fewer sequences first, then fuller ones."""
    return -len(packing), sum(sum(lengths[i] for i in own) ** 2 for own in packing)


def _cross(base: Packing, donor: Packing, lengths: list[int], rng: random.Random) -> Packing:
    full = [own for own in donor if sum(lengths[i] for i in own) >= SEQUENCE_TOKENS - ELITE_FREE]
    taken = rng.sample(full, (len(full) + 1) // 2)
    inside = {i for own in taken for i in own}
    kept, displaced = [list(own) for own in taken], []
    for own in base:
        if inside.isdisjoint(own):
            kept.append(list(own))
        else:
            displaced += [i for i in own if i not in inside]
    displaced.sort(key=lambda i: -lengths[i])
    return _place(displaced, lengths, kept)


def evolve(lengths: list[int], seed: int) -> Packing:
    """A packing of pieces (as positions) into few sequences; never worse than best fit by falling length."""
    rng = random.Random(seed)
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    population = [_place(order, lengths, [])]
    for _ in range(POPULATION - 1):
        # nearly falling length, so that packings differ in which pieces meet
        noisy = sorted(order, key=lambda i: -lengths[i] * rng.uniform(0.8, 1.0))
        population.append(_place(noisy, lengths, []))
    least = -(-sum(lengths) // SEQUENCE_TOKENS)
    for _ in range(GENERATIONS):
        population.sort(key=lambda p: _fitness(p, lengths), reverse=True)
        if len(population[0]) <= least:
            break
        a, b = rng.sample(range(POPULATION), 2)
        child = _cross(population[min(a, b)], population[max(a, b)], lengths, rng)
        if _fitness(child, lengths) > _fitness(population[-1], lengths):
            population[-1] = child
    return max(population, key=lambda p: _fitness(p, lengths))


def _pack_island(most_free: int):
    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table.column("length").to_pylist()
        sequence, offset = [-1] * len(lengths), [0] * len(lengths)
        for k, own in enumerate(evolve(lengths, len(lengths))):
            if sum(lengths[i] for i in own) >= SEQUENCE_TOKENS - most_free:
                at = 0
                for i in own:
                    sequence[i], offset[i] = (table.column("island")[0].as_py() << 20) + k, at
                    at += lengths[i]
        return (
            table.drop_columns(["island"])
            .append_column("sequence_id", pa.array(sequence, pa.int64()))
            .append_column("offset", pa.array(offset, pa.int64()))
        )

    return pack


def _encode_pieces(folder: str):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array(encode(folder, text.as_py() or "") + [0], dtype="<u4")
                end = (len(ids) - 1) % SEQUENCE_TOKENS + 1
                start = piece = 0
                while start < len(ids):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start, end, piece = end, end + SEQUENCE_TOKENS, piece + 1
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return pieces


_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_sequences(docs: DataFrame, tokenizer_dir: str, job: str = "packing") -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    ``docs`` needs doc_id (unique) and text; other columns are ignored.  A document is its token ids and
    an end mark (id 0), so a null or empty text is one token.  Only documents longer than a sequence are
    cut, and only their first piece may be shorter than one.  ``start`` counts the document's tokens
    before the piece, ``offset`` the sequence's.
    """
    staging = Staging(docs.sparkSession, job)
    pieces = staging.table(docs.select("doc_id", "text").mapInArrow(_encode_pieces(tokenizer_dir), _PIECES), "pieces")
    full = pieces.where(F.col("length") == SEQUENCE_TOKENS).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    packed, rest, round_ = full, pieces.where(F.col("length") < SEQUENCE_TOKENS), 0
    while True:
        count = rest.count()
        last = count <= ISLAND_PIECES
        most_free = SEQUENCE_TOKENS if last else ELITE_FREE * 8**round_
        islands = -(-count // ISLAND_PIECES) or 1
        island = F.pmod(F.xxhash64(F.lit(round_), "doc_id", "piece"), F.lit(islands)) + (round_ << 36)
        placed = staging.table(
            rest.withColumn("island", island)
            .groupBy("island")
            .applyInArrow(_pack_island(most_free), _PIECES + ", sequence_id long, offset long"),
            f"round-{round_}",
        )
        packed = packed.union(placed.where("sequence_id >= 0"))
        if last:
            return packed
        rest, round_ = placed.where("sequence_id < 0").drop("sequence_id", "offset"), round_ + 1


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``documents`` packed into sequences; the vocabulary lies in the folder TOKENIZER_DIR names."""
    return pack_sequences(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
