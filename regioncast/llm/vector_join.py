"""Near-duplicate embeddings: cosine links found by cross-polytope hashing.

A vector's hash is the corner of the cross-polytope (the unit vectors along the axes and their
opposites) nearest to it after a random rotation.  Rotations are three rounds of random signs and a
fast Hadamard transform.  A table's key joins the hashes of several rotations; a vector is filed under
its own key and under the keys it would most nearly have had instead (multiprobe), so few tables are
enough.  Larger inputs take longer keys, and as many more tables as keep the chance of a close pair to
meet.

Most vectors that meet under a key are far apart.  So only keys, ids and short sketches (the sides of random
planes on which a vector lies) are filed at first.  Vectors are attached where two sketches under a key are
close, and every pair of them is compared by its exact cosine in double precision.  A pair that meets in
several tables counts in the first one only.

Equal vectors collapse into one weighted member first.  A key with many members is split into blocks
that meet pairwise, so no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from regioncast.llm.components import connected_components
from regioncast.llm.staging import Staging
from regioncast.sources.tables import read_table

MIN_COSINE = 0.9
#: Tables with keys of two hashes; longer keys take more.
TABLES = 8
PROBES = 2
#: Members of one key that meet in one task as one block.
BLOCK = 1024
#: Filed rows that one task compares, over all of its keys.
BIN_ROWS = 20_000
#: Words of 32 planes in a sketch, and planes that may part a close pair.  Of 96 planes 14 part a pair at the least
#: cosine on average, with a standard deviation of 3.4, and 48 one of unrelated vectors.
SKETCH_WORDS = 3
PARTED = 28
_SEED = 1789


def _hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of every row; the width is a power of two."""
    n, width = x.shape
    step = 1
    while step < width:
        x = x.reshape(n, width // (2 * step), 2, step)
        x = np.stack((x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]), axis=2).reshape(n, width)
        step *= 2
    return x / np.sqrt(width)


def _corners(x: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest corners after one rotation, best first, and how far each falls behind the best."""
    for round_signs in signs:
        x = _hadamard(x * round_signs)
    size = np.abs(x)
    order = np.argsort(-size, axis=1, kind="stable")[:, : PROBES + 1]
    best = np.take_along_axis(size, order, 1)
    return order * 2 + (np.take_along_axis(x, order, 1) > 0), (best[:, :1] - best) ** 2


def _width(dim: int) -> int:
    """The power of two to which vectors are padded."""
    return 1 << max(1, (int(dim) - 1).bit_length())


def vector_keys(vectors: np.ndarray, hashes: int, tables: int = TABLES) -> np.ndarray:
    """Keys of unit vectors as (vector, table, 1 + PROBES); the first is the vector's own."""
    width = _width(vectors.shape[1])
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors
    random = np.random.default_rng(_SEED)
    out = np.empty((len(vectors), tables, PROBES + 1), dtype=np.int64)
    for table in range(tables):
        keys = np.zeros((len(vectors), 1), dtype=np.int64)
        behind = np.zeros((len(vectors), 1))
        for _ in range(hashes):
            corner, loss = _corners(padded, random.choice([-1.0, 1.0], (3, width)))
            keys = (keys[:, :, None] * (2 * width) + corner[:, None, :]).reshape(len(vectors), -1)
            behind = (behind[:, :, None] + loss[:, None, :]).reshape(len(vectors), -1)
            order = np.argsort(behind, axis=1, kind="stable")[:, : PROBES + 1]
            keys, behind = np.take_along_axis(keys, order, 1), np.take_along_axis(behind, order, 1)
        out[:, table] = keys
    return out


def _hashes(vectors: int) -> int:
    """Hashes a key: one tells apart 2 x width groups, so as many as keep keys small at this number of vectors."""
    return max(2, int(np.ceil(np.log2(max(2, vectors)) / 7)) - 1)


def tables_needed(width: int, hashes: int) -> int:
    """Tables in which a pair at the least cosine meets as likely as in ``TABLES`` with two hashes a key."""
    if hashes == 2:
        return TABLES
    a, b = np.random.default_rng(_SEED).normal(size=(2, 500, width))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b *= np.sqrt(1 - MIN_COSINE**2) / np.linalg.norm(b, axis=1, keepdims=True)
    b += MIN_COSINE * a
    missed = []
    for n in (2, 3):
        met = (vector_keys(a, n)[..., None] == vector_keys(b, n)[:, :, None]).any(axis=(2, 3))
        missed.append(np.log(max(1, (~met).sum()) / met.size))
    # every further hash takes at most the factor that the third does
    return int(np.ceil(TABLES * max(1.0, missed[0] / missed[1]) ** (hashes - 2)))


def _unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows whose vectors have one length, and these vectors scaled to one, for each length."""
    dims = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    at = np.concatenate(([0], np.cumsum(dims)))
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        vectors = flat[at[rows][:, None] + np.arange(dim)]
        # the largest component first becomes 1, so that squares neither overflow nor vanish
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        yield rows, vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _sketches(vectors: np.ndarray) -> np.ndarray:
    """For each vector the sides of random planes on which it lies, as (vector, SKETCH_WORDS)."""
    planes = np.random.default_rng(_SEED).normal(size=(vectors.shape[1], 32 * SKETCH_WORDS))
    return np.packbits(vectors @ planes > 0, axis=1).view(np.int32)


def _file(hashes: int, tables: dict[int, int]):
    """A row for each vector, table and key, own or probe, with the vector's sketch.

    ``tables`` has the number of tables by padded width.
    """
    step = max(1, 2048 * TABLES // max(tables.values(), default=TABLES))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                for rows, vectors in _unit_vectors(part.column("embedding")):
                    own = tables[_width(vectors.shape[1])]
                    keys = vector_keys(vectors, hashes, own)
                    repeated = np.repeat(np.arange(len(rows)), own * (PROBES + 1))
                    table = np.tile(np.repeat(np.arange(own, dtype=np.int32), PROBES + 1), len(rows))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(table),
                            pa.array(keys.reshape(-1)),
                            pa.array(np.full(len(repeated), vectors.shape[1], dtype=np.int32)),
                            part.column("vec_id").take(pa.array(rows[repeated])),
                            *(pa.array(word[repeated]) for word in _sketches(vectors).T),
                        ],
                        names=_FILED.replace(",", "").split()[::2],
                    )

    return file


_SKETCH = [f"sketch{i}" for i in range(SKETCH_WORDS)]
_FILED = "slot int, key long, dim int, vec_id long, " + ", ".join(f"{c} int" for c in _SKETCH)
_PLACE = "slot int, key long, dim int, vec_id long, side int, bin long, low int, high int"


def _key_lists(hashes: int, tables: dict[int, int]):
    """All keys of each vector, beside it."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, vectors in _unit_vectors(batch.column("embedding")):
                keys = vector_keys(vectors, hashes, tables[_width(vectors.shape[1])])
                taken = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array([k.tobytes() for k in keys], pa.binary())], names=[*taken.schema.names, "keys"])

    return add


def _counts_here(keys_a: np.ndarray, keys_b: np.ndarray, slot: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Whether (slot, key) is the first table, and in it the smallest key, under which each pair meets."""
    first = np.ones(len(slot), dtype=bool)
    never = np.iinfo(np.int64).max
    for t in range(keys_a.shape[1]):
        shared = (keys_a[:, t, :, None] == keys_b[:, t, None, :]).any(axis=2)
        met = np.where(shared, keys_a[:, t], never).min(axis=1)
        first &= np.where(slot == t, met == key, (slot < t) | (met == never))
    return first


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether few planes part two sketches."""
    return np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int16) <= PARTED


def _close_pairs(x: np.ndarray, ends: np.ndarray, side: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs with close vectors or, of whole numbers, close sketches, within each run of rows that ends at the
    same row of ``ends``."""
    exact = x.dtype == np.float64
    sizes = np.diff(ends, prepend=0)
    end = np.repeat(ends, sizes)
    few = np.repeat(sizes <= 16, sizes)
    at = np.flatnonzero(few)
    for ahead in range(1, 16):
        at = at[at + ahead < end[at]]
        for i in range(0, len(at), 50_000):
            some = at[i : i + 50_000]
            if exact:
                close = np.einsum("ij,ij->i", x[some], x[some + ahead]) >= MIN_COSINE
            else:
                close = _alike(x[some], x[some + ahead])
            close &= (side[some] != side[some + ahead]) | (side[some] < 0)
            yield some[close], some[close] + ahead
    for stop, size in zip(ends[sizes > 16], sizes[sizes > 16]):
        start = stop - size
        for i in range(start, stop, 256):
            block = slice(i, min(i + 256, stop))
            close = x[block] @ x[start:stop].T >= MIN_COSINE if exact else _alike(x[block, None], x[None, start:stop])
            close &= np.arange(i, block.stop)[:, None] < np.arange(start, stop)
            close &= (side[block, None] != side[start:stop]) | (side[block, None] < 0)
            left, right = np.nonzero(close)
            yield left + i, right + start


def _by_key(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Rows of one length of vectors by table and key, and where each key ends."""
    table = table.sort_by([("slot", "ascending"), ("key", "ascending"), ("vec_id", "ascending")]).combine_chunks()
    slot, key = (table.column(c).to_numpy() for c in ("slot", "key"))
    return table, np.append(np.flatnonzero((slot[1:] != slot[:-1]) | (key[1:] != key[:-1])) + 1, len(table))


def _meet(table: pa.Table) -> pa.Table:
    """The places of those rows that have a close sketch under their key."""
    found = []
    for dim in np.unique(table.column("dim").to_numpy()):
        part, ends = _by_key(table.filter(pc.equal(table.column("dim"), int(dim))))
        sketches = np.stack([part.column(c).to_numpy() for c in _SKETCH], axis=1).view(np.uint32)
        met = np.zeros(len(part), dtype=bool)
        for left, right in _close_pairs(sketches, ends, part.column("side").to_numpy()):
            met[left] = met[right] = True
        found.append(part.filter(pa.array(met)).select(_PLACE.replace(",", "").split()[::2]))
    return pa.concat_tables(found)


def _compare(table: pa.Table) -> pa.Table:
    """For each vector the copies it links with, and one link into each group it connects to."""
    out = [np.zeros((3, 0), dtype=np.int64)]
    for dim in np.unique(table.column("dim").to_numpy()):
        part, ends = _by_key(table.filter(pc.equal(table.column("dim"), int(dim))))
        slot, key, side, ids, copies = (part.column(c).to_numpy() for c in ("slot", "key", "side", "vec_id", "copies"))
        [(_, x)] = _unit_vectors(part.column("embedding").combine_chunks())
        keys = np.frombuffer(b"".join(part.column("keys").to_pylist()), dtype=np.int64).reshape(len(part), -1, PROBES + 1)
        for left, right in _close_pairs(x, ends, side):
            for i in range(0, len(left), 50_000):
                p, q = left[i : i + 50_000], right[i : i + 50_000]
                first = _counts_here(keys[p], keys[q], slot[p], key[p])
                p, q = p[first], q[first]
                if len(p):
                    # counts go to both ends; a link to the smallest partner connects each vector
                    a, b = np.concatenate((p, q)), np.concatenate((q, p))
                    by = np.lexsort((ids[b], ids[a]))
                    a, b = a[by], b[by]
                    at = np.flatnonzero(np.diff(ids[a], prepend=ids[a[0]] - 1))
                    out.append(np.stack((ids[a[at]], ids[b[at]], np.add.reduceat(copies[b], at))))
    return pa.table([pa.array(c, pa.int64()) for c in np.concatenate(out, axis=1)], names=["a", "b", "n"])


def _dealt(filed: DataFrame, staging: Staging) -> DataFrame:
    """Filed rows with the task they go to: many small keys share one, a large key takes several."""
    sizes = filed.groupBy("dim", "slot", "key").agg(F.count("*").alias("n")).where("n > 1")
    bins = F.lit(max(1, filed.count() // BIN_ROWS))
    sizes = staging.table(sizes, "sizes")
    rows = filed.join(sizes, ["dim", "slot", "key"])
    small = rows.where(F.col("n") <= BLOCK).select(
        *filed.columns, F.lit(-1).alias("side"),
        F.pmod(F.xxhash64("dim", "slot", "key"), bins).alias("bin"), F.lit(-1).alias("low"), F.lit(-1).alias("high"),
    )
    blocks = F.ceil(F.col("n") / F.lit(BLOCK)).cast("int")
    large = (
        rows.where(F.col("n") > BLOCK)
        .withColumn("own", F.pmod(F.xxhash64("vec_id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            *filed.columns,
            # within one block all pairs count; between two blocks only those across
            F.when(F.col("own") == F.col("other"), F.lit(-1)).otherwise(F.col("own")).alias("side"),
            F.xxhash64("dim", "slot", "key").alias("bin"),
            F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        )
    )
    return small.union(large)


def near_duplicate_vectors(vectors: DataFrame, job: str = "vector-links") -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    ``vectors`` needs vec_id (unique) and embedding (an array of numbers); other columns are ignored.
    Vectors link from cosine 0.9 on.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest vec_id reachable by links, and ``kept`` marks it.  A vector that is
    null, empty or all zero, or that has null or non-finite components, links with nothing, as do
    vectors of different length.
    """
    spark = vectors.sparkSession
    staging = Staging(spark, job)
    # single precision stays as it is; adding zero makes the two zeros one
    kind = "float" if isinstance(vectors.schema["embedding"].dataType.elementType, FloatType) else "double"
    value = F.transform("embedding", lambda x: x.cast(kind) + F.lit(0.0).cast(kind))
    sound = F.forall(value, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False))) & F.exists(
        value, lambda x: x != 0
    )
    vectors = vectors.select("vec_id", F.when(sound, value).alias("embedding"))
    classes = staging.table(
        vectors.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
        "classes",
    )
    hashes = _hashes(classes.count())
    widths = {_width(r.dim) for r in classes.select(F.size("embedding").alias("dim")).distinct().collect()}
    tables = {width: tables_needed(width, hashes) for width in widths}
    filed = staging.table(classes.mapInArrow(_file(hashes, tables), _FILED), "filed")
    groups = ["bin", "low", "high"]
    places = staging.table(_dealt(filed, staging).groupBy(*groups).applyInArrow(_meet, _PLACE), "places")
    members = classes.join(places.select("vec_id").distinct(), "vec_id", "left_semi").select("vec_id", "copies", "embedding")
    keyed = members.mapInArrow(
        _key_lists(hashes, tables), f"vec_id long, copies long, embedding array<{kind}>, keys binary")
    found = staging.table(
        places.join(keyed, "vec_id").groupBy(*groups).applyInArrow(_compare, "a long, b long, n long"), "found")
    components = connected_components(found.select("a", "b"), staging)
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    joined = (
        classes.withColumnRenamed("vec_id", "node")
        .join(counts, "node", "left")
        .join(components, "node", "left")
        .select(
            "embedding",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    return vectors.join(joined, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine links and components of the table ``embeddings``."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
