"""Zipped CSV deliveries: reading archive files and unpacking their members into lines.

A ZIP file is not splittable, so an archive is opened by one task.  That task only unpacks its members into blocks
of text, which is quick.  The blocks are then spread over all tasks, where they are cut into lines and fields: a few
large archives keep the whole cluster busy.  No member is ever extracted to disk or held whole as text.

The Python steps only do what Spark cannot (open the ZIP and tokenise CSV lines); validating
dates and counts happens afterwards in Spark expressions (see ``regioncast.operators.deliveries``).
"""

from __future__ import annotations

import sys

import csv
import io
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# One row per unpacked item: kind is "member" (one per archive member), "line" (one per data
# line of a .csv member) or "unreadable" (one per archive that cannot be opened as a ZIP file).
UNPACKED_SCHEMA = (
    "kind string, path string, member string, line_no int, modified_at timestamp, "
    "line string, fields array<string>, error string"
)

#: An unpacked item as above, but with a block of whole lines as ``text``, the first of them being ``line_no``.
_BLOCKS_SCHEMA = "kind string, path string, member string, line_no int, modified_at long, text binary, error string"
_LINES_SCHEMA = UNPACKED_SCHEMA.replace("modified_at timestamp", "modified_at long")

#: Bytes of text read for a block.
BLOCK_BYTES = 1 << 20


def read_archive_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """(path, modified_at, length, content) for every file matching ``path_glob``."""
    return spark.read.format("binaryFile").load(path_glob).select(
        "path", F.col("modificationTime").alias("modified_at"), "length", "content"
    )


def _member_blocks(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[tuple[int, bytes]]:
    """(number of the first line, text) of blocks of whole lines that make up a member, header included."""
    number, begun = 1, b""
    with zf.open(info) as raw:
        while read := raw.read(BLOCK_BYTES):
            end = read.rfind(b"\n") + 1
            if end:
                text = begun + read[:end]
                yield number, text
                number, begun = number + text.count(b"\n"), b""
            begun += read[end:]
    if begun:
        yield number, begun


def _parse(line: str) -> list[str]:
    """The fields of one CSV line.  A lone CR is text, which the parser would take for a line end."""
    if "\r" not in line:
        return next(csv.reader([line]))
    stand_in = next(chr(c) for c in range(0xE000, 0xF8FF) if chr(c) not in line)
    return [f.replace(stand_in, "\r") for f in next(csv.reader([line.replace("\r", stand_in)]))]


def _check(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> None:
    """Read a member to its end, so that a damaged one fails before any of its lines are used."""
    with zf.open(info) as raw:
        while raw.read(1 << 20):
            pass


def _unpack_one(path: str, modified_at: int, content: bytes) -> Iterator[tuple]:
    """Rows of ``_BLOCKS_SCHEMA`` of one archive."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        infos = zf.infolist()
    except (zipfile.BadZipFile, zipfile.LargeZipFile, OSError, ValueError, EOFError) as exc:
        yield ("unreadable", path, None, None, modified_at, None, f"{type(exc).__name__}: {exc}")
        return
    with zf:
        for info in infos:
            if info.is_dir():
                continue
            name = info.filename
            yield ("member", path, name, None, modified_at, None, None)
            if not name.endswith(".csv"):
                continue
            try:
                _check(zf, info)
                for number, text in _member_blocks(zf, info):
                    yield ("line", path, name, number, modified_at, text, None)
            except (zipfile.BadZipFile, zlib.error, OSError, EOFError, ValueError, RuntimeError) as exc:
                yield ("unreadable", path, name, None, modified_at, None, f"{type(exc).__name__}: {exc}")


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("kind", pa.string()), ("path", pa.string()), ("member", pa.string()), ("line_no", pa.int32()),
        ("modified_at", pa.int64()), ("text", pa.binary()), ("error", pa.string())])
    for batch in batches:
        for archive in zip(*batch.columns):
            for row in _unpack_one(*(value.as_py() for value in archive)):
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)


def _lines(first: int, text: bytes) -> tuple[list[int], list[str]]:
    """Numbers and texts of the data lines of a block, without line end.

    Lines end at LF or CRLF (a lone CR stays part of its line); the header and empty lines are skipped but still counted.
    """
    found = text.split(b"\n")
    if b"\r" in text:
        found = [line.removesuffix(b"\r") for line in found[:-1]] + [found[-1].removesuffix(b"\r")]
    numbered = [(n, line.decode("utf-8", errors="replace")) for n, line in enumerate(found, start=first) if line and n > 1]
    return [n for n, _ in numbered], [line for _, line in numbered]


def _fields(lines: list[str], text: bytes) -> pa.Array:
    """The fields of each line; only quotes and lone CRs need more than a cut at the commas."""
    if b'"' in text or b"\r" in text:
        return pa.array([_parse(x) if '"' in x or "\r" in x else x.split(",") for x in lines], pa.list_(pa.string()))
    return pc.split_pattern(pa.array(lines, pa.string()), ",")


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``_LINES_SCHEMA`` for those of ``_BLOCKS_SCHEMA``."""
    csv.field_size_limit(2**31 - 1)
    schema = pa.schema([
        ("kind", pa.string()), ("path", pa.string()), ("member", pa.string()), ("line_no", pa.int32()),
        ("modified_at", pa.int64()), ("line", pa.string()), ("fields", pa.list_(pa.string())), ("error", pa.string())])
    for batch in batches:
        for row in zip(*batch.columns):
            kind, path, member, number, modified_at, text, error = (value.as_py() for value in row)
            numbers, lines = _lines(number, text) if kind == "line" else ([None], [None])
            fields = _fields(lines, text) if kind == "line" else pa.nulls(1, schema.field("fields").type)
            same = lambda value, name: pa.repeat(pa.scalar(value, schema.field(name).type), len(lines))
            yield pa.RecordBatch.from_arrays([
                same(kind, "kind"), same(path, "path"), same(member, "member"), pa.array(numbers, pa.int32()),
                same(modified_at, "modified_at"), pa.array(lines, pa.string()), fields, same(error, "error"),
            ], schema=schema)


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Members, data lines and unreadable archives of every archive, as ``UNPACKED_SCHEMA`` rows.

    Archives are spread over tasks first, and then the blocks of text in them.  Times travel as microseconds, so that
    no time zone applies.
    """
    slots = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = archives.select("path", F.unix_micros("modified_at").alias("modified_at"), "content").repartition(slots, "path")
    blocks = spread.mapInArrow(_unpack_batches, _BLOCKS_SCHEMA).repartition(slots, "path", "member", "line_no")
    return blocks.mapInArrow(_cut_batches, _LINES_SCHEMA).withColumn("modified_at", F.timestamp_micros("modified_at"))


# The functions above run inside Python workers.  Serialising this module's functions by value
# lets executors run them without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
