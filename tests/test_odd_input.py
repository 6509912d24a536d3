"""Damaged deliveries, awkward names and wrongly dated rows.  All input here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import os
import shutil
import tempfile
import zipfile

import pytest
from regioncast.settings import OBSERVATIONS_SCHEMA
from regioncast.sources.archives import unpack_archives
from regioncast.sources.csv import read_observations_csv, read_observations_inferred, write_observations_csv
from regioncast.streaming.observations import state_daily_late_cutoff

HEADER = b"date,county,state,fips,cases,deaths\n"
GOOD = b"2021-01-01,Ash,Aland,01,1,0\n"


def archive(body: bytes, damage: str | None = None) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("a.csv", HEADER + body)
    content = bytearray(buffer.getvalue())
    if damage == "stream":
        content[36:44] = b"\xff" * 8
    if damage == "encrypted":
        content[6] |= 1
        content[content.rindex(b"PK\x01\x02") + 8] |= 1
    return bytes(content)


def test_bad_members_do_not_stop_good_ones(spark):
    at = dt.datetime(2021, 3, 14, 7, 30)
    long = b"2021-01-01," + b"x" * 200_000 + b",Aland,01,1,0\n"
    contents = {
        "good": archive(GOOD), "cr": archive(b'2021-01-01,"A\rsh",Aland,01,1,0\n2021-01-01,B\rc,Aland,01,1,0\n'),
        "long": archive(long), "stream": archive(GOOD * 50, "stream"), "encrypted": archive(GOOD, "encrypted"),
    }
    rows = [(k, at, len(c), bytearray(c)) for k, c in contents.items()]
    table = spark.createDataFrame(rows, "path string, modified_at timestamp, length long, content binary")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        same = unpack_archives(table).join(table.select("path", "modified_at"), ["path", "modified_at"], "left_anti")
        assert same.count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    out = unpack_archives(table).collect()
    fields = {(r.path, r.line_no): r.fields for r in out if r.kind == "line"}
    assert fields[("good", 2)][1] == "Ash"
    assert [fields[("cr", n)][1] for n in (2, 3)] == ["A\rsh", "B\rc"]
    assert len(fields[("long", 2)][1]) == 200_000
    assert {(r.path, r.member) for r in out if r.kind == "unreadable"} == {("stream", "a.csv"), ("encrypted", "a.csv")}
    assert {path for path, _ in fields} == {"good", "cr", "long"}


def test_names_survive_csv(spark):
    names = ['Saint "Old", Town', "Line\nBreak", "Back\\slash", "Côte d'Or", 'Ends with "', "a,b"]
    at = dt.datetime(2021, 1, 2)
    rows = [(dt.date(2021, 1, 1), n, "Aland", "01000001", i, 0, at) for i, n in enumerate(names)]
    path = os.path.join(tempfile.mkdtemp(), "csv")
    write_observations_csv(spark.createDataFrame(rows, OBSERVATIONS_SCHEMA), path)
    for read in (read_observations_csv, read_observations_inferred):
        got = read(spark, path).orderBy("cases").collect()
        assert [(r.county, r.state, r.cases) for r in got] == [(n, "Aland", i) for i, n in enumerate(names)]


@pytest.mark.parametrize("files", [1, 4])
def test_a_row_dated_in_the_future_holds_back_no_other(spark, files):
    root = tempfile.mkdtemp()
    days = [(dt.date(2021, 3, 1), 1), (dt.date(2031, 1, 1), 5), (dt.date(2021, 3, 3), 2), (dt.date(2021, 3, 3), 3)]
    for i, (day, cases) in enumerate(days):
        row = (day, "Ash", "Aland", "01000001", cases, 0, dt.datetime(2021, 3, 4 + i))
        spark.createDataFrame([row], OBSERVATIONS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/in")
    out = state_daily_late_cutoff(spark, f"{root}/in", f"{root}/out", f"{root}/late", f"{root}/check", files)
    assert {(r.date, r.cases) for r in out.collect()} == {(days[0][0], 1), (days[1][0], 5), (days[2][0], 5)}
