"""Licence notices against a plain search through short made-up notices, and by their covered parts."""

from __future__ import annotations

import os
import random

import duckdb
import pytest

from regioncast.llm import licenses
from regioncast.llm.licenses import NOTICES, NoticeAutomaton, find_licenses, notices_in


def test_automaton_finds_the_longest_runs():
    rng = random.Random(1)
    for _ in range(200):
        notices = list({" ".join(rng.choices("abc", k=rng.randint(1, 9))): None for _ in range(4)})
        automaton = NoticeAutomaton({}, {n: n for n in notices})
        text = rng.choices("abcd", k=30)
        found = {end: (length, state) for end, length, state in automaton.runs(automaton.numbers(licenses._words(" ".join(text))))}
        for end in range(1, len(text) + 1):
            held = [n for n in range(1, end + 1) if any(f" {' '.join(text[end - n:end])} " in f" {x} " for x in notices)]
            length, state = found.get(end, (0, 0))
            assert length == max(held, default=0)
            if length:
                places = {
                    (k, e) for k, notice in enumerate(notices) for e in range(length, len(notice.split()) + 1)
                    if notice.split()[e - length : e] == text[end - length : end]
                }
                assert places == {(k, e) for k, ends in automaton.states[state].ends.items() for e in ends}


def scan(text: str):
    automaton = NoticeAutomaton(licenses.PHRASES, NOTICES)
    return notices_in(automaton.numbers(licenses._words(text)), automaton)


def test_changed_notices_are_found_in_part():
    notice = next(n for n in NOTICES if n.startswith("Permission is hereby"))
    size = len(notice.replace("/", " ").split())
    words = notice.replace("/", " ").split()
    changed = " ".join(["before", *words[:20], "altered", *words[21:40], "two", "more", *words[40:], "after"])
    [(label, first, last, share, phrase)] = scan(changed)
    assert (label, first, last, phrase) == ("mit", 1, len(words) + 2, False)
    assert share == pytest.approx((size - 1) / size)
    assert scan(" ".join(words[: size // 3])) == []
    apart = " ".join([*words[:-5], *["far"] * 100, *words[-5:]])
    assert [f[1:4] for f in scan(apart)] == [(0, size - 6, (size - 5) / size)]


def test_each_phrase_counts_where_it_stands():
    found = scan("All rights reserved. CC-BY; cc by all RIGHTS reserved")
    assert [(f[0], f[1]) for f in found] == [("reserved", 0), ("cc-by", 3), ("cc-by", 5), ("reserved", 7)]


def test_odd_documents(spark, odd_docs, odd_texts, no_docs):
    found = {r.doc_id: r for r in find_licenses(odd_docs).collect()}
    assert len(found) == len(odd_texts) and all(r.licenses == [] for r in found.values())
    assert all(found[i].n_words == 0 for i, text in odd_texts if not (text or "").strip())
    assert find_licenses(no_docs).collect() == []


def test_phrases_match_sql(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data}/documents.parquet')")
    expected = con.execute(licenses.DOCUMENT_LICENSE_PHRASES_SQL).fetchall()
    found = licenses.document_licenses(spark, data)
    assert all(set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} and 0 <= r.score <= 1 for r in found.collect())
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:6]) for r in found.collect())
