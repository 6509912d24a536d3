"""Licence notices in text, found with a suffix automaton of the words of known notices.

The automaton holds every run of words that occurs in any notice.  Reading a text word by word, it gives the
longest run that ends at each word and stands in a notice too.  Long runs are chained in the order of the notice,
so that one with changed, added or missing words is still found, with the part of it that is covered.

Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z counts as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast.llm.text import SIGNS, hash_words, text_words
from regioncast.sources.tables import read_table

#: Phrases that name a licence wherever they stand, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Notices as their licences word them, and their labels.
NOTICES = {
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so": "mit",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0": "apache-2.0",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation": "gpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
    "this work": "cc0",
}

#: Words that a run must have to count towards a notice.
LEAST_RUN = 3
#: Words that may stand between two runs of one notice.
LARGEST_GAP = 20
#: Part of a notice that must be covered for its label.
LEAST_SHARE = 0.6

SPANS = "array<struct<label:string,first:bigint,last:bigint,share:double,phrase:boolean>>"


@dataclass
class _State:
    length: int
    link: int
    next: dict[int, int] = field(default_factory=dict)
    #: For each notice, the places where this state's runs end in it (exclusive).
    ends: dict[int, set[int]] = field(default_factory=dict)
    #: Phrases that end every run of this state; the last one only its longest run if it is that run itself.
    phrases: tuple[int, ...] = ()


class NoticeAutomaton:
    """All runs of words of several notices; words are numbered, and -1 is a word of none of them."""

    def __init__(self, phrases: Mapping[str, str], notices: Mapping[str, str]):
        self.labels = [*phrases.values(), *notices.values()]
        self.phrases = len(phrases)
        hashed = [_words(text) for text in (*phrases, *notices)]
        self.words = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *hashed]))
        self.sizes = [len(h) for h in hashed]
        self.states = [_State(0, -1)]
        for number, words in enumerate(hashed):
            last = 0
            for end, word in enumerate(np.searchsorted(self.words, words).tolist(), 1):
                last = self._extend(last, word)
                self.states[last].ends.setdefault(number, set()).add(end)
        # What ends a run stands wherever the run stands.
        by_length = sorted(self.states[1:], key=lambda s: s.length)
        for state in reversed(by_length):
            for number, ends in state.ends.items():
                self.states[state.link].ends.setdefault(number, set()).update(ends)
        for state in by_length:
            own = (n for n in state.ends if n < self.phrases and state.length == self.sizes[n])
            state.phrases = (*self.states[state.link].phrases, *own)

    def _extend(self, last: int, word: int) -> int:
        """The state of the run at ``last`` with ``word`` added, made if it is new."""
        states = self.states
        known = states[last].next.get(word)
        if known is not None and states[known].length == states[last].length + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        states.append(_State(states[last].length + 1, 0))
        new, at = len(states) - 1, last
        while at >= 0 and word not in states[at].next:
            states[at].next[word] = new
            at = states[at].link
        if at >= 0:
            shared = states[at].next[word]
            exact = states[shared].length == states[at].length + 1
            states[new].link = shared if exact else self._split(at, word, shared)
        return new

    def _split(self, at: int, word: int, shared: int) -> int:
        """A state of its own for those runs of ``shared`` that are no longer than the run at ``at`` and ``word``."""
        states = self.states
        old = states[shared]
        states.append(_State(states[at].length + 1, old.link, dict(old.next)))
        old.link = len(states) - 1
        while at >= 0 and states[at].next.get(word) == shared:
            states[at].next[word] = old.link
            at = states[at].link
        return old.link

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Numbers of hashed words."""
        if not len(self.words):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, -1)

    def runs(self, numbers: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(end, length, state) at every word of a text that a notice holds: the longest run ending there."""
        places = np.flatnonzero(numbers >= 0)
        states, at, length, before = self.states, 0, 0, -2
        for place, word in zip(places.tolist(), numbers[places].tolist()):
            if place != before + 1:
                at = length = 0
            before = place
            while at and word not in states[at].next:
                at = states[at].link
                length = states[at].length
            if word in states[at].next:
                at, length = states[at].next[word], length + 1
            yield place + 1, length, at


def _words(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return hash_words(data, np.array([0, len(data)]), True, SIGNS)[0]


class _Chain:
    """The runs of one notice met so far, and how much of it they cover up to each of its words."""

    def __init__(self, size: int):
        self.covered = np.zeros(size + 1, dtype=np.int64)
        self.begin = np.zeros(size + 1, dtype=np.int64)
        self.end = 0

    def add(self, start: int, end: int, places: set[int]) -> tuple[int, int]:
        """Appends the run ``start:end`` of the text, which ends at ``places`` of the notice, to the best chain
        before it; returns the words then covered, at most, and the first word of that chain in the text."""
        start, best = max(start, self.end), (0, 0)
        for place in sorted(places, reverse=True):
            begin = place - (end - start)
            covered = int(self.covered[begin]) + end - start
            first = int(self.begin[begin]) if self.covered[begin] else start
            later = slice(place, place + int(np.searchsorted(self.covered[place:], covered)))
            self.covered[later], self.begin[later] = covered, first
            best = max(best, (covered, first), key=lambda b: b[0])
        self.end = end
        return best


def notices_in(numbers: np.ndarray, automaton: NoticeAutomaton) -> list[tuple[str, int, int, float, bool]]:
    """(label, first word, last word, covered share, whether a phrase) of what a text holds, by first word.

    Every place of a phrase counts.  A notice counts once for each stretch of its runs without a larger gap, where
    most of it is covered.
    """
    found: list[tuple[str, int, int, float, bool]] = []
    chains: dict[int, _Chain] = {}
    best: dict[int, tuple[int, int, int]] = {}

    def close(notice: int) -> None:
        covered, first, last = best.pop(notice)
        share = covered / automaton.sizes[notice]
        del chains[notice]
        if share >= LEAST_SHARE:
            found.append((automaton.labels[notice], first, last, share, False))

    def take(end: int, length: int, state: int) -> None:
        """A run that the next word does not lengthen."""
        for notice, places in automaton.states[state].ends.items():
            if notice < automaton.phrases:
                continue
            if notice in chains and end - length - chains[notice].end > LARGEST_GAP:
                close(notice)
            covered, first = chains.setdefault(notice, _Chain(automaton.sizes[notice])).add(end - length, end, places)
            if covered > best.get(notice, (0,))[0]:
                best[notice] = (covered, first, end - 1)

    before = (0, 0, 0)
    for end, length, state in automaton.runs(numbers):
        if before[1] >= LEAST_RUN and (end != before[0] + 1 or length != before[1] + 1):
            take(*before)
        before = (end, length, state)
        for phrase in automaton.states[state].phrases:
            size = automaton.sizes[phrase]
            if size <= length:
                found.append((automaton.labels[phrase], end - size, end - 1, 1.0, True))
    if before[1] >= LEAST_RUN:
        take(*before)
    for notice in list(best):
        close(notice)
    return sorted(found, key=lambda f: f[1:3])


def find_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES
) -> DataFrame:
    """(doc_id, n_words, licenses) of every document; each found licence has its label, its first and last word
    (from 0), the share of its notice that is covered, and whether it is a phrase.

    A null or empty text has no words and no licences.  Repeated documents give a row each; other columns are
    left out.
    """
    automaton = NoticeAutomaton(phrases, notices)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()),
                                    ("share", pa.float64()), ("phrase", pa.bool_())]))
        names = ("label", "first", "last", "share", "phrase")
        for batch in batches:
            for row, rows, words, offsets in text_words(batch.column("text"), True, SIGNS):
                numbers = automaton.numbers(words)
                found = [
                    [dict(zip(names, f)) for f in notices_in(numbers[a:b], automaton)]
                    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, rows), pa.array(np.diff(offsets).astype(np.int64)), pa.array(found, types)],
                    ["doc_id", "n_words", "licenses"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, n_words bigint, licenses {SPANS}")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in each document of the table ``documents``, and how completely.

    (doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score): n_base, first_word and last_word
    are of phrases only; score is the largest covered share of any phrase or notice.
    """
    found = find_licenses(read_table(spark, data_dir, "documents"))
    phrases = F.filter("licenses", lambda s: s["phrase"])

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda s: s["first"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda s: s["first"])).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )


DOCUMENT_LICENSE_PHRASES_SQL = r"""
WITH words AS (
  SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
  FROM documents
), places AS (SELECT doc_id, w, unnest(range(len(w))) AS i FROM words),
hits AS (
  SELECT doc_id, i, 'cc-by' AS label FROM places WHERE w[i + 1] = 'cc' AND w[i + 2] = 'by'
  UNION ALL SELECT doc_id, i, 'gpl' FROM places WHERE w[i + 1] = 'general' AND w[i + 2] = 'public' AND w[i + 3] = 'license'
  UNION ALL SELECT doc_id, i, 'reserved' FROM places WHERE w[i + 1] = 'all' AND w[i + 2] = 'rights' AND w[i + 3] = 'reserved'
)
SELECT doc_id, len(any_value(w)) AS n_words, count(label) AS n_base, min(i) AS first_word, max(i) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM words LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""
