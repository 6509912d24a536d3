"""Near-duplicate documents and vectors, leaks and repeats against brute-force versions."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from regioncast.llm import decontamination, ngram_join, repeats, vector_join
from regioncast.llm.components import connected_components
from regioncast.llm.staging import Staging
from regioncast.llm.text import hash_words, shingles

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text):
    own = words((text or "").translate(LOWER))
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def components(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def expected_documents(texts):
    sets = {i: shingle_set(t) for i, t in texts}
    links = [
        (a, b) for a, b in combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    root = components(sets, links)
    return {i: (len(s), root[i]) for i, s in sets.items()}


@pytest.mark.parametrize("chunk", [1_000_000, 700])
def test_documents_match_brute_force(odd_docs, odd_texts, monkeypatch, chunk):
    """Also when regions are cut into many chunks."""
    monkeypatch.setattr(ngram_join, "CHUNK_SHINGLES", chunk)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(odd_docs).collect()}
    assert got == expected_documents(odd_texts)


def test_region_links_connect_what_pairs_connect():
    rng = np.random.default_rng(3)
    for _ in range(30):
        base = rng.integers(0, 2**62, 40, dtype=np.uint64)
        sets = []
        for _ in range(25):
            own = base.copy()
            own[rng.choice(40, rng.integers(0, 9), replace=False)] = rng.integers(0, 2**62, 1, dtype=np.uint64)
            sets.append(np.unique(own))
        pairs = [
            (i, j) for i, j in combinations(range(25), 2)
            if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))
        ]
        assert components(range(25), ngram_join.region_links(sets)) == components(range(25), pairs)


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (3, 2)]
    table = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.component for r in connected_components(table, Staging(spark, "test")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}


@pytest.mark.parametrize("block", [1024, 8])
def test_vectors_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_join, "BLOCK", block)
    rng = np.random.default_rng(11)
    centre = rng.normal(size=24)
    vectors = [centre + rng.normal(size=24) * s for s in [0.02] * 30 + [0.3] * 20] + list(rng.normal(size=(60, 24)))
    rows = [[float(x) for x in v] for v in vectors]
    rows += [rows[0], [2 * x for x in rows[0]], None, [], [0.0] * 24, [None] + rows[0][1:], [float("nan")] * 24, [1e300] * 24, [1e-300] * 24]
    table = spark.createDataFrame([(i * 2, v, None) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, key int")
    sound = {2 * i: np.array(v) / max(map(abs, v)) for i, v in enumerate(rows) if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in sound.items()}
    links = [(a, b) for a, b in combinations(unit, 2) if unit[a] @ unit[b] >= 0.9]
    root = components(range(0, 2 * len(rows), 2), links)
    counts = {i: sum(i in pair for pair in links) for i in root}
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_join.near_duplicate_vectors(table).collect()}
    assert got == {i: (counts[i], root[i], root[i] == i) for i in root}


def test_vectors_that_meet_under_probes_count_once():
    """In the second table only, each one's own key is unknown to the other, and they share two probes."""
    a, b = np.arange(vector_join.TABLES * 3).reshape(1, -1, 3), 100 + np.arange(vector_join.TABLES * 3).reshape(1, -1, 3)
    a[0, 1], b[0, 1] = [50, 70, 60], [51, 60, 70]
    places = [(1, 60), (1, 70)]
    assert [bool(vector_join._counts_here(a, b, np.array([t]), np.array([k]))[0]) for t, k in places] == [True, False]


def test_longer_keys_find_as_many_vectors(spark, monkeypatch):
    """600 made-up pairs just above the least cosine, with keys as long as those of millions of vectors."""
    monkeypatch.setattr(vector_join, "_hashes", lambda n: 3)
    a, b = np.random.default_rng(4).normal(size=(2, 600, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.9001 * a + np.sqrt(1 - 0.9001**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate([*a, *b])], "vec_id long, embedding array<double>")
    found = vector_join.near_duplicate_vectors(table).where("n_links = 1 and not kept").count()
    assert found >= 599, found


def test_leaks_match_brute_force(spark, odd_docs, odd_texts):
    texts = dict(odd_texts)
    passage = words(texts[49])[80:110]
    items = [
        (1, " ".join(passage)), (2, " ".join(passage[:20] + ["other"] * 2 + passage[22:])), (3, "one"), (4, None), (5, ""),
        (6, " ".join(passage)), (7, "nothing like any of the documents here at all"), (8, "ONE two three"),
    ]
    sets = {i: shingle_set(t) for i, t in items}

    def shared(item, text):
        """Shingles of an item among the document's runs of the same length."""
        own = words((text or "").translate(LOWER))
        return sum(any(tuple(own[k : k + len(run)]) == run for k in range(len(own))) for run in item)

    expected = {
        (d, i, shared(s, t), len(s)) for d, t in odd_texts for i, s in sets.items() if s and 100 * shared(s, t) >= 80 * len(s)
    }
    assert (16, 3, 1, 1) in expected and texts[16] == "one two three"
    table = spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r) for r in decontamination.find_leaks(odd_docs, table).collect()} == expected
    assert len(expected) > 8


def test_repeats_match_brute_force(odd_docs, odd_texts):
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in repeats.remove_repeats(odd_docs).collect()}
    seen = set()
    for doc_id, text in odd_texts:
        own = words(text)
        windows = [tuple(own[i : i + 13]) for i in range(len(own) - 12)]
        covered = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + 13)}
        seen.update(windows)
        kept = " ".join(w for i, w in enumerate(own) if i not in covered)
        assert hashlib.sha256(got[doc_id][0].encode()).digest() == hashlib.sha256(kept.encode()).digest()
        assert got[doc_id][1:] == (len(own), len(covered))


def test_windows_around_a_common_phrase_are_spread(spark, monkeypatch):
    """Many documents hold one phrase in different surroundings, and the last repeats the first."""
    rng = np.random.default_rng(2)
    # of some made-up phrases the one with the smallest hash, which becomes the anchor of all windows around it
    phrases = [f"as we have seen {i}" for i in range(5000)]
    data = " ".join(phrases).encode()
    hashes = shingles(hash_words(np.frombuffer(data, dtype=np.uint8), np.array([0, len(data)]), fold=False)[0], 5)[::5]
    phrase = phrases[hashes.argmin()]
    texts = [" ".join([*map(str, rng.integers(0, 10**9, 8)), phrase, *map(str, rng.integers(0, 10**9, 8))]) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0]])), "doc_id long, text string").repartition(4)
    monkeypatch.setattr(repeats, "BATCH_BYTES", 4096)
    monkeypatch.setattr(repeats, "ANCHOR_WINDOWS", 100)
    monkeypatch.setattr(repeats, "MOST_TASKS", 2)
    held = []
    for large in (np.zeros(1, dtype=np.uint8), repeats._large_anchors(docs, 16)):
        rows = docs.mapInArrow(repeats._file_windows(spark.sparkContext.broadcast(large)), repeats._ROWS)
        held.append(rows.where("length(prints) > 0").groupBy("anchor").agg({"n": "sum"}).toPandas()["sum(n)"].max())
    assert held[0] > 3000 and held[1] <= 100
    removed = {r.doc_id: r.n_removed for r in repeats.remove_repeats(docs).collect()}
    assert removed == {i: 21 * (i == 400) for i in range(401)}


def test_windows_are_told_apart_by_their_whole_hash():
    """Two windows under one anchor whose hashes differ in the highest bit only, and an equal one."""
    def rows(doc_id, window):
        part = (np.array([window], np.uint64), np.array([9], np.uint64), np.array([doc_id]), np.array([0]))
        return repeats._batch_rows([part], np.zeros(1, dtype=np.uint8))

    found = repeats._find_repeats(iter([rows(1, 5), rows(2, 5 + 2**63), rows(3, 5)]))
    assert [i for batch in found for i in batch.column("doc_id").to_pylist()] == [3]


def test_sorted_windows_are_read_in_groups_of_whole_anchors(monkeypatch):
    """However many windows a task has, it holds about ANCHOR_WINDOWS, and no anchor is torn apart."""
    monkeypatch.setattr(repeats, "ANCHOR_WINDOWS", 50)
    anchors = np.sort(np.random.default_rng(1).integers(0, 200, 2000)).astype(np.int32)
    table = pa.table({"anchor": anchors, "prints": pa.array([b"\0" * 8] * 2000, pa.binary())})
    groups = [g.column("anchor").to_pylist() for g in repeats._anchor_groups(iter(table.to_batches(max_chunksize=7)))]
    assert [a for g in groups for a in g] == anchors.tolist()
    assert len(groups) > 20 and max(map(len, groups)) < 100
    assert all(a[-1] < b[0] for a, b in zip(groups, groups[1:]))


def test_empty_tables_give_empty_results(spark, no_docs):
    assert ngram_join.near_duplicates(no_docs).count() == 0
    assert repeats.remove_repeats(no_docs).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_leaks(no_docs, items).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_join.near_duplicate_vectors(vectors).count() == 0
