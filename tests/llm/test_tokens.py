"""Packing, edit-aware token counts and resampling."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from regioncast.llm import packing, resampling
from regioncast.llm.encoding import encode
from regioncast.llm.token_counts import CountTree, count_edited


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_sequences_hold_every_token_once(odd_docs, odd_texts, folder):
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.pack_sequences(odd_docs, folder).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_document[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in odd_texts:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        at = 0
        for k, r in enumerate(sorted(by_document[doc_id], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at) and (k == 0 or r.length == packing.SEQUENCE_TOKENS)
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS


def test_rounds_of_islands_stay_near_the_least_number(spark, monkeypatch, folder):
    monkeypatch.setattr(packing, "ISLAND_PIECES", 60)
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, "a " * rng.randint(0, 1900)) for i in range(400)], "doc_id long, text string")
    rows = packing.pack_sequences(docs, folder).collect()
    assert len(rows) == 400
    least = -(-sum(r.length for r in rows) // packing.SEQUENCE_TOKENS)
    assert len({r.sequence_id for r in rows}) <= 1.03 * least + 1


def test_evolved_packing_is_complete_and_never_worse_than_best_fit():
    rng = random.Random(6)
    for _ in range(20):
        lengths = [rng.randint(1, packing.SEQUENCE_TOKENS - 1) for _ in range(150)]
        packed = packing.evolve(lengths, 1)
        assert sorted(i for own in packed for i in own) == list(range(150))
        order = sorted(range(150), key=lambda i: -lengths[i])
        assert len(packed) <= len(packing._place(order, lengths, []))


def test_tree_counts_equal_full_encoding_after_edits(folder):
    rng = random.Random(1)
    parts = ["a", "b", " ", "  ", "\n", "é", "字", "'s", "1", "!", " the", "\t", "<|endoftext|>"]
    make = lambda sizes: "".join(rng.choice(parts) for _ in range(rng.choice(sizes)))
    for _ in range(200):
        text = make([0, 3, 700, 1500])
        tree = CountTree.of(text, folder)
        for _ in range(4):
            start = rng.randint(0, len(text))
            text, _ = tree.edit(text, start, start + rng.choice([0, 1, 5, 300]), make([0, 1, 3, 400]), folder)
            assert (tree.characters[1], tree.tokens[1]) == (len(text), len(encode(folder, text)))


def test_small_edits_of_long_texts_encode_little(spark, folder):
    long = "some plain words " * 5000
    edits = [(10, 20, "new"), (70_000, 70_000, None), (None, 5, "x"), None]
    rows = [(1, long, edits), (2, None, [(0, 5, "new text")]), (3, "", None), (4, "abc", [(-5, 99, "")])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,end:int,text:string>>")
    got = {r.doc_id: r for r in count_edited(docs, folder).collect()}
    changed = long[:10] + "new" + long[20:]
    assert got[1].n_tokens == len(encode(folder, changed)) and got[1].n_encoded < 2000
    assert got[2].n_tokens == len(encode(folder, "new text"))
    assert (got[3].n_tokens, got[4].n_tokens) == (0, 0)
    assert count_edited(docs.limit(0), folder).count() == 0


def test_later_edits_start_from_the_stored_leaves(spark, folder):
    """Two runs of edits; a leaf with a forged count shows that the second does not encode untouched text."""
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["one", "two,", "three's", "字", "  four", "5"], k=k)) for k in (0, 3, 2000, 5000)]
    edits = "array<struct<start:int,end:int,text:string>>"

    def edited(tables):
        rows = [(i, text, [(len(text) // 2, len(text) // 2 + 9, " new"), (0, 0, "a b ")], *leaves) for i, (text, *leaves) in enumerate(tables)]
        docs = spark.createDataFrame(rows, f"doc_id long, text string, edits {edits}, leaf_characters array<int>, leaf_tokens array<int>")
        return count_edited(docs, folder, with_text=True).orderBy("doc_id").collect()

    first = edited([(text, None, None) for text in texts])
    second = edited([(r.text, r.leaf_characters, r.leaf_tokens) for r in first])
    forged = edited([(r.text, r.leaf_characters, [*r.leaf_tokens[:2], r.leaf_tokens[2] + 1000, *r.leaf_tokens[3:]]) for r in first[2:]])
    for before, after in zip(first, second):
        assert after.text.startswith("a b a b ") and after.n_before == before.n_tokens
        assert after.n_tokens == len(encode(folder, after.text)) and sum(after.leaf_characters) == len(after.text)
    assert [r.n_tokens - 1000 for r in forged] == [r.n_tokens for r in second[2:]]
    stale = edited([(texts[2], first[3].leaf_characters, first[3].leaf_tokens)])
    assert stale[0].n_tokens == first[2].n_tokens


def test_resampling_prefers_good_text_and_has_the_size_asked_for(spark):
    rng = random.Random(9)
    good, bad = [f"g{i}" for i in range(50)], [f"b{i}" for i in range(50)]
    rows = [(i, " ".join(rng.choices(good if i % 2 else bad, k=40)), None) for i in range(1000)] + [(1000, None, None), (1001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int")
    chosen = [r.doc_id for r in resampling.resample(docs, docs.where("doc_id % 10 = 1"), 0.4).collect()]
    assert len(chosen) == len(set(chosen)) == round(0.4 * len(rows))
    assert sum(i % 2 for i in chosen) > 0.97 * len(chosen)
    assert resampling.resample(docs, docs, 1.0).count() == len(rows)
    assert resampling.resample(docs.limit(0), docs, 0.5).count() == 0


def test_largest_keys_are_exact(spark):
    rng = random.Random(3)
    keys = [rng.choice([1.0, 2.0, rng.random() * 3]) for _ in range(3000)]
    table = spark.createDataFrame(list(enumerate(keys)), "doc_id long, key double")
    expected = sorted(range(3000), key=lambda i: (-keys[i], i))
    for k in (0, 1, 500, 1700, 3000):
        assert {r.doc_id for r in resampling._largest(table, k).collect()} == set(expected[:k])
