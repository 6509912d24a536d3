"""The chain from raw documents to sequences.  All texts, insults and credentials are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.conftest import word_list

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, secrets string"
SECRET = "password = hunter2hunter2"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents with every sixth toxic, and a copy, a near copy, a leak, a secret, a null and an empty text."""
    rng = random.Random(4)
    texts = {}
    for i in range(300):
        own = word_list(rng, rng.randint(20, 120))
        if i % 6 == 0:
            own[rng.randrange(len(own))] = "grobian"
        texts[i] = " ".join(own)
    item = " ".join(word_list(rng, 20))
    near = word_list(rng, 200)
    texts |= {
        1000: texts[1], 1001: " ".join(near), 1002: " ".join([*near[:-1], "changed"]),
        1003: f"{' '.join(word_list(rng, 50))} {item} {' '.join(word_list(rng, 50))}",
        1004: f"{' '.join(word_list(rng, 30))} {SECRET} {' '.join(word_list(rng, 30))}", 1005: None, 1006: "",
    }
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, None, None, None if t is None else len(t), f"own {i}") for i, t in texts.items()]
    labels = [(i, None, int(i % 6 == 0)) for i in range(300)]
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_each_stage_takes_what_it_should(spark, tables):
    folder, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    removed = {"toxicity": {i for i in range(300) if i % 6 == 0}, "near_duplicates": {1000, 1002}, "benchmark_decontamination": {1003}}
    left = set(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        rows = {r.doc_id: r for r in docs.collect()}
        left -= removed.get(name, set())
        assert set(rows) == left and docs.count() == len(left), name
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    for i, row in rows.items():
        masked = texts[i].replace(SECRET, "[secret]") if texts[i] else texts[i]
        assert (row.text or "") == (masked or "") and row.secrets == f"own {i}"
        assert row.n_chars == (None if masked is None else len(masked))


def test_all_stages_in_one_run(spark, tables):
    folder, texts = tables
    pieces = corpus_pipeline.run(spark, folder).collect()
    gone = {i for i in range(300) if i % 6 == 0} | {1000, 1002, 1003}
    assert sorted(p.doc_id for p in pieces) == sorted(set(texts) - gone)
    assert {p.length for p in pieces if p.doc_id in (1005, 1006)} == {1}
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for placed in sequences.values():
        ends = [a + n for a, n in sorted(placed)]
        assert [a for a, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_no_documents(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables[0]}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
