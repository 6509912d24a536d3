"""Toxic spans and document scores by a linear-chain conditional random field.

Labels say whether a document is toxic, not which of its words are.  Training therefore goes in steps,
all on a bounded sample of labelled documents:

1. Words are counted in toxic and in clean documents, each group of near copies once.  Their log odds
   give every word a grade of evidence; words without evidence have grade 0.
2. Tokens are labelled toxic where a toxic document holds a word of the highest grades.  From them a
   chain with two states (clean, toxic) learns a weight for each grade in each state and for each step
   between states, by gradient ascent on the conditional likelihood.
3. Forward-backward marginals of all graded tokens are summed up for each document, and a logistic
   curve from that sum to the document's label gives the score.

Runs of words without evidence are one precomputed step each, so long texts cost little.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast.llm.text import SIGNS, text_slices, hash_words, word_spans
from regioncast.sources.tables import read_table

#: Labelled documents that training reads, at most.
TRAINING_DOCUMENTS = 10_000
#: Words with evidence that the model keeps, at most.
LEXICON_WORDS = 4096
#: Lower bounds of the grades 1, 2, ... in log odds; words below the first have grade 0.
GRADES = (1.5, 2.5, 3.5)
MIN_GROUPS = 8
THRESHOLD = 0.3


@dataclass
class ToxicityModel:
    """Lexicon (sorted word hashes and their grades), chain weights and the curve to a score."""

    words: np.ndarray
    grades: np.ndarray
    emit: np.ndarray
    step: np.ndarray
    curve: tuple[float, float]


def _graded(words: np.ndarray, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words with evidence, and their grades."""
    if not len(model.words) or not len(words):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    at = np.minimum(np.searchsorted(model.words, words), len(model.words) - 1)
    found = np.flatnonzero(model.words[at] == words)
    return found, model.grades[at[found]]


def _run(plain: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A run of ``n`` words without evidence: ``plain`` to that power, and for each of the four steps between states
    the sum of all products in which that step alone is taken at one place.  Both are on the same scale."""
    blocks = np.zeros((4, 4, 4))
    blocks[:, :2, :2] = blocks[:, 2:, 2:] = plain
    blocks[range(4), [0, 0, 1, 1], [2, 3, 2, 3]] = plain.ravel()
    out = np.tile(np.eye(4), (4, 1, 1))
    while n:
        if n & 1:
            out = out @ blocks
            out /= out[0, :2, :2].max()
        blocks = blocks @ blocks
        blocks /= blocks[0, :2, :2].max()
        n >>= 1
    return out[0, :2, :2], out[:, :2, 2:]


def marginals(
    places: np.ndarray, grades: np.ndarray, n: int, emit: np.ndarray, step: np.ndarray, runs: dict | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """For each graded token its probabilities of both states, and how often each step between states is expected in
    the whole text of ``n`` words.  ``runs`` keeps what runs of words without evidence amount to under one model."""
    move, weight = np.exp(step), np.exp(emit)
    gaps = (np.diff(np.concatenate(([-1], places, [n]))) - 1).tolist()
    runs = {} if runs is None else runs
    for gap in {*gaps} - runs.keys():
        runs[gap] = _run(move * weight[:, 0], gap)
    forward = np.ones((len(places) + 1, 2))  # before each run
    for i, grade in enumerate(grades):
        state = forward[i] @ runs[gaps[i]][0] @ move * weight[:, grade]
        forward[i + 1] = state / state.sum()
    backward = np.empty((len(places), 2))
    steps = np.zeros((2, 2))
    after = np.ones(2)
    for i in range(len(places), -1, -1):
        power, single = runs[gaps[i]]
        through = power @ after
        steps += (np.einsum("a,kab,b->k", forward[i], single, after) / (forward[i] @ through)).reshape(2, 2)
        if i:
            backward[i - 1] = through / through.sum()
            weighted = weight[:, grades[i - 1]] * backward[i - 1]
            joint = (forward[i - 1] @ runs[gaps[i - 1]][0])[:, None] * move * weighted
            steps += joint / joint.sum()
            after = move @ weighted
    both = forward[1:] * backward
    return both / both.sum(axis=1, keepdims=True), steps


def gradient(
    places: np.ndarray, grades: np.ndarray, n: int, labels: np.ndarray, emit: np.ndarray, step: np.ndarray,
    runs: dict | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the log-likelihood of one text's ``labels`` (1 toxic) of its graded tokens, all other words being
    clean, by the weights of grades and of steps.  A text starts as if after a clean word."""
    both, steps = marginals(places, grades, n, emit, step, runs)
    d_emit = np.zeros_like(emit)
    np.add.at(d_emit.T, grades, np.eye(2)[labels] - both)
    toxic = places[labels == 1]
    inside = int((np.diff(toxic) == 1).sum())
    into, out = len(toxic) - inside, int((toxic < n - 1).sum()) - inside
    return d_emit, np.array([[n - into - out - inside, into], [out, inside]]) - steps


def _train_chain(documents: list[tuple[np.ndarray, np.ndarray, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Weights that make the labels of texts with evidence likely, by steps that grow while a weight's gradient keeps
    its sign.  Words without evidence have fixed weights."""
    grades = len(GRADES) + 1
    weights = np.zeros((2, grades + 2))
    weights[1, 0] = -4.0
    total = max(1, sum(len(d[0]) for d in documents))
    rate, last = np.full_like(weights, 0.1), np.zeros_like(weights)
    for _ in range(60):
        slope, runs = -0.01 * weights * total, {}
        for places, found, n, toxic in documents:
            labels = ((found >= grades - 2) & bool(toxic)).astype(int)
            slope += np.hstack(gradient(places, found, n, labels, weights[:, :grades], weights[:, grades:], runs))
        slope[:, 0] = 0
        rate = np.clip(rate * np.where(slope * last < 0, 0.5, 1.2), 1e-6, 1.0)
        weights, last = weights + rate * np.sign(slope), slope
    return weights[:, :grades], weights[:, grades:]


def _fit_curve(sums: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on one feature, by Newton's method with a little shrinkage."""
    x = np.stack((np.ones_like(sums), sums), axis=1)
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 0.1
        w += np.linalg.solve(hessian, x.T @ (toxic - p) - 0.1 * w)
    return float(w[0]), float(max(w[1], 0.0))


def _evidence(probability: np.ndarray) -> float:
    """One figure for a document: its expected number of toxic words, with falling returns."""
    return float(np.log1p(probability.sum()))


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(copies, word, toxic) for each distinct word; near copies mostly share their smallest word pair."""
    for batch in batches:
        toxic = batch.column("toxic")
        for row, rows, data, offsets in text_slices(batch.column("text")):
            words, at = hash_words(data, offsets, True, SIGNS)
            for k in range(rows):
                own = words[at[k] : at[k + 1]]
                if len(own):
                    group = (own + np.roll(own, 1) * np.uint64(3)).min()
                    own = np.unique(own).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), group).view(np.int64)), pa.array(own), pa.array([toxic[row + k].as_py()] * len(own), pa.int32())],
                        names=["copies", "word", "toxic"],
                    )


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from documents (doc_id, text) and labels (doc_id, toxic 0/1; null is skipped).

    Of the labels at most TRAINING_DOCUMENTS are used, chosen by a hash of doc_id.  Without any toxic
    label every text scores near zero.
    """
    chosen = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    counted = sample.mapInArrow(_word_rows, "copies long, word long, toxic int").distinct()
    groups = counted.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    toxic_share = chosen.agg(F.avg("toxic")).first()[0] or 0.0
    prior = np.log((toxic_share + 1e-3) / (1 - toxic_share + 1e-3))
    odds = F.log((F.col("bad") + 0.5) / (F.col("good") + 0.5)) - F.lit(float(prior))
    lexicon = (
        groups.where(F.col("bad") >= MIN_GROUPS).withColumn("odds", odds).where(F.col("odds") >= GRADES[0])
        .orderBy(F.desc("bad"), "word").limit(LEXICON_WORDS).select("word", "odds").collect()
    )
    words = np.array([r[0] for r in lexicon], dtype=np.int64).view(np.uint64)
    order = np.argsort(words)
    grades = np.searchsorted(GRADES, np.array([r[1] for r in lexicon]), side="right")[order]
    model = ToxicityModel(words[order], grades, np.zeros((2, len(GRADES) + 1)), np.zeros((2, 2)), (0.0, 0.0))

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, rows, data, offsets in text_slices(batch.column("text")):
                found, at = hash_words(data, offsets, True, SIGNS)
                own = [_graded(found[a:b], model) for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("toxic").slice(row, rows),
                        pa.array(np.diff(at), pa.int64()),
                        pa.array([o[0] for o in own], pa.list_(pa.int64())),
                        pa.array([o[1] for o in own], pa.list_(pa.int64())),
                    ],
                    names=["toxic", "n", "places", "grades"],
                )

    rows = sample.mapInArrow(graded, "toxic int, n long, places array<long>, grades array<long>").collect()
    documents = [(np.array(r.places, dtype=int), np.array(r.grades, dtype=int), r.n, r.toxic) for r in rows]
    some = [d for d in documents if len(d[0])]
    model.emit, model.step = _train_chain(some)
    sums = [_evidence(marginals(p, g, n, model.emit, model.step)[0][:, 1]) if len(p) else 0.0 for p, g, n, _ in documents]
    if documents:
        model.curve = _fit_curve(np.array(sums), np.array([d[3] for d in documents], dtype=float))
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, spans): the probability of being toxic, and the toxic words' offsets.

    ``docs`` needs doc_id and text; other columns are ignored.  Spans are (start, end exclusive) in code
    points.  A null or empty text scores as one without evidence.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, rows, data, offsets in text_slices(batch.column("text")):
                words, at = hash_words(data, offsets, True, SIGNS)
                scores, spans = [], []
                for k in range(rows):
                    places, grades = _graded(words[at[k] : at[k + 1]], model)
                    found, evidence = [], 0.0
                    if len(places):
                        toxic = marginals(places, grades, int(at[k + 1] - at[k]), model.emit, model.step)[0][:, 1]
                        evidence = _evidence(toxic)
                        own = word_spans(data[offsets[k] : offsets[k + 1]], SIGNS)
                        found = [{"start": int(a), "end": int(b)} for a, b in own[places[toxic >= 0.5]]]
                    spans.append(found)
                    scores.append(1 / (1 + np.exp(-(model.curve[0] + model.curve[1] * evidence))))
                span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, rows), pa.array(scores, pa.float64()), pa.array(spans, span)],
                    names=["doc_id", "score", "spans"],
                )

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double, spans array<struct<start:int,end:int>>")


def held_out(doc_id: str = "doc_id"):
    """Rows whose labels training never sees: a quarter of all ids, by checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each row of ``documents``, learned from those rows of ``labels`` that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans"
    )
