"""Small tables of documents; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, member string, shingle int, pivot int"


def word_list(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 5))) for _ in range(n)]


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int, str | None]]:
    """Copies, near copies, a shared passage, very short, empty, null and very long texts."""
    rng = random.Random(5)
    base = word_list(rng, 300)
    near = []
    for _ in range(6):
        own = list(base)
        for _ in range(rng.choice([1, 3, 6, 12])):
            own[rng.randrange(len(own))] = "changed"
        near.append(" ".join(own))
    passage = " ".join(word_list(rng, 60))
    shared = [f"{' '.join(word_list(rng, 80))}\n{passage}\t{' '.join(word_list(rng, 5))}" for _ in range(5)]
    texts = [
        None, "", "  \n\t", "one", "One", "one two three", "éè 字 \U0001f600 x",
        " ".join(base), " ".join(base).upper(), *near, *shared,
        " ".join(word_list(rng, 40_000)), "x" * 200_000, None, "", " ".join(base),
    ]
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts with nulls in all other columns, some of which have names that the operators use too."""
    return spark.createDataFrame([(i, t, None, None, None, None, None, None) for i, t in odd_texts], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
