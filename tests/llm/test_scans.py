"""Secrets, personal data and toxicity.  All credentials, numbers and addresses are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from regioncast.llm import matches, personal_data, secret_scan, toxicity

RANDOM = "q7Zk2XvP9mLw4RtB8nYc3JhD6sGf1A"


@pytest.fixture(scope="module")
def ratio(spark):
    rng = random.Random(2)
    words = ["government", "configuration", "understanding", "customer_identifier", "international", "availability"]
    rows = [(i, " ".join(rng.choices(words, k=60)) + f' token = "{rng.getrandbits(160):040x}"') for i in range(40)]
    return secret_scan.train_character_models(spark.createDataFrame(rows, "doc_id long, text string"))


def found(spark, text, ratio):
    docs = spark.createDataFrame([(1, text, None)], "doc_id long, text string, kind string")
    row = secret_scan.find_secrets(docs, ratio).first()
    return [(secret_scan.KINDS[s.kind], s.start, s.end) for s in row.secrets]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (None, []), ("", []), ("password: abc", []), ("PassWord = 'abcdef'", [("assign", 0, 18)]),
        ("字\U0001f600 api_key:abcdef", [("assign", 3, 17)]),
        # a match with too short a value is dropped, and its text is not searched again
        ("token=token:abcdefgh", []), ("AKIA" + "B" * 16, [("access", 0, 20)]), ("AKIA" + "B" * 15, []),
        ("f" * 24, [("hex", 0, 24)]), ("f" * 19, []), (f"see {RANDOM} there", [("random", 4, 34)]),
        ("the customer_configuration_identifier is unavailable", []),
    ],
)
def test_secrets(spark, ratio, text, expected):
    assert found(spark, text, ratio) == expected


def test_long_texts_and_empty_tables(spark, ratio):
    long = " ".join(["x@" * 50_000, "1" * 100_000, "1." * 50_000, "a" * 100_000, "+" + "(" * 100_000, "A1 " * 50_000])
    docs = spark.createDataFrame([(1, long)], "doc_id long, text string")
    assert secret_scan.find_secrets(docs, ratio).select("secrets").count() == 1
    assert personal_data.find_personal_data(docs).first() is not None
    none = docs.limit(0)
    assert secret_scan.find_secrets(none, secret_scan.train_character_models(none)).count() == 0
    assert personal_data.find_personal_data(none).count() == 0


def test_many_matches_in_one_text(spark):
    """Positions stay right where matches fill several blocks, the last one exactly, partly or not at all."""
    for n in (1, matches.BLOCK, matches.BLOCK + 1, 3 * matches.BLOCK, 1000):
        text = "".join(f"{'é' * (i % 3)}ab{i} " for i in range(n))
        row = spark.createDataFrame([(text,)], "text string").select(matches.spans(F.col("text"), "ab[0-9]+", 2).alias("s")).first()
        expected = [(m.start(), m.end(), 2, m.group()) for m in re.finditer("ab[0-9]+", text)]
        assert [tuple(s) for s in row.s] == expected and len(expected) == n


def test_masked_text(spark, ratio):
    docs = spark.createDataFrame([(1, f"a password=abcdefgh b {RANDOM}")], "doc_id long, text string")
    rows = secret_scan.find_secrets(docs, ratio)
    assert rows.select(secret_scan.masked(rows.text, rows.secrets)).first()[0] == "a [secret] b [secret]"


def test_columns_of_the_same_names_stay(spark, ratio):
    docs = spark.createDataFrame([("password=abcdefgh a@b.cd", "own", "too")], "text string, secrets string, Personal string")
    row = personal_data.find_personal_data(secret_scan.find_secrets(docs, ratio)).first()
    assert (row.secrets, row.Personal) == ("own", "too")
    assert [(s.start, s.end) for s in row.secrets_] == [(0, 17)] and [(s.start, s.end) for s in row.personal_] == [(18, 24)]


def runs_of(pattern, text, holds):
    """Spans of all leftmost matches that hold, by the plain rule of each kind."""
    return [m.span() for m in re.finditer(pattern, text) if holds(m)]


def luhn(value):
    digits = [int(c) for c in value if c.isdigit()]
    return (sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])) % 10 == 0


def test_rules_against_plain_patterns(spark, ratio):
    """Random texts of the characters that matter to the rules."""
    def digits(m):
        return sum(c.isdigit() for c in m[0])

    personal = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m[0].split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= digits(m) <= 19 and luhn(m[0])),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= digits(m) <= 15),
    }
    secrets = {
        "assign": (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    rng = random.Random(6)
    words = ["password", "Token", "apikey", "AKIA", "=", ": ", "'", " ", "@", ".", "-", "+", "(", "é", "\n", "abc", "XY7", "4111", "1", "25", "0", "7ab2"]
    texts = ["".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = personal_data.find_personal_data(secret_scan.find_secrets(docs, ratio)).collect()
    for row in rows:
        for kinds, spans, rules in ((personal_data.KINDS, row.personal, personal), (secret_scan.KINDS, row.secrets, secrets)):
            for kind, (pattern, holds) in rules.items():
                assert [(s.start, s.end) for s in spans if kinds[s.kind] == kind] == runs_of(pattern, row.text, holds), (kind, row.text)
    assert sum(len(r.personal) + len(r.secrets) for r in rows) > 100


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (None, []), ("a@b.c_x@d.e a@b", [("email", 0, 5), ("email", 5, 11)]), ("1.2.3.4.5.6.7.8", [("ip", 0, 7), ("ip", 8, 15)]),
        ("1.2.3.256", []), ("4111 1111 1111 1111", [("card", 0, 19)]), ("4111 1111 1111 1112", []),
        ("+1 (377) 555-0271", [("phone", 0, 17)]), ("+123", []), ("GB82 WEST 1234 5698 7654 32", [("iban", 0, 27)]),
        ("GB83 WEST 1234 5698 7654 32", []),
        ("GB82 WEST 1234 5698 7654 32 Please pay", [("iban", 0, 27)]), ("DE89370400440532013000 Bank", [("iban", 0, 22)]),
        ("DE89370400440532013000x", []), ("é GB82 WEST 1234 5698 7654 32 DE89370400440532013000.", [("iban", 2, 29), ("iban", 30, 52)]),
    ],
)
def test_personal_data(spark, text, expected):
    docs = spark.createDataFrame([(1, text, None)], "doc_id long, text string, value int")
    spans = personal_data.find_personal_data(docs).first().personal
    assert [(personal_data.KINDS[s.kind], s.start, s.end) for s in spans] == expected


def test_context_changes_the_score(spark):
    texts = ["server 10.0.0.1", "at 10.0.0.1", "version 10.0.0.1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = [r.personal[0].score for r in personal_data.find_personal_data(docs).orderBy("doc_id").collect()]
    assert scores[0] > scores[1] > scores[2]


def test_toxicity_on_held_out_rows(spark):
    """Invented insults are learned from three quarters of the rows and found in the others."""
    rng = random.Random(8)
    plain = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(600):
        own = rng.choices(plain, k=rng.randint(5, 120))
        if toxic := i % 5 == 0:
            own[rng.randrange(len(own))] = rng.choice(["Grobian!", "é grobian", "lumpbag"])
        rows.append((i, " ".join(own), int(toxic), None))
    rows += [(1000, None, 0, None), (1001, "", None, None), (1002, "w1 " * 60_000 + "lumpbag", 1, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double")
    model = toxicity.train(table.drop("toxic"), table.select("doc_id", "toxic").where(~toxicity.held_out()))
    scored = {r.doc_id: r for r in toxicity.score(table, model).collect()}
    assert len(scored) == len(rows)
    wrong = [r[0] for r in rows if (scored[r[0]].score >= toxicity.THRESHOLD) != bool(r[2])]
    assert wrong == []
    text = rows[0][1]
    assert {text[s.start : s.end].lower() for s in scored[0].spans} <= {"grobian", "lumpbag"} and scored[0].spans
    nothing = toxicity.train(table.limit(0), table.limit(0))
    assert all(r.score < 0.6 and r.spans == [] for r in toxicity.score(table, nothing).collect())


def test_toxicity_gradient_and_marginals_match_all_taggings():
    """Sums over every tagging of short texts, in which words without evidence stand alone and in runs."""
    rng = np.random.default_rng(3)
    for places, n in [([2, 3, 7], 10), ([0], 4), ([1, 2, 3], 4), ([5], 6)]:
        places = np.array(places)
        grades = rng.integers(1, 4, len(places))
        labels = rng.integers(0, 2, len(places))
        emit, step = rng.normal(size=(2, 4)), rng.normal(size=(2, 2))
        words, tags = np.zeros(n, dtype=int), np.zeros(n, dtype=int)
        words[places], tags[places] = grades, labels

        def weight(tagging, emit, step, start):
            return np.exp(emit[tagging, words].sum() + step[np.concatenate(([start], tagging[:-1])), tagging].sum())

        def likelihood(emit, step):
            every = sum(weight(np.array(t), emit, step, s) for t in itertools.product((0, 1), repeat=n) for s in (0, 1))
            return np.log(weight(tags, emit, step, 0) / every)

        found = np.hstack(toxicity.gradient(places, grades, n, labels, emit, step))
        both = np.hstack((emit, step))
        for at in np.ndindex(both.shape):
            if at[1]:  # words without evidence have fixed weights
                up, down = both.copy(), both.copy()
                up[at] += 1e-5
                down[at] -= 1e-5
                slope = (likelihood(up[:, :4], up[:, 4:]) - likelihood(down[:, :4], down[:, 4:])) / 2e-5
                assert found[at] == pytest.approx(slope, abs=1e-6)
        every = [(np.array(t), s) for t in itertools.product((0, 1), repeat=n) for s in (0, 1)]
        weights = np.array([weight(t, emit, step, s) for t, s in every])
        toxic = [weights[[t[p] == 1 for t, _ in every]].sum() / weights.sum() for p in places]
        assert toxicity.marginals(places, grades, n, emit, step)[0][:, 1] == pytest.approx(toxic)
