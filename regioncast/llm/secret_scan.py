"""Credentials in text: rules for known forms, and a character model for strings that look random.

The rules find assignments to names such as ``password``, access keys and long hexadecimal strings.
For all other long strings two character Markov models are compared, one of random strings and one of
ordinary words and identifiers; a string whose log-likelihood ratio favours the random model clearly is
reported too.  Both models are trained on a sample of the documents, labelled by the rules: the secrets
they find are random strings, long words elsewhere are ordinary ones.

Everything runs as DataFrame functions.  The models are one table of 65 x 65 transition weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast.llm.matches import SPAN, count_kind, free_name, span_list, spans
from regioncast.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
)
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
#: Strings that the character models judge, and the ordinary words they learn from.
STRING = r"[A-Za-z0-9+/_=-]{20,}+"
WORD = r"[A-Za-z0-9_-]{8,}+"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: Documents from which the character models are trained, at most about so many.
TRAINING_DOCUMENTS = 5_000
#: Mean log-likelihood ratio a character from which a string counts as random.
MIN_MEAN_RATIO = 1.0

_STATES = len(ALPHABET) + 1
#: Weight, in transitions, of overall character counts in the model of ordinary words.
_BACKOFF = 5


def _base_spans(text: Column) -> Column:
    """Spans of the rules; matches with too short a value are dropped and not tried again."""
    value = lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= 6
    return F.concat(F.filter(spans(text, ASSIGN, 0), value), spans(text, ACCESS, 1, "AKIA"), spans(text, HEX, 2))


def _states(value: Column) -> Column:
    """The characters of a string as states of the models; all others share the last state."""
    return F.transform(
        F.split(value, ""),
        lambda c: F.coalesce(F.nullif(F.instr(F.lit(ALPHABET), c), F.lit(0)), F.lit(_STATES)) - 1,
    )


def train_character_models(docs: DataFrame) -> list[float]:
    """Log-likelihood ratio (random over ordinary) of each transition, row by row.

    With few or no secrets in the sample, smoothing leaves the random model uniform.
    """
    share = min(1.0, TRAINING_DOCUMENTS / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    text = F.coalesce("text", F.lit(""))
    labelled = sample.select(
        F.transform(_base_spans(text), lambda s: F.regexp_replace(s["value"], r"^.*[:=\s\"']", "")).alias("random"),
        F.regexp_extract_all(F.regexp_replace(text, "|".join((ASSIGN, ACCESS, HEX)), " "), F.lit(WORD), F.lit(0)).alias("ordinary"),
    )
    strings = labelled.select(F.explode("random").alias("value"), F.lit(1).alias("random")).union(
        labelled.select(F.explode("ordinary").alias("value"), F.lit(0).alias("random"))
    )
    states = strings.select("random", _states(F.col("value")).alias("s"))
    steps = states.select(
        "random",
        F.explode(
            F.zip_with(F.slice("s", F.lit(1), F.size("s") - 1), F.slice("s", F.lit(2), F.size("s")), lambda a, b: a * _STATES + b)
        ).alias("step"),
    )
    counts = [[0] * (_STATES * _STATES) for _ in range(2)]
    for row in steps.groupBy("random", "step").count().collect():  # at most 2 x 65 x 65 rows
        counts[row["random"]][row["step"]] = row["count"]
    # characters that ordinary words hardly ever hold stay unlikely after any other character
    overall = [1 + sum(counts[0][b::_STATES]) for b in range(_STATES)]
    ratio = []
    for a in range(_STATES):
        ordinary, random = (c[a * _STATES : (a + 1) * _STATES] for c in counts)
        # a random string takes any character next; what the sample's secrets prefer counts for half
        seen, total = sum(random) + _STATES, sum(ordinary) + _BACKOFF
        for b in range(_STATES):
            likely = 0.5 / _STATES + 0.5 * (random[b] + 1) / seen
            ratio.append(math.log(likely) - math.log((ordinary[b] + _BACKOFF * overall[b] / sum(overall)) / total))
    return ratio


def _mean_ratio(value: Column, ratio: Column) -> Column:
    states = _states(value)
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))
    step = lambda at, s: F.struct(
        s.alias("last"),
        (at["sum"] + F.when(at["last"] < 0, 0.0).otherwise(F.get(ratio, at["last"] * _STATES + s))).alias("sum"),
    )
    return F.aggregate(states, start, step, lambda at: at["sum"]) / (F.length(value) - 1)


def find_secrets(docs: DataFrame, ratio: list[float]) -> DataFrame:
    """``docs`` with ``secrets``: array of (start, end, kind, value), kind as a position in KINDS.

    The new column comes last; where the input has one of its name, it gets an underscore more.
    Needs a column text; null counts as empty.  Positions are code points, ends exclusive.  Spans of
    the character models never overlap those of the rules.
    """
    text = F.coalesce("text", F.lit(""))
    table = F.split(F.lit(",".join(f"{r:.5f}" for r in ratio)), ",").cast("array<double>")
    name = free_name(docs, "secrets")
    found = docs.withColumn(name, _base_spans(text))
    free = lambda s: ~F.exists(name, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    unknown = F.filter(
        F.filter(spans(text, STRING, 3), free), lambda s: _mean_ratio(s["value"], table) >= MIN_MEAN_RATIO
    )
    return found.withColumn(name, F.concat(name, unknown).cast(SPAN))


def masked(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span of ``secrets`` replaced by ``mask``; overlapping spans are one."""
    order = F.array_sort(F.transform(secrets, lambda s: F.struct(s["start"], s["end"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def add(state: Column, s: Column) -> Column:
        between = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when((s["start"] < state["at"]), state["text"]).otherwise(F.concat(state["text"], between, F.lit(mask))).alias("text"),
        )

    rest = lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.aggregate(order, start, add, rest)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each row of ``documents``: counts by kind, their positions, and a digest of the rules' spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_character_models(docs)).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id",
        *(count_kind(F.col("secrets"), k).alias(f"n_{name}") for k, name in enumerate(KINDS)),
        F.sha2(span_list(base, KINDS), 256).alias("base_sha256"),
        span_list(F.col("secrets"), KINDS).alias("spans"),
    )
