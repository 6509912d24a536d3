"""Personal data in text: patterns propose spans, checksums confirm them, context adjusts their score.

E-mail and IP addresses, payment cards (Luhn checksum) and phone numbers are always reported when
their form is right.  Bank account numbers (IBAN, remainder 97 of the digits) are reported when their
checksum holds.  Words near a span that name its kind raise its score, words that speak of examples,
versions or orders lower it; callers can filter by the score.

Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast.llm.matches import SPAN, count_kind, free_name, span_list, spans
from regioncast.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "iban")
#: An address starts at the start of its run of characters, or where the match before it ended.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: The start of an account number, and as its group all that may belong to it, with the letter that may follow.
IBAN = r"\b(?=([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+\w?))[A-Z]{2}[0-9]{2}"
#: Code points before a span in which context words count.
CONTEXT = 48
#: Words that name a kind, in the order of KINDS.
NAMING = (
    r"(?i)\b(?:e-?mail|contact|write|address)\b",
    r"(?i)\b(?:ip|host|server|client|login)\b",
    r"(?i)\b(?:card|visa|mastercard|credit|debit|payment)\b",
    r"(?i)\b(?:phone|tel|telephone|call|mobile|fax)\b",
    r"(?i)\b(?:iban|account|bank|transfer)\b",
)
OTHERWISE = r"(?i)\b(?:example|sample|version|order|invoice|isbn|test)\b"
#: Score of each kind without context, in the order of KINDS: higher where a checksum confirms it.
SCORES = (0.8, 0.5, 0.8, 0.6, 0.9)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _remainder_97(value: Column) -> Column:
    """Remainder of an account number's digits, with letters as 10 to 35 and the first four characters last."""
    plain = F.replace(value, F.lit(" "))
    moved = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))
    code = lambda c: F.when(F.ascii(c) < 58, F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    step = lambda r, c: (r * F.when(F.ascii(c) < 58, 10).otherwise(100) + code(c)) % 97
    return F.aggregate(F.split(moved, ""), F.lit(0), step)


def _accounts(text: Column) -> Column:
    """Account numbers: from each start the longest run of whole words whose checksum holds, none inside another."""
    def longest(found: Column) -> Column:
        def ends(n: Column) -> Column:
            value = F.substring(found["run"], F.lit(1), n)
            whole = ~F.substring(found["run"], n + 1, F.lit(1)).rlike(r"\w") & F.length(F.replace(value, F.lit(" "))).between(15, 34)
            return F.when(whole & value.rlike("[A-Z0-9]$"), _remainder_97(value) == 1).otherwise(False)

        size = F.array_max(F.filter(F.sequence(F.lit(15), F.greatest(F.length(found["run"]), F.lit(15))), ends))
        start, value = found["span"]["start"], F.substring(found["run"], F.lit(1), size)
        return F.struct(start.alias("start"), (start + size).alias("end"), F.lit(4).alias("kind"), value.alias("value"))

    runs = F.regexp_extract_all(text, F.lit(IBAN), F.lit(1))
    found = F.transform(F.arrays_zip(spans(text, IBAN, 4).alias("span"), runs.alias("run")), longest)

    def add(kept: Column, one: Column) -> Column:
        return F.when(F.coalesce(F.try_element_at(kept, F.lit(-1))["end"], F.lit(0)) <= one["start"], F.concat(kept, F.array(one))).otherwise(kept)

    return F.aggregate(F.filter(found, lambda s: s["end"].isNotNull()), F.array().cast(SPAN), add)


def _proposed(text: Column) -> Column:
    """Spans of all kinds whose form and checksum hold."""
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
    return F.concat(
        spans(text, EMAIL, 0, "@"),
        F.filter(spans(text, IP, 1, "."), lambda s: s["value"].rlike(rf"^{part}(?:\.{part}){{3}}$")),
        F.filter(
            spans(text, CARD, 2),
            lambda s: (F.length(_digits(s["value"])) <= 19) & F.call_function("luhn_check", _digits(s["value"])),
        ),
        F.filter(spans(text, PHONE, 3, "+"), lambda s: F.length(_digits(s["value"])).between(9, 15)),
        _accounts(text),
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``personal``: array of (start, end, kind, value, score), kind as a position in KINDS.

    The new column comes last; where the input has one of its name, it gets an underscore more.
    Needs a column text; null counts as empty.  Positions are code points, ends exclusive.
    """
    text = F.coalesce("text", F.lit(""))
    naming, scores = F.array(*map(F.lit, NAMING)), F.array(*map(F.lit, SCORES))

    def scored(s: Column) -> Column:
        begin = F.greatest(s["start"] - CONTEXT, F.lit(0))
        before = F.substring(text, begin + 1, s["start"] - begin)
        named = F.when(F.regexp_like(before, F.get(naming, s["kind"])), 0.1).otherwise(0.0)
        other = F.when(before.rlike(OTHERWISE), 0.3).otherwise(0.0)
        return F.struct(s["start"], s["end"], s["kind"], s["value"], (F.get(scores, s["kind"]) + named - other).alias("score"))

    name = free_name(docs, "personal")
    return docs.withColumn(name, _proposed(text)).withColumn(name, F.transform(name, scored))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each row of ``documents``: counts by kind, positions, highest score, and a digest."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "personal")
    base = F.filter("personal", lambda s: s["kind"] < 4)
    return found.select(
        "doc_id",
        *(count_kind(F.col("personal"), k).alias(f"n_{name}") for k, name in enumerate(KINDS)),
        F.sha2(span_list(base, KINDS), 256).alias("base_sha256"),
        span_list(F.col("personal"), KINDS).alias("spans"),
        F.array_max(F.transform("personal", lambda s: s["score"])).alias("max_score"),
    )
