"""Repair of conversations whose turns got lost, blank, repeated, cut off or mislabelled.

A sound conversation may open with a system turn and then alternates between user and assistant, ending with the
assistant.  The cheapest edits that give such a conversation are found by iterative-deepening A*: a depth-first
search in the order of the edits' letters, cut off where the cost so far and the least cost of the turns ahead
exceed a bound that rises from search to search.  States that failed are remembered with the budget they had.
The first path that arrives is the cheapest one, and among equals the first in order.

The search sees one letter a turn.  A long conversation is searched in blocks from its end: what the turns after a
block cost from each state of the alternation is the price of leaving the block in that state.  Texts are shuffled
once, to the lines that keep them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regioncast.llm.staging import Staging

#: Consecutive turns whose letters are gathered first, so that no task holds a long conversation's rows.
TURNS_A_PART = 1024
#: Letters searched at a time.
BLOCK = 8

#: Costs of the edits: delete, insert, keep, give another role; a turn that stays cut off costs one more.
DELETE, INSERT, KEEP, REROLE, CUT_OFF = 3, 2, 0, 2, 1

#: Letters of turns by role (system, user, assistant, other): sound, cut off, to be deleted.
SOUND, CUT, DOOMED = "suao", "SUAO", "1234"

# States of the alternation: nothing yet, and after a system, user or assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The role that must follow in each state, and the state then reached.
_NEXT = (("u", _USER), ("u", _USER), ("a", _ASSISTANT), ("u", _USER))
#: Turns that a conversation which stops in each state still needs.
_ENDINGS = ("", "IuIa", "Ia", "")


@lru_cache(maxsize=1 << 16)
def _search(turns: str, state: int, prices: tuple[int, ...]) -> tuple[int, tuple[str, ...], int]:
    """(cost, edits of each turn, last state) of the cheapest way through a block.

    ``prices`` are those of leaving it in each state, the lowest being 0.
    """
    n = len(turns)
    ahead = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        ahead[i] = ahead[i + 1] + (DELETE if turns[i] in DOOMED else CUT_OFF if turns[i] in CUT else 0)
    failed: dict[tuple[int, int], int] = {}
    path: list[tuple[int, str]] = []
    beyond: list[int] = []

    def edits(at: int, state: int) -> Iterator[tuple[int, str, int, int]]:
        """(cost, edit, next turn, next state) in the order of the edits' letters."""
        role, follows = _NEXT[state]
        yield DELETE, "D", at + 1, state
        yield INSERT, "I" + role, at, follows
        if turns[at] not in DOOMED:
            extra = CUT_OFF if turns[at] in CUT else 0
            if turns[at].lower() == role:
                yield KEEP + extra, "K", at + 1, follows
            elif turns[at].lower() == "s" and state == _START:
                yield KEEP + extra, "K", at + 1, _SYSTEM
            yield REROLE + extra, "R" + role, at + 1, follows

    def descend(at: int, state: int, budget: int) -> int | None:
        """The state in which the block is left within ``budget``, or None."""
        least = ahead[at] if at < n else prices[state]
        if least > budget:
            beyond.append(least - budget)
            return None
        if at == n:
            return state
        if failed.get((at, state), -1) >= budget:
            return None
        for cost, edit, following, then in edits(at, state):
            path.append((at, edit))
            last = descend(following, then, budget - cost)
            if last is not None:
                return last
            path.pop()
        failed[at, state] = budget
        return None

    bound = ahead[0]
    while (last := descend(0, state, bound)) is None:
        bound += min(beyond)
        beyond.clear()
    found = [""] * n
    for at, edit in path:
        found[at] += edit
    return bound, tuple(found), last


def cheapest_edits(turns: str) -> tuple[int, list[str]]:
    """(cost, edits of each turn) that repair a conversation of lettered turns.

    Edits are D(elete), I(nsert), K(eep) and R(erole), the second and last followed by the first letter of the new
    role.  Inserted turns belong to the turn after them, and those at the end to the last one.
    """
    prices, blocks = tuple(INSERT * len(e) // 2 for e in _ENDINGS), range(0, len(turns), BLOCK)
    exits = [prices]
    for start in reversed(blocks[1:]):
        prices = tuple(_search(turns[start : start + BLOCK], s, _relative(prices))[0] + min(prices) for s in range(4))
        exits.append(prices)
    state, found = _START, []
    for start in blocks:
        _, edits, state = _search(turns[start : start + BLOCK], state, _relative(exits.pop()))
        found.extend(edits)
    if found:
        found[-1] += _ENDINGS[state]
    letters = "".join(found)
    cost = DELETE * letters.count("D") + INSERT * letters.count("I") + REROLE * letters.count("R")
    return cost + sum(CUT_OFF for t, e in zip(turns, found) if t in CUT and "D" not in e), found


def _relative(prices: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(p - min(prices) for p in prices)


def _plan(parts: Sequence[str]) -> dict:
    """Edits of a conversation given as parts, each holding the letters of its rows, split by spaces."""
    groups = [part.split(" ") for part in parts]
    letters = "".join(g for part in groups for g in part)
    cost, edits = cheapest_edits(letters)
    roles = letters.lower().translate(str.maketrans(DOOMED, SOUND))
    illegal = sum(roles[i : i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))
    texts, firsts, at, lines = [], [], 0, 0
    for part in groups:
        rows = []
        for group in part:
            rows.append("".join(edits[at : at + len(group)]))
            at += len(group)
        firsts.append(lines)
        lines += sum(row.count(kept) for row in rows for kept in "IKR")
        texts.append(" ".join(rows))
    return {"illegal": illegal, "cost": cost, "edits": texts, "firsts": firsts}


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest repair of every conversation of ``turns`` (conv_id, turn, role, text), and what it gives.

    The first table has one row per conversation: ``gaps`` (turn numbers missing between its first and last), the
    rows that are ``blank``, a ``duplicate`` of an earlier row or ``truncated`` before the end of a sentence (each
    row counts for the first of these), ``illegal`` (neighbours whose roles must not follow each other), the
    ``cost`` and the ``audit``: one letter for each edit.  The second table has the repaired rows: (conv_id,
    position, role, text).

    Blank and duplicate rows are always deleted.  A null text is blank, and a null role is none of the known ones.
    Rows without a turn number come first; rows of one turn are taken by role, blank ones first, and then by a hash
    of the text, exact repeats side by side.  A conversation of which nothing remains has no repaired rows.  Null
    conversation ids are one conversation.  Other columns are left out.
    """
    staging = Staging(turns.sparkSession, "conversation-repair")
    turns = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    row = ["conv_id", "turn", "role", "digest"]
    kept = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    entries = turns.select(
        "conv_id", "turn", "role", F.md5("text").alias("digest"), (kept == "").alias("blank"),
        (~F.right(kept, F.lit(1)).isin(".", "!", "?")).alias("open"),
    ).groupBy(*row, "blank", "open").agg(F.count("*").alias("copies"))
    # The first turn with each role and text: one row a turn, so no text that fills a conversation meets in one task.
    first = entries.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn"))["turn"].alias("turn"))
    same = [F.col(f"e.{c}").eqNullSafe(F.col(f"f.{c}")) for c in row]
    entries = entries.alias("e").join(first.withColumn("first", F.lit(True)).alias("f"), same, "left").select("e.*", "f.first")

    role = F.substring("role", 1, 1)
    place = F.when(role == "s", 1).when(role == "u", 2).when(role == "a", 3).otherwise(4)
    letter = (
        F.when(F.col("blank") | F.col("first").isNull(), F.substring(F.lit(DOOMED), place, F.lit(1)))
        .when(F.col("open"), F.substring(F.lit(CUT), place, F.lit(1))).otherwise(F.substring(F.lit(SOUND), place, F.lit(1)))
    )
    repeated = F.repeat(F.substring(F.lit(DOOMED), place, F.lit(1)), (F.col("copies") - 1).cast("int"))
    alone = F.col("first").isNotNull() & ~F.col("blank")
    parts = entries.groupBy("conv_id", F.floor(F.col("turn") / TURNS_A_PART).alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", (~F.col("blank")).alias("visible"), "digest", F.concat(letter, repeated).alias("letters")))).alias("rows"),
        F.min("turn").cast("long").alias("low"), F.max("turn").cast("long").alias("high"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("blank"), 0).otherwise(F.col("copies") - alone.cast("int"))).alias("duplicate"),
        F.sum((alone & F.col("open")).cast("long")).alias("truncated"),
    )
    numbered = F.filter("rows.turn", lambda turn: turn.isNotNull())
    parts = staging.table(parts.withColumn("turns", F.size(F.array_distinct(numbered))), "parts")

    ordered = F.array_sort(F.collect_list(F.struct("part", F.array_join("rows.letters", " ").alias("letters"))))
    whole = parts.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
        *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")), ordered.alias("parts"),
    ).withColumns({"parts": F.col("parts.part"), "letters": F.col("parts.letters")})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            plans = [_plan(letters) for letters in pdf.pop("letters")]
            yield pdf.join(pd.DataFrame(plans, columns=["illegal", "cost", "edits", "firsts"], index=pdf.index))

    id_type = turns.schema["conv_id"].dataType.simpleString()
    plans = staging.table(whole.mapInPandas(
        search, f"conv_id {id_type}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, parts array<bigint>, "
                "illegal bigint, cost bigint, edits array<string>, firsts array<bigint>"), "plans")
    audit = F.regexp_replace(F.array_join("edits", ""), "[a-z ]", "")
    report = plans.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", audit.alias("audit"))
    return report, _repaired(turns, parts, plans)


def _repaired(turns: DataFrame, parts: DataFrame, plans: DataFrame) -> DataFrame:
    """The rows that the edits of ``plans`` leave or add, with the texts of ``turns``."""
    edits = plans.select("conv_id", F.explode(F.arrays_zip("parts", "edits", "firsts")).alias("p")).select(
        "conv_id", F.col("p.parts").alias("part"), F.split("p.edits", " ").alias("edits"), F.col("p.firsts").alias("before"))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"e.{c}")) for c in ("conv_id", "part")]
    rows = parts.alias("r").join(edits.alias("e"), same).select("r.conv_id", "r.rows", "e.edits", "e.before")

    def lines(row, edit):
        new = F.when(F.right(edit, F.lit(1)) == "u", "user").when(F.right(edit, F.lit(1)) == "a", "assistant")
        own = ~F.startswith(edit, F.lit("I"))
        return F.struct(
            F.coalesce(new, row["role"]).alias("role"), own.alias("own"), row["turn"].alias("turn"),
            row["role"].alias("old"), F.when(own, row["digest"]).alias("digest"))

    each = F.zip_with("rows", "edits", lambda row, edit: F.transform(
        F.regexp_extract_all(edit, F.lit("K|[IR][ua]"), F.lit(0)), lambda one: lines(row, one)))
    placed = rows.select("conv_id", "before", F.posexplode(F.flatten(each)).alias("at", "line")).select(
        F.col("conv_id"), (F.col("before") + F.col("at")).alias("position"), "line.*")
    texts = turns.groupBy("conv_id", "turn", F.col("role").alias("old"), F.md5("text").alias("digest")).agg(F.first("text").alias("text"))
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"t.{c}")) for c in ("conv_id", "turn", "old", "digest")]
    return placed.alias("l").join(texts.alias("t"), same, "left").select(
        "l.conv_id", "l.position", "l.role", F.coalesce("t.text", F.lit("")).alias("text"))
