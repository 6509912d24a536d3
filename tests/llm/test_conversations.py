"""Repair of conversations against a plain search for the cheapest edits; all turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re
import time

import pytest

from regioncast.llm import conversations
from regioncast.llm.conversations import CUT, DOOMED, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string, part long, position long, digest string"


def cheapest(turns: str) -> tuple[int, str]:
    """Least cost and, among equals, the first audit, by looking at all states in order of both."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, before = heapq.heappop(heap)
        if at == len(turns) and before in ("", "a"):
            return cost, audit
        if (at, before) in done:
            continue
        done.add((at, before))
        role = "a" if before == "u" else "u"
        heapq.heappush(heap, (cost + 2, audit + "I", at, role))
        if at == len(turns):
            continue
        heapq.heappush(heap, (cost + 3, audit + "D", at + 1, before))
        if turns[at] not in DOOMED:
            own, extra = turns[at].lower(), turns[at] in CUT
            if own == role or own == "s" and before == "":
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, own))
            heapq.heappush(heap, (cost + 2 + extra, audit + "R", at + 1, role))


@pytest.mark.parametrize("block", [1, 3, conversations.BLOCK])
def test_edits_are_the_cheapest_and_first_in_order(block, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(500):
        turns = "".join(rng.choices("suaosuaUAuauaua1234", k=rng.choice([0, 1, 3, 6, 30])))
        cost, edits = cheapest_edits(turns)
        assert (cost, re.sub("[a-z]", "", "".join(edits))) == cheapest(turns)


def test_long_conversations_take_linear_time():
    rng = random.Random(0)
    turns = "".join(rng.choices("suaUAua1234", k=20_000))
    start = time.perf_counter()
    cheapest_edits(turns)
    assert time.perf_counter() - start < 60


def test_faults_and_repaired_rows(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Hello"),
        (2, 0, "assistant", "Out of place."), (2, 1, "user", " \t"), (2, 2, None, "Who?"),
        (3, None, "user", None),
        (4, 5, "user", "Yes."), (4, 6, "assistant", "No."), (4, 7, "user", "Yes."), (4, 8, "assistant", "So."),
    ]
    report, repaired = repair_conversations(spark.createDataFrame([(*r, None, None, "x") for r in rows], SCHEMA))
    assert {r.conv_id: tuple(r)[1:] for r in report.collect()} == {
        1: (2, 0, 1, 1, 1, 4, "KKDK"),
        2: (0, 1, 0, 0, 1, 7, cheapest("a2o")[1]),
        3: (0, 1, 0, 0, 0, 3, "D"),
        4: (0, 0, 1, 0, 0, 5, cheapest("ua2a")[1]),
    }
    lines = {}
    for r in repaired.orderBy("conv_id", "position").collect():
        lines.setdefault(r.conv_id, []).append((r.position, r.role, r.text))
    assert lines[1] == [(0, "system", "Be brief."), (1, "user", "Hi."), (2, "assistant", "Hello")]
    assert 3 not in lines
    assert [r[1] for r in lines[4]] == ["user", "assistant"] * (len(lines[4]) // 2)


def test_long_conversation_in_parts(spark, monkeypatch):
    """Parts of a conversation, a text that fills it, and many exact repeats of one row."""
    monkeypatch.setattr(conversations, "TURNS_A_PART", 4)
    rows = [(7, t, "user" if t % 2 else "assistant", "Same." if t % 3 else f"Text {t}.") for t in range(40)]
    rows += [(7, 11, "user", "Same.")] * 30
    report, repaired = repair_conversations(spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA))
    seen, letters = set(), ""
    for _, _, role, text in sorted(rows):
        letters += ("2" if role == "user" else "3") if (role, text) in seen else role[0]
        seen.add((role, text))
    [row] = report.collect()
    assert (row.cost, row.audit) == cheapest(letters) and row.duplicate == len(rows) - len(seen) and row.gaps == 0
    lines = repaired.orderBy("position").collect()
    assert [r.position for r in lines] == list(range(len(lines)))
    assert [r.role for r in lines] == ["user", "assistant"] * (len(lines) // 2)


def test_no_turns(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.collect() == [] and repaired.collect() == []
