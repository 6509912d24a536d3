"""Positions of pattern matches in text, with Spark SQL functions only.

Spark returns the matches of a pattern, not where they are.  Splitting the text at the same matches
gives the pieces between them, and the running length of pieces and matches gives the positions, in
code points.  Patterns must neither match the empty string nor hold loops over groups that are not
possessive: Java's matcher recurses in those, which long texts would turn into a stack overflow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,kind:int,value:string>>"
#: Matches are gathered in lists of this length, as adding to a list copies it.
BLOCK = 256


def spans(text: Column, pattern: str, kind: int, holds: str | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as (start, end, kind, value); end exclusive.

    An empty array for texts without a match; ``text`` must not be null.  ``holds`` is a string that
    every match holds, so that texts without it need no matching.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.arrays_zip(found.alias("value"), F.split(text, pattern, -1).alias("before"))
    start = F.struct(
        F.lit(0).alias("at"), F.array().cast(SPAN).alias("block"), F.array().cast(f"array<{SPAN}>").alias("full")
    )

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + F.length(step["before"])
        end = begin + F.length(step["value"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), step["value"].alias("value")))
        ready = F.size(state["block"]) == BLOCK
        return F.struct(
            end.alias("at"),
            F.when(ready, span).otherwise(F.concat(state["block"], span)).alias("block"),
            F.when(ready, F.concat(state["full"], F.array(state["block"]))).otherwise(state["full"]).alias("full"),
        )

    every = lambda state: F.flatten(F.concat(state["full"], F.array(state["block"])))
    # the piece after the last match has no match of its own
    placed = F.aggregate(F.filter(steps, lambda s: s["value"].isNotNull()), start, add, every)
    matches = text.rlike(pattern) if holds is None else F.contains(text, F.lit(holds)) & text.rlike(pattern)
    return F.when(matches, placed).otherwise(F.array().cast(SPAN))


def span_list(found: Column, kinds: Sequence[str]) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas, by start and then by order of ``kinds``."""
    names = F.array(*(F.lit(k) for k in kinds))
    order = F.array_sort(F.transform(found, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    return F.array_join(
        F.transform(order, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )


def count_kind(found: Column, kind: int) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended while ``df`` has a column called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
