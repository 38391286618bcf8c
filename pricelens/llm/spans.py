"""Positions of pattern matches in whole texts, in Spark's own functions.

Spark returns the strings that a pattern matches but not where they stand. The
pieces that lie between the matches give that: the start of a match is the
length of all pieces and matches before it. Positions count code points, ends
are exclusive, and matches are leftmost and do not overlap within a kind.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


@dataclass(frozen=True)
class Kind:
    """A named pattern; matches that fail ``valid`` are dropped and not tried again further on."""

    name: str
    pattern: str
    valid: Callable[[Column], Column] = lambda value: F.lit(True)


def no_spans() -> Column:
    return F.array().cast(SPANS)


def find_spans(texts: DataFrame, kinds: tuple[Kind, ...], text: str = "text", output: str = "spans") -> DataFrame:
    """``texts`` with an array of all kinds' matches, sorted by start and then by the order of ``kinds``.

    A null text has no matches. ``output`` and names that begin with
    ``_match_`` must not be columns of ``texts``.
    """
    columns = [F.col(f"`{c}`") for c in texts.columns]
    found = texts.select(*columns, *(
        F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)).alias(f"_match_{i}") for i, k in enumerate(kinds)))
    each = [F.when(F.size(f"_match_{i}") > 0, _located(F.col(text), F.col(f"_match_{i}"), i, k)).otherwise(no_spans())
            for i, k in enumerate(kinds)]
    return found.select(*columns, F.array_sort(F.concat(*each)).alias(output))


def _located(text: Column, matches: Column, number: int, kind: Kind) -> Column:
    gaps = F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(matches))
    start = F.struct(F.lit(0).alias("at"), no_spans().alias("found"))

    def step(state: Column, item: Column) -> Column:
        begin = state["at"] + item["gap"]
        end = begin + F.length(item["value"])
        span = F.struct(begin.alias("start"), F.lit(number).alias("kind"), end.alias("end"), item["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(kind.valid(item["value"]), F.array_append(state["found"], span))
                        .otherwise(state["found"]).alias("found"))

    pairs = F.zip_with(gaps, matches, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    return F.aggregate(pairs, start, step, lambda state: state["found"])


def count_of(spans: Column, number: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == number)).cast("long")


def listed(spans: Column, names: list[str]) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    name = F.array(*map(F.lit, names))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, names: list[str]) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    name = F.array(*(F.lit(f"[{n.upper()}]") for n in names))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        fresh = F.array(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.get(name, span["kind"]))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], F.concat(state["parts"], fresh)).otherwise(state["parts"]).alias("parts"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)
