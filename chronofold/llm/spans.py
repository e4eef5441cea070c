"""Positions of pattern matches in texts, with built-in SQL functions only."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


def find_spans(
    text: Column,
    pattern: str,
    kind: str,
    rank: int,
    score: Callable[[Column, Column, Column], Column],
    hint: Column | None = None,
) -> Column:
    """All leftmost non-overlapping matches of ``pattern`` in ``text`` that
    ``score`` accepts, as an array of spans (start, end exclusive, in code
    points).

    ``score`` gets the match, the text since the match before and the text up
    to the next one; it returns null to drop the match. The pattern must not
    match an empty string. Splitting at the pattern gives the stretches
    between the matches, whose lengths give the positions. ``hint`` is a cheap
    condition that holds for every text with a match; other texts skip the
    search."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def step(seen: Column, item: Column) -> Column:
        start = seen["at"] + F.length(item["gap"])
        end = start + F.length(item["hit"])
        value = score(item["hit"], item["gap"], item["after"])
        span = F.struct(
            start.alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            value.alias("score"),
        )
        found = F.when(value.isNull(), seen["found"]).otherwise(F.concat(seen["found"], F.array(span)))
        return F.struct(end.alias("at"), found.cast(SPAN).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))

    def walk(gaps: Column) -> Column:
        items = F.transform(
            hits,
            lambda hit, i: F.struct(F.get(gaps, i).alias("gap"), hit.alias("hit"), F.get(gaps, i + 1).alias("after")),
        )
        return F.aggregate(items, start, step, lambda seen: seen["found"])

    # The array of one element lets every match refer to the stretches
    # without splitting the text again.
    found = F.get(F.transform(F.array(F.split(text, pattern, -1)), walk), F.lit(0))
    likely = text.rlike(pattern) if hint is None else hint
    return F.when(likely, found).otherwise(F.array().cast(SPAN))


def in_order(found: Sequence[Column]) -> Column:
    """The spans of several kinds as one array, by start, then by rank."""
    return F.array_sort(F.concat(*found))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.concat_ws(
        ",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    )


def count_of(spans: Column, kind: str) -> Column:
    """How many of the spans are of this kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def of_kinds(spans: Column, kinds: Sequence[str]) -> Column:
    """The spans of the given kinds."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))
