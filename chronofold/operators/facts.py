"""Deduplicated fact tables and the reports read from them.

A fact row is one event at a declared grain. Delivered feeds repeat rows and
send corrected versions, so the grain is enforced by keeping one row per key,
chosen by an order that breaks every tie, before the fact is joined to its
header and projected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronofold.functions.text import clock_to_minutes_expr, contains_marker

# Status markers in a free-text comment and the flag each sets.
STATUS_MARKERS: dict[str, str] = {
    "did_not_play": "DNP",
    "did_not_dress": "DND",
    "not_with_team": "NWT",
}


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """One row per key: the first in ``order_by`` (by default every column in
    table order, ascending, NULLs first, so the choice never depends on the
    order rows arrive in). Spark limits each window group to its first row
    before the sort completes."""
    keys = list(keys)
    order = order_by if order_by is not None else [F.col(c).asc_nulls_first() for c in df.columns]
    order = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """The first row per key; see ``first_per_key``."""
    return first_per_key(df, keys, order_by)


def marker_flags(df: DataFrame, col: str, markers: Mapping[str, str] = STATUS_MARKERS) -> DataFrame:
    """A boolean column per marker: ``col`` contains it, case-sensitive;
    False for a NULL text."""
    out = df
    for name, marker in markers.items():
        out = out.withColumn(name, contains_marker(col, marker))
    return out


def clock_to_minutes(df: DataFrame, col: str, out: str = "minutes") -> DataFrame:
    """``MM:SS`` text to fractional minutes in ``out``; digits alone are whole
    minutes, anything else NULL."""
    return df.withColumn(out, clock_to_minutes_expr(col))


def build_fact(
    detail: DataFrame,
    header: DataFrame,
    on: Sequence[str],
    grain: Sequence[str],
    columns: Sequence[Column],
    order_by: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Deduplicates ``detail`` to ``grain``, inner-joins it to ``header`` on
    ``on`` and projects ``columns``.

    The dedupe is partitioned on the whole grain, so one header key with a
    large share of the rows is still spread over many tasks, and each task
    keeps only its first row per key before the shuffle. The join then
    shuffles on ``on`` (or broadcasts a small header); adaptive execution
    splits a skewed join partition."""
    on = list(on)
    deduped = first_per_key(detail, grain, order_by)
    return deduped.join(header, on, "inner").select(*columns)


def flag_rate_report(
    fact: DataFrame, by: Sequence[str], flag: str, measure: str, flag_name: str = "flagged", share_name: str = "share"
) -> DataFrame:
    """Per group: rows, the sum of ``measure``, rows with ``flag`` true and
    their share as a 0-to-1 fraction, highest share first."""
    return (
        fact.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("num_games"),
            F.sum(measure).cast("bigint").alias("total_points"),
            F.count_if(F.col(flag)).alias(flag_name),
        )
        .withColumn(share_name, F.col(flag_name) / F.col("num_games"))
        .orderBy(F.col(share_name).desc_nulls_first())
    )
