"""Cumulative dimensions: one full snapshot per period, with each key's
history folded into an array inside its row, oldest first.

Two precedence rules for slowly varying attributes are supported:
``"previous"`` keeps the earliest non-null value ever seen, ``"current"``
takes the latest non-null value (and tracks periods since last active).

A step combines the previous snapshot with one period's rows. A backfill
builds every snapshot in one pass: each key's rows are gathered once, in one
shuffle, into a history bounded by the number of periods, and the snapshots
are generated from it with array expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofold.functions.tiers import SCORING_DEFAULT, SCORING_TIERS, tier_of

PREFER_PREVIOUS = "previous"
PREFER_CURRENT = "current"


def _check_prefer(prefer: str) -> None:
    if prefer not in (PREFER_PREVIOUS, PREFER_CURRENT):
        raise ValueError(f"prefer must be {PREFER_PREVIOUS!r} or {PREFER_CURRENT!r}, got {prefer!r}")


def classify_tiers(df: DataFrame, col: str, out: str = "scoring_class", cuts=SCORING_TIERS, default=SCORING_DEFAULT) -> DataFrame:
    """Adds the tier label of ``col``: strict lower bounds, NULL scores get
    the default."""
    return df.withColumn(out, tier_of(col, cuts, default))


def cumulate_step(
    prev: DataFrame | None,
    cur: DataFrame,
    key: str,
    period: str,
    period_value: int,
    attrs: Sequence[str],
    stats: Sequence[str],
    score: str,
    prefer: str = PREFER_PREVIOUS,
    history: str = "seasons",
    class_col: str = "scoring_class",
    track_recency: bool = False,
) -> DataFrame:
    """The snapshot of ``period_value`` from the previous snapshot and the
    period's rows (one per key; exact repeats are dropped here).

    New keys start a history; active keys append one struct of ``stats``;
    absent keys carry their history and class forward. Attributes take the
    previous non-null value (``prefer="previous"``) or the current one
    (``"current"``). ``is_active`` marks keys with a row in the period and,
    with ``track_recency``, ``years_since_last_active`` resets to 0 or grows
    by 1. ``period`` is the period column of ``cur``; the snapshot's period
    column is ``current_season``."""
    _check_prefer(prefer)
    attrs, stats = list(attrs), list(stats)
    c = cur.where(F.col(period) == F.lit(period_value)).select(key, *attrs, *stats).distinct()
    c = c.select(
        F.col(key),
        *[F.col(a).alias(f"_c_{a}") for a in attrs],
        F.struct(*[F.col(s) for s in stats]).alias("_c_stats"),
        F.col(score).alias("_c_score"),
        F.lit(True).alias("_c_present"),
    )
    stats_type = c.schema["_c_stats"].dataType.simpleString()
    if prev is None:
        merged = c
        prev_hist = F.array().cast(f"array<{stats_type}>")
        prev_attr = {a: F.lit(None) for a in attrs}
        prev_class = F.lit(None).cast("string")
        prev_years = F.lit(None).cast("int")
    else:
        p_cols = [F.col(key)] + [F.col(a).alias(f"_p_{a}") for a in attrs]
        p_cols += [F.col(history).alias("_p_hist"), F.col(class_col).alias("_p_class")]
        if track_recency:
            p_cols.append(F.col("years_since_last_active").alias("_p_years"))
        merged = prev.select(*p_cols).join(c, key, "full")
        prev_hist = F.coalesce(F.col("_p_hist"), F.array().cast(f"array<{stats_type}>"))
        prev_attr = {a: F.col(f"_p_{a}") for a in attrs}
        prev_class = F.col("_p_class")
        prev_years = F.col("_p_years") if track_recency else F.lit(None).cast("int")
    active = F.col("_c_present").isNotNull()
    out = [F.col(key)]
    for a in attrs:
        first, second = (prev_attr[a], F.col(f"_c_{a}")) if prefer == PREFER_PREVIOUS else (F.col(f"_c_{a}"), prev_attr[a])
        out.append(F.coalesce(first, second).alias(a))
    out.append(F.when(active, F.array_append(prev_hist, F.col("_c_stats"))).otherwise(prev_hist).alias(history))
    out.append(F.when(active, tier_of(F.col("_c_score"))).otherwise(prev_class).alias(class_col))
    out.append(active.alias("is_active"))
    if track_recency:
        out.append(F.when(active, F.lit(0)).otherwise(prev_years + 1).cast("int").alias("years_since_last_active"))
    out.append(F.lit(period_value).cast("int").alias("current_season"))
    return merged.select(*out)


def cumulate_step_recency(
    prev: DataFrame | None,
    cur: DataFrame,
    key: str,
    period: str,
    period_value: int,
    attrs: Sequence[str],
    stats: Sequence[str],
    score: str,
    history: str = "seasons",
    class_col: str = "scoring_class",
) -> DataFrame:
    """``cumulate_step`` with the current non-null attribute winning and
    ``years_since_last_active`` tracked (0 when active, else one more than
    before)."""
    return cumulate_step(
        prev, cur, key, period, period_value, attrs, stats, score,
        prefer=PREFER_CURRENT, history=history, class_col=class_col, track_recency=True,
    )


def cumulate_backfill(
    src: DataFrame,
    key: str,
    period: str,
    attrs: Sequence[str],
    stats: Sequence[str],
    score: str,
    through: int,
    prefer: str = PREFER_PREVIOUS,
    since: int | None = None,
    history: str = "seasons",
    class_col: str = "scoring_class",
    track_recency: bool = False,
) -> DataFrame:
    """Every snapshot from each key's first period (or ``since``, whichever is
    later) through ``through``, equal to folding ``cumulate_step`` period by
    period. Periods without rows still get a snapshot.

    Each key's rows are collected once into a period-ordered history (exact
    repeats collapse in the set aggregate, map-side); the size of a history
    is bounded by the number of periods, not by the data volume. Snapshots
    are exploded from it and each value is read off the history up to the
    snapshot period."""
    _check_prefer(prefer)
    attrs, stats = list(attrs), list(stats)
    if period != stats[0]:
        raise ValueError("the first stats field must be the period column, so histories sort by period")
    fields = stats + [a for a in attrs if a not in stats] + ([score] if score not in stats else [])
    per_key = (
        src.where(F.col(period) <= F.lit(through))
        .groupBy(key)
        .agg(F.sort_array(F.collect_set(F.struct(*[F.col(f) for f in fields]))).alias("_h"))
        .withColumn("_first", F.col("_h")[0][period])
    )
    lo = F.col("_first") if since is None else F.greatest(F.col("_first"), F.lit(since))
    snaps = per_key.where(lo <= F.lit(through)).withColumn(
        "current_season", F.explode(F.sequence(lo, F.lit(through)))
    )
    upto = F.filter("_h", lambda x: x[period] <= F.col("current_season"))
    snaps = snaps.select(key, "current_season", upto.alias("_u"))
    last = F.element_at("_u", -1)
    out = [F.col(key)]
    for a in attrs:
        known = F.filter("_u", _non_null_field(a))
        pick = F.try_element_at(known, F.lit(1)) if prefer == PREFER_PREVIOUS else F.try_element_at(known, F.lit(-1))
        out.append(pick[a].alias(a))
    out.append(F.transform("_u", lambda x: F.struct(*[x[s].alias(s) for s in stats])).alias(history))
    out.append(tier_of(last[score]).alias(class_col))
    out.append((last[period] == F.col("current_season")).alias("is_active"))
    if track_recency:
        out.append((F.col("current_season") - last[period]).cast("int").alias("years_since_last_active"))
    out.append(F.col("current_season").cast("int").alias("current_season"))
    return snaps.select(*out)


def cumulate_late(
    later: DataFrame,
    before: DataFrame,
    late: DataFrame,
    key: str,
    period: str,
    period_value: int,
    through: int,
    attrs: Sequence[str],
    stats: Sequence[str],
    score: str,
    history: str = "seasons",
    class_col: str = "scoring_class",
) -> DataFrame:
    """Corrected snapshots of the keys that have rows in ``late``, the rows of the
    past period ``period_value`` that were missing so far.

    ``later`` holds the stored snapshots from that period to ``through``, ``before`` the
    one just before it. The row joins each history at its place. Attributes keep
    the earliest non-null value: that of ``before``, then the late row's, then the
    stored one. Snapshots that a key lacked, as it first appeared later, are added.
    Applying the same rows again changes nothing."""
    attrs, stats = list(attrs), list(stats)
    rows = late.where(F.col(period) == F.lit(period_value)).select(key, *attrs, *stats).distinct()
    rows = rows.select(
        key, *[F.col(a).alias(f"_l_{a}") for a in attrs], F.struct(*stats).alias("_l_stats"),
        F.explode(F.sequence(F.lit(period_value), F.lit(through))).alias("current_season"),
    )
    old = later.select(key, "current_season", *[F.col(a).alias(f"_o_{a}") for a in attrs], F.col(history).alias("_o_hist"))
    first = before.select(key, *[F.col(a).alias(f"_b_{a}") for a in attrs])
    joined = rows.join(old, [key, "current_season"], "left").join(first, key, "left")
    others = F.coalesce(F.filter("_o_hist", lambda x: x[period] != period_value), F.array().cast(old.schema["_o_hist"].dataType))
    joined = joined.withColumn(history, F.array_sort(F.array_append(others, F.col("_l_stats"))))
    last = F.element_at(history, -1)
    return joined.select(
        key, *[F.coalesce(f"_b_{a}", f"_l_{a}", f"_o_{a}").alias(a) for a in attrs], history,
        tier_of(last[score]).alias(class_col), (last[period] == F.col("current_season")).alias("is_active"), "current_season",
    )


def _non_null_field(name: str):
    return lambda x: x[name].isNotNull()


def first_last_ratio(snapshot: DataFrame, key: str, history: str, field: str, out: str = "ratio") -> DataFrame:
    """The first history element's ``field`` divided by the last one's; NULL
    when the last is 0 or NULL, or the first is NULL. Ordered by the ratio,
    descending, NULLs first. Reads only the snapshot."""
    first = F.try_element_at(F.col(history), F.lit(1))[field]
    last = F.try_element_at(F.col(history), F.lit(-1))[field]
    return snapshot.select(F.col(key), F.try_divide(first, last).alias(out)).orderBy(F.col(out).desc_nulls_first())


def unnest_history(snapshot: DataFrame, key: str, history: str) -> DataFrame:
    """A snapshot's histories back to one row per key and element, fields as
    columns. A projection: no shuffle."""
    return snapshot.select(F.col(key), F.inline(F.col(history)))
