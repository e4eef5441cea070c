"""Date lists and activity bitmaps.

A date list keeps, per key and snapshot day, every distinct day the key was
active, newest first. One snapshot row answers "when was this user active"
without rescanning events, and it folds into a 32-bit bitmap for day, week
and month activity with pure projections.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chronofold.functions.bits import BITMAP_WIDTH, active_bitmap, bitmap_bits


def _day(value: str | dt.date | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.to_date(F.lit(value))


def time_bounds(events: DataFrame, ts: str) -> DataFrame:
    """Earliest and latest value of ``ts`` over all rows, with how many rows
    hold a value (``readable_rows``) and how many hold NULL."""
    return events.agg(
        F.min(ts).alias("earliest"),
        F.max(ts).alias("latest"),
        F.count(ts).alias("readable_rows"),
        (F.count(F.lit(1)) - F.count(ts)).alias("unreadable_rows"),
    )


def daily_active(events: DataFrame, key: str, day_col: str, day: str | dt.date) -> DataFrame:
    """Distinct non-null keys active on ``day``, the key as text:
    (user_id, date_active)."""
    d = _day(day)
    return (
        events.where(F.col(key).isNotNull() & (F.col(day_col) == d))
        .select(F.col(key).cast("string").alias("user_id"))
        .distinct()
        .withColumn("date_active", d)
    )


def datelist_step(
    prev: DataFrame,
    today: DataFrame,
    day: str | dt.date,
    key: str = "user_id",
    dates: str = "dates_active",
    snapshot: str = "date",
) -> DataFrame:
    """Next daily snapshot: ``day`` is put in front of the list of every key
    active today, new keys start ``[day]``, the rest carry over unchanged.

    A presence marker, not a nullable column, tells which side a key came
    from. Applying a day that the list already holds changes nothing, so the
    step is safe to rerun."""
    d = _day(day)
    p = prev.select(F.col(key), F.col(dates).alias("_prev_dates"), F.lit(True).alias("_in_prev"))
    t = today.select(F.col(key)).distinct().withColumn("_in_today", F.lit(True))
    merged = p.join(t, key, "full")
    prev_dates = F.coalesce(F.col("_prev_dates"), F.array().cast("array<date>"))
    new_dates = F.when(
        F.col("_in_today").isNotNull() & ~F.array_contains(prev_dates, d),
        F.sort_array(F.array_prepend(prev_dates, d), asc=False),
    ).otherwise(prev_dates)
    return merged.select(F.col(key), new_dates.alias(dates), d.alias(snapshot))


def datelist_backfill(
    events: DataFrame,
    key: str,
    day_col: str,
    start: str | dt.date,
    end: str | dt.date,
    dates: str = "dates_active",
    snapshot: str = "date",
) -> DataFrame:
    """Every daily snapshot from ``start`` to ``end`` in one pass: per key and
    day D from its first active day, all distinct active days up to D,
    newest first, never trimmed. Days outside [start, end] are ignored.

    Activity is reduced to one sorted list per key in a single shuffle (the
    set aggregate combines map-side, so a key with millions of events ships
    at most one entry per day), and the snapshots are generated from it.
    The key is rendered as text after grouping, once per key."""
    s, e = _day(start), _day(end)
    per_key = (
        events.where(F.col(key).isNotNull() & (F.col(day_col) >= s) & (F.col(day_col) <= e))
        .groupBy(key)
        .agg(F.sort_array(F.collect_set(day_col), asc=False).alias("_all"))
        .select(F.col(key).cast("string").alias(key), "_all", F.element_at("_all", -1).alias("_first"))
    )
    return (
        per_key.withColumn(snapshot, F.explode(F.sequence(F.col("_first"), e)))
        .select(
            F.col(key),
            F.filter("_all", lambda x: x <= F.col(snapshot)).alias(dates),
            F.col(snapshot),
        )
    )


def date_spine(bounds: DataFrame, start: str, end: str, day: str = "date", index: str = "day_index") -> DataFrame:
    """One row per day from ``start`` to ``end`` of each bounds row, both
    included, numbered from 0. An empty range (start after end) gives no rows."""
    days = F.when(F.col(start) <= F.col(end), F.sequence(F.col(start), F.col(end))).otherwise(
        F.array().cast("array<date>")
    )
    return bounds.select(F.posexplode(days).alias(index, day)).select(
        F.col(day), F.col(index).cast("int").alias(index)
    )


def date_spine_between(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """A calendar from literal bounds, both ends included."""
    bounds = spark.range(1).select(_day(start).alias("_s"), _day(end).alias("_e"))
    return date_spine(bounds, "_s", "_e")


def activity_bitmap(
    snapshot: DataFrame,
    dates: str,
    anchor: str | dt.date | Column,
    days: int = 31,
    bitmap: str = "bitmap",
    bits: str = "bits",
) -> DataFrame:
    """Packs each row's date list into a bitmap: bit ``31 - age`` for every
    date ``age`` days before ``anchor`` with ``age < days``. A projection over
    the list, with no join to a calendar and no shuffle.

    ``anchor = as_of - 1, days = 30`` gives the convention in which the top
    bit means the day before and the snapshot day itself is not stored."""
    a = _day(anchor)
    return snapshot.withColumn(bitmap, active_bitmap(F.col(dates), a, days)).withColumn(
        bits, bitmap_bits(bitmap)
    )


def bitmap_step(
    prev: DataFrame, today: DataFrame, day: str | dt.date, days: int = 31, key: str = "user_id", bitmap: str = "bitmap"
) -> DataFrame:
    """The bitmaps of ``day`` from those of the day before and the keys active on
    ``day``, without any date list. Every bitmap moves a place to the right, so days
    older than ``days`` fall off, and the top bit says whether the key is active
    today. The state stays at one number per key. Keys seen once are kept, with an
    empty bitmap after ``days`` quiet days."""
    active = today.select(key).distinct().withColumn("_today", F.lit(1 << (BITMAP_WIDTH - 1)))
    moved = F.shiftright(F.coalesce(F.col(bitmap), F.lit(0).cast("bigint")), 1).bitwiseAND(F.lit(window_mask(days)))
    merged = prev.select(key, bitmap).join(active, key, "full")
    return merged.select(key, moved.bitwiseOR(F.coalesce("_today", F.lit(0).cast("bigint"))).alias(bitmap), _day(day).alias("date"))


# Logarithm of the keys that a sketch holds at most: half a megabyte, for errors of
# about 0.4%. Smaller sets are counted exactly.
SKETCH_SIZE = 16


def daily_sketches(events: DataFrame, key: str, day_col: str) -> DataFrame:
    """One mergeable sketch of the distinct non-null keys per day, (date, users).
    Its size is bounded, however many keys a day has."""
    keys = events.where(F.col(key).isNotNull() & F.col(day_col).isNotNull())
    return keys.groupBy(F.col(day_col).alias("date")).agg(F.theta_sketch_agg(F.col(key).cast("string"), SKETCH_SIZE).alias("users"))


def active_in_ranges(sketches: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Estimated distinct keys for every range of days from ``first`` to ``last``, as
    (start_date, end_date, users), from daily sketches alone. Each start merges one
    more day's sketch for every later end."""
    ends = date_spine_between(sketches.sparkSession, first, last).select(F.col("date").alias("end_date"))
    ranges = ends.withColumn("start_date", F.explode(F.sequence(_day(first), F.col("end_date"))))
    found = ranges.join(sketches.withColumnRenamed("date", "end_date"), "end_date", "left")
    so_far = Window.partitionBy("start_date").orderBy("end_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = F.theta_sketch_estimate(F.theta_union_agg("users", SKETCH_SIZE).over(so_far))
    return found.select("start_date", "end_date", F.coalesce(merged, F.lit(0)).cast("double").alias("users"))


# The standard windows: name of the count, days covered, name of the flag.
ACTIVITY_WINDOWS: tuple[tuple[str, int, str], ...] = (
    ("days_in_month", 31, "is_monthly_active"),
    ("days_in_week", 7, "is_weekly_active"),
    ("days_in_day", 1, "is_daily_active"),
)


def window_mask(days: int) -> int:
    """The bitmap mask of the ``days`` most recent days."""
    return ((1 << days) - 1) << (BITMAP_WIDTH - days)


def activity_flags(
    df: DataFrame, bitmap: str = "bitmap", windows: Sequence[tuple[str, int, str]] = ACTIVITY_WINDOWS
) -> DataFrame:
    """Active-day count and a flag per trailing window, read off the bitmap
    with a mask and a bit count."""
    out = df
    for count_name, n, flag_name in windows:
        out = out.withColumn(
            count_name, F.bit_count(F.col(bitmap).bitwiseAND(F.lit(window_mask(n)))).cast("int")
        ).withColumn(flag_name, F.col(count_name) > 0)
    return out


def datelist_as_of(
    events: DataFrame,
    key: str,
    day_col: str,
    start: str | dt.date,
    as_of: str | dt.date,
    dates: str = "dates_active",
    snapshot: str = "date",
) -> DataFrame:
    """The single snapshot of ``as_of``: per key active in [start, as_of],
    its distinct active days newest first. Equal to that day's rows of
    ``datelist_backfill`` without generating the other days."""
    s, a = _day(start), _day(as_of)
    return (
        events.where(F.col(key).isNotNull() & (F.col(day_col) >= s) & (F.col(day_col) <= a))
        .groupBy(key)
        .agg(F.sort_array(F.collect_set(day_col), asc=False).alias(dates))
        .select(F.col(key).cast("string").alias(key), dates, a.alias(snapshot))
    )


# Growth-accounting states of a key on a day, given activity that day and the
# day before: first seen, active both days, back after a gap, gone quiet
# today, and still quiet.
GROWTH_STATES = ("new", "retained", "resurrected", "churned", "stale")


def growth_state(dates: Column | str, day: Column | str) -> Column:
    """The growth-accounting state of a date list on ``day``: ``new`` when
    ``day`` is the first active day, ``retained`` when active on ``day`` and
    the day before, ``resurrected`` when active on ``day`` after a gap,
    ``churned`` when active the day before but not on ``day``, else
    ``stale``. The list holds the days up to ``day``."""
    arr = F.col(dates) if isinstance(dates, str) else dates
    d = F.col(day) if isinstance(day, str) else day
    today = F.array_contains(arr, d)
    yesterday = F.array_contains(arr, F.date_sub(d, 1))
    first = F.array_min(arr)
    return (
        F.when(today & (first == d), F.lit("new"))
        .when(today & yesterday, F.lit("retained"))
        .when(today, F.lit("resurrected"))
        .when(yesterday, F.lit("churned"))
        .otherwise(F.lit("stale"))
    )


def growth_accounting(snapshots: DataFrame, dates: str = "dates_active", snapshot: str = "date") -> DataFrame:
    """Keys per snapshot day and growth state, from daily date-list
    snapshots: (date, state, users). Counted with a partial aggregate; the
    output has at most five rows per day."""
    return (
        snapshots.select(F.col(snapshot).alias("date"), growth_state(dates, snapshot).alias("state"))
        .groupBy("date", "state")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def retention_cohorts(events: DataFrame, key: str, day_col: str, unit: str = "week") -> DataFrame:
    """Keys by the period (``week`` from Monday, or ``month``) of their first
    activity, and per later period how many of them were active and their
    share of the cohort: (cohort_start, period_start, periods_since,
    cohort_users, active_users, share).

    Each key's active periods are gathered once (a set bounded by the number
    of periods, combined map-side), exploded, and counted per (cohort,
    period); cohort sizes are the period-0 counts."""
    per_key = (
        events.where(F.col(key).isNotNull() & F.col(day_col).isNotNull())
        .groupBy(key)
        .agg(F.collect_set(F.to_date(F.date_trunc(unit, F.col(day_col)))).alias("_periods"))
        .select(F.array_min("_periods").alias("cohort_start"), F.explode("_periods").alias("period_start"))
    )
    counts = per_key.groupBy("cohort_start", "period_start").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = counts.where(F.col("cohort_start") == F.col("period_start")).select(
        "cohort_start", F.col("active_users").alias("cohort_users")
    )
    step = F.datediff("period_start", "cohort_start")
    since = (step / 7).cast("int") if unit == "week" else F.months_between("period_start", "cohort_start").cast("int")
    return counts.join(sizes, "cohort_start").select(
        "cohort_start",
        "period_start",
        since.alias("periods_since"),
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("share"),
    )
