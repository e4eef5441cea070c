"""Web-log activity jobs: time bounds, daily active users, the users_cumulated
date-list table and the activity bitmaps read from it.

Events are web-log rows with a signed-in user and a readable event time; the
event's day is its calendar date, so late rows count on their own day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronofold.jobs.common import days_between, event_day_bounds, typed_web_events, user_events, web_events
from chronofold.functions.bits import bitmap_bits
from chronofold.operators import activity as act
from chronofold.operators.checks import require_primary_key
from chronofold.session import workspace
from chronofold.sinks.tables import previous_snapshot, read_partition, read_table_at, write_snapshot
from chronofold.sources.tables import day_prefix, signed_in_events

JANUARY = ("2023-01-01", "2023-01-31")

USERS_CUMULATED_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("dates_active", T.ArrayType(T.DateType())),
        T.StructField("date", T.DateType()),
    ]
)

BITMAP_SCHEMA = T.StructType(
    [T.StructField("user_id", T.StringType()), T.StructField("bitmap", T.LongType()), T.StructField("date", T.DateType())]
)

# DuckDB reference SQL. The common part: signed-in rows whose time reads as
# "YYYY-MM-DD HH:MM:SS[.ffffff]", with their calendar day.
READABLE_EVENTS_CTE = r"""
readable AS (
    SELECT *, CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                   THEN TRY_CAST(event_time AS TIMESTAMP) END AS ts
    FROM web_events
),
ev AS (
    SELECT user_id, ts, CAST(ts AS DATE) AS day FROM readable
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
ud AS (SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id, day FROM ev)
"""


def _d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


# ---------------------------------------------------------------- bounds


EVENTS_TIME_BOUNDS_SQL = (
    "WITH" + READABLE_EVENTS_CTE + """
SELECT min(ts) AS earliest, max(ts) AS latest, count(ts) AS readable_rows,
       count(*) - count(ts) AS unreadable_rows
FROM readable
"""
)


def events_time_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Earliest and latest readable event time of the web log, anonymous rows
    included, with the counts of readable and unreadable rows."""
    return act.time_bounds(typed_web_events(spark, base), "event_ts")


DATE_SPINE_SQL = (
    "WITH" + READABLE_EVENTS_CTE + """,
span AS (SELECT CAST(min(ts) AS DATE) AS s, CAST(max(ts) AS DATE) AS e FROM readable)
SELECT CAST(d AS DATE) AS date, CAST(row_number() OVER (ORDER BY d) - 1 AS INTEGER) AS day_index
FROM span, unnest(generate_series(span.s, span.e, INTERVAL 1 DAY)) AS g(d)
"""
)


def date_spine(spark: SparkSession, base: str) -> DataFrame:
    """One row per calendar day from the earliest to the latest event day."""
    bounds = act.time_bounds(typed_web_events(spark, base), "event_ts").select(
        F.to_date("earliest").alias("s"), F.to_date("latest").alias("e")
    )
    return act.date_spine(bounds, "s", "e")


# ---------------------------------------------------------------- date lists

DAILY_ACTIVE_USERS_SQL = (
    "WITH" + READABLE_EVENTS_CTE + """
SELECT DISTINCT user_id, day AS date_active FROM ud WHERE day = DATE '2023-01-31'
"""
)


def daily_active_users(spark: SparkSession, base: str, day: str = "2023-01-31") -> DataFrame:
    """Distinct signed-in users active on ``day``, ids as text. The day's
    text prefix is filtered first, which reaches the Parquet scan, so row
    groups of other days are skipped before any time is parsed."""
    raw = web_events(spark, base).where(day_prefix(day))
    return act.daily_active(signed_in_events(raw), "user_id", "event_date", day)


USERS_DATELIST_BACKFILL_SQL = (
    "WITH" + READABLE_EVENTS_CTE + """,
span AS (SELECT min(day) AS s, max(day) AS e FROM ud),
cal AS (SELECT CAST(g.d AS DATE) AS d FROM span, unnest(generate_series(span.s, span.e, INTERVAL 1 DAY)) AS g(d))
SELECT ud.user_id, list(ud.day ORDER BY ud.day DESC) AS dates_active, cal.d AS date
FROM cal JOIN ud ON ud.day <= cal.d
GROUP BY ud.user_id, cal.d
"""
)


def users_datelist_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Every daily date-list snapshot over the whole event span in one pass."""
    events = user_events(spark, base)
    start, end = event_day_bounds(events)
    return act.datelist_backfill(events, "user_id", "event_date", start, end)


USERS_DATELIST_LOAD_SQL = (
    "WITH" + READABLE_EVENTS_CTE + """,
cal AS (SELECT CAST(g.d AS DATE) AS d FROM unnest(generate_series(DATE '2023-01-01', DATE '2023-01-31', INTERVAL 1 DAY)) AS g(d))
SELECT ud.user_id, list(ud.day ORDER BY ud.day DESC) AS dates_active, cal.d AS date
FROM cal JOIN ud ON ud.day <= cal.d AND ud.day >= DATE '2023-01-01'
GROUP BY ud.user_id, cal.d
"""
)


def fold_datelists(spark: SparkSession, base: str, days: list[dt.date], path: str) -> None:
    """Maintains the users_cumulated table at ``path`` one day at a time. The
    events of the span are reduced once to distinct (user, day) pairs, stored
    by day; each day then reads its own pairs and the stored snapshot of the
    day before (each pruned to one partition), applies the step and stores
    the new snapshot, which also cuts the lineage between days.

    The first day continues from the snapshot that the table holds of the day
    before, so a table can be carried on or a day repeated at any time."""
    active_path = workspace(spark, "active_days")
    events = user_events(spark, base, (days[0], days[-1]))
    active = events.select(F.col("user_id").cast("string").alias("user_id"), F.col("event_date").alias("date_active"))
    write_snapshot(active.distinct(), active_path, ["date_active"])
    before = previous_snapshot(spark, path, "date", days[0] - dt.timedelta(days=1), USERS_CUMULATED_SCHEMA)
    for i, day in enumerate(days):
        if i == 0:
            prev = before or spark.createDataFrame([], USERS_CUMULATED_SCHEMA)
        else:
            prev = read_partition(spark, path, {"date": days[i - 1]}, USERS_CUMULATED_SCHEMA)
        today = read_partition(spark, active_path, {"date_active": day}, active.schema)
        step = act.datelist_step(prev, today, day)
        write_snapshot(step, path, ["date"])
    require_primary_key(read_table_at(spark, path, USERS_CUMULATED_SCHEMA), ["user_id", "date"], "users_cumulated")


def users_datelist_load(spark: SparkSession, base: str) -> DataFrame:
    """Maintains users_cumulated for each day of January 2023, one stored
    snapshot per day, each built from the previous day's snapshot."""
    path = workspace(spark, "users_cumulated") + "/users_cumulated"
    fold_datelists(spark, base, days_between(*JANUARY), path)
    return read_table_at(spark, path, USERS_CUMULATED_SCHEMA).select("user_id", "dates_active", "date")


USERS_DATELIST_FOLD_SQL = (
    "WITH" + READABLE_EVENTS_CTE + """
SELECT user_id, list(day ORDER BY day DESC) AS dates_active, DATE '2023-01-31' AS date
FROM ud WHERE day BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
GROUP BY user_id
"""
)


def users_datelist_fold(spark: SparkSession, base: str) -> DataFrame:
    """Steps the January date lists one day at a time and returns the final
    state, which equals the one-pass snapshot of 2023-01-31."""
    path = workspace(spark, "users_datelist_fold") + "/users_cumulated"
    fold_datelists(spark, base, days_between(*JANUARY), path)
    return (
        read_table_at(spark, path, USERS_CUMULATED_SCHEMA)
        .where(F.col("date") == F.lit(_d(JANUARY[1])))
        .select("user_id", "dates_active", "date")
    )


USERS_DATELIST_STEP_SQL = USERS_DATELIST_FOLD_SQL


def users_datelist_step(spark: SparkSession, base: str) -> DataFrame:
    """Advances the 2023-01-30 date lists to 2023-01-31 by one step."""
    events = user_events(spark, base, JANUARY)
    prev = act.datelist_as_of(events, "user_id", "event_date", JANUARY[0], "2023-01-30")
    today = act.daily_active(events, "user_id", "event_date", "2023-01-31")
    return act.datelist_step(prev, today, "2023-01-31")


# ---------------------------------------------------------------- bitmaps


ACTIVE_USERS_ENTRY_SQL = (
    "WITH" + READABLE_EVENTS_CTE + """,
aged AS (
    SELECT user_id, date_diff('day', day, DATE '2023-01-31') AS age FROM ud
    WHERE day BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
)
SELECT user_id,
       CAST(sum(CAST(1 AS BIGINT) << (31 - age)) AS BIGINT) AS bitmap,
       lpad(bin(CAST(sum(CAST(1 AS BIGINT) << (31 - age)) AS BIGINT)), 32, '0') AS bits,
       CAST(count(*) AS INTEGER) AS days_in_month,
       CAST(count(*) FILTER (WHERE age < 7) AS INTEGER) AS days_in_week,
       CAST(count(*) FILTER (WHERE age < 1) AS INTEGER) AS days_in_day,
       count(*) > 0 AS is_monthly_active,
       count(*) FILTER (WHERE age < 7) > 0 AS is_weekly_active,
       count(*) FILTER (WHERE age < 1) > 0 AS is_daily_active
FROM aged GROUP BY user_id
"""
)


BITMAP_COLUMNS = (
    "user_id", "bitmap", "bits", "days_in_month", "days_in_week", "days_in_day",
    "is_monthly_active", "is_weekly_active", "is_daily_active",
)


def _bitmap_report(snapshot: DataFrame, anchor: str, days: int = 31) -> DataFrame:
    return act.activity_flags(act.activity_bitmap(snapshot, "dates_active", anchor, days)).select(*BITMAP_COLUMNS)


def active_users_entry(spark: SparkSession, base: str) -> DataFrame:
    """As of 2023-01-31: each user's 32-bit January activity bitmap and
    whether they were active in the last day, week and month."""
    snap = act.datelist_as_of(user_events(spark, base, JANUARY), "user_id", "event_date", *JANUARY)
    return _bitmap_report(snap, JANUARY[1])


ACTIVITY_BITMAP_LATEST_SQL = (
    "WITH" + READABLE_EVENTS_CTE + """,
aged AS (
    SELECT user_id, date_diff('day', day, DATE '2023-02-28') AS age FROM ud
    WHERE day BETWEEN DATE '2023-01-29' AND DATE '2023-02-28'
)
SELECT user_id,
       CAST(sum(CAST(1 AS BIGINT) << (31 - age)) AS BIGINT) AS bitmap,
       lpad(bin(CAST(sum(CAST(1 AS BIGINT) << (31 - age)) AS BIGINT)), 32, '0') AS bits,
       CAST(count(*) AS INTEGER) AS days_in_month,
       CAST(count(*) FILTER (WHERE age < 7) AS INTEGER) AS days_in_week,
       CAST(count(*) FILTER (WHERE age < 1) AS INTEGER) AS days_in_day,
       count(*) > 0 AS is_monthly_active,
       count(*) FILTER (WHERE age < 7) > 0 AS is_weekly_active,
       count(*) FILTER (WHERE age < 1) > 0 AS is_daily_active
FROM aged GROUP BY user_id
"""
)


def activity_bitmap_latest(spark: SparkSession, base: str) -> DataFrame:
    """Bitmap and flags over the 31 days ending 2023-02-28, for users active
    in that window. Only the window's days are folded into the lists."""
    anchor = "2023-02-28"
    window_start = _d(anchor) - dt.timedelta(days=30)
    events = user_events(spark, base, (window_start, anchor))
    snap = act.datelist_as_of(events, "user_id", "event_date", window_start, anchor)
    return _bitmap_report(snap, anchor)


ACTIVITY_BITMAP_AS_WRITTEN_SQL = (
    "WITH" + READABLE_EVENTS_CTE + """,
snap AS (SELECT user_id, day FROM ud WHERE day BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'),
packed AS (
    SELECT user_id,
           CAST(coalesce(sum(CASE WHEN day <= DATE '2023-01-30'
                                  THEN CAST(1 AS BIGINT) << (31 - date_diff('day', day, DATE '2023-01-30')) END), 0) AS BIGINT) AS bitmap
    FROM snap GROUP BY user_id
)
SELECT user_id, bitmap, lpad(bin(bitmap), 32, '0') AS bits FROM packed
"""
)


def activity_bitmap_as_written(spark: SparkSession, base: str) -> DataFrame:
    """The original bitmap convention as of 2023-01-31: the top bit is the day
    before, and the snapshot day itself is cut off (anchor one day back, a
    30-day window)."""
    snap = act.datelist_as_of(user_events(spark, base, JANUARY), "user_id", "event_date", *JANUARY)
    return act.activity_bitmap(snap, "dates_active", "2023-01-30", days=30).select("user_id", "bitmap", "bits")


# ---------------------------------------------------------------- counts

ACTIVE_USER_COUNTS_DAILY_SQL = (
    "WITH" + READABLE_EVENTS_CTE + """,
jan AS (SELECT * FROM ud WHERE day BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'),
cal AS (SELECT CAST(g.d AS DATE) AS d FROM unnest(generate_series(DATE '2023-01-01', DATE '2023-01-31', INTERVAL 1 DAY)) AS g(d))
SELECT cal.d AS date,
       count(DISTINCT jan.user_id) FILTER (WHERE jan.day = cal.d) AS daily_users,
       count(DISTINCT jan.user_id) FILTER (WHERE jan.day > cal.d - INTERVAL 7 DAY) AS weekly_users,
       count(DISTINCT jan.user_id) AS monthly_users
FROM cal LEFT JOIN jan ON jan.day <= cal.d
GROUP BY cal.d
"""
)


def active_user_counts_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per day of January 2023: users active that day, in the trailing seven
    days and in the month so far.

    Computed from distinct (user, day) pairs rather than from 31 stored
    snapshots: the day count is a plain count, the week count spreads each
    pair over at most seven days, and the month count is a running sum of
    first active days, so no step multiplies the data by the month's length."""
    start, end = (_d(x) for x in JANUARY)
    ud = (
        user_events(spark, base, (start, end))
        .select(F.col("user_id"), F.col("event_date").alias("day"))
        .distinct()
    )
    daily = ud.groupBy(F.col("day").alias("date")).agg(F.count(F.lit(1)).alias("daily_users"))
    weekly = (
        ud.select(
            "user_id",
            F.explode(F.sequence(F.col("day"), F.least(F.date_add("day", 6), F.lit(end)))).alias("date"),
        )
        .groupBy("date")
        .agg(F.countDistinct("user_id").alias("weekly_users"))
    )
    firsts = (
        ud.groupBy("user_id")
        .agg(F.min("day").alias("date"))
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("_new"))
    )
    spine = act.date_spine_between(spark, start, end).select("date")
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spine.join(daily, "date", "left")
        .join(weekly, "date", "left")
        .join(firsts, "date", "left")
        .select(
            "date",
            F.coalesce("daily_users", F.lit(0)).cast("bigint").alias("daily_users"),
            F.coalesce("weekly_users", F.lit(0)).cast("bigint").alias("weekly_users"),
            F.sum(F.coalesce("_new", F.lit(0))).over(running).cast("bigint").alias("monthly_users"),
        )
    )


# ---------------------------------------------------------------- growth

USER_GROWTH_ACCOUNTING_SQL = (
    "WITH" + READABLE_EVENTS_CTE + """,
jan AS (SELECT * FROM ud WHERE day BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'),
firsts AS (SELECT user_id, min(day) AS first_day FROM jan GROUP BY user_id),
cal AS (SELECT CAST(g.d AS DATE) AS d FROM unnest(generate_series(DATE '2023-01-01', DATE '2023-01-31', INTERVAL 1 DAY)) AS g(d)),
states AS (
    SELECT c.d AS date,
           CASE WHEN f.first_day = c.d THEN 'new'
                WHEN t.user_id IS NOT NULL AND y.user_id IS NOT NULL THEN 'retained'
                WHEN t.user_id IS NOT NULL THEN 'resurrected'
                WHEN y.user_id IS NOT NULL THEN 'churned'
                ELSE 'stale' END AS state
    FROM cal c JOIN firsts f ON f.first_day <= c.d
    LEFT JOIN jan t ON t.user_id = f.user_id AND t.day = c.d
    LEFT JOIN jan y ON y.user_id = f.user_id AND y.day = c.d - INTERVAL 1 DAY
)
SELECT date, state, count(*) AS users FROM states GROUP BY date, state
"""
)


def user_growth_accounting(spark: SparkSession, base: str) -> DataFrame:
    """Per day of January 2023, signed-in users by growth state: new,
    retained, resurrected, churned or stale, read off the daily date-list
    snapshots."""
    snaps = act.datelist_backfill(user_events(spark, base, JANUARY), "user_id", "event_date", *JANUARY)
    return act.growth_accounting(snaps)


USER_RETENTION_COHORTS_SQL = (
    "WITH" + READABLE_EVENTS_CTE + """,
weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', day) AS DATE) AS w FROM ud),
cohorts AS (SELECT user_id, min(w) AS c FROM weeks GROUP BY user_id),
counts AS (
    SELECT c.c AS cohort_start, w.w AS period_start, count(*) AS active_users
    FROM weeks w JOIN cohorts c USING (user_id) GROUP BY c.c, w.w
),
sizes AS (SELECT cohort_start, active_users AS cohort_users FROM counts WHERE cohort_start = period_start)
SELECT cohort_start, period_start, CAST(date_diff('day', cohort_start, period_start) / 7 AS INTEGER) AS periods_since,
       cohort_users, active_users, active_users / cohort_users AS share
FROM counts JOIN sizes USING (cohort_start)
"""
)


def user_retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Signed-in users by the week (from Monday) of their first event, and
    per later week of the log how many were active and their share."""
    return act.retention_cohorts(user_events(spark, base), "user_id", "event_date", "week")


ACTIVITY_BITMAP_FOLD_SQL = ACTIVE_USERS_ENTRY_SQL


def fold_bitmaps(spark: SparkSession, base: str, days: list[dt.date], path: str) -> None:
    """Maintains user_bitmaps at ``path``, a snapshot per day, from the day before and
    the day's active users. The first of ``days`` continues from the snapshot that the
    table holds of the day before."""
    active_path = workspace(spark, "active_days")
    active = user_events(spark, base, (days[0], days[-1])).select(F.col("user_id").cast("string").alias("user_id"), "event_date")
    write_snapshot(active.distinct(), active_path, ["event_date"])
    before = previous_snapshot(spark, path, "date", days[0] - dt.timedelta(days=1), BITMAP_SCHEMA)
    for i, day in enumerate(days):
        if i:
            before = read_partition(spark, path, {"date": days[i - 1]}, BITMAP_SCHEMA)
        today = read_partition(spark, active_path, {"event_date": day}, active.schema)
        write_snapshot(act.bitmap_step(before or spark.createDataFrame([], BITMAP_SCHEMA), today, day), path, ["date"])


def activity_bitmap_fold(spark: SparkSession, base: str) -> DataFrame:
    """January's activity bitmaps rolled on one day at a time, as of 2023-01-31. The
    state is one number per user and never reads a date list."""
    path = workspace(spark, "activity_bitmap_fold") + "/user_bitmaps"
    fold_bitmaps(spark, base, days_between(*JANUARY), path)
    last = read_partition(spark, path, {"date": _d(JANUARY[1])}, BITMAP_SCHEMA)
    flags = act.activity_flags(last.withColumn("bits", bitmap_bits("bitmap")))
    return flags.select(*BITMAP_COLUMNS)


ACTIVE_USERS_ANY_PERIOD_SQL = (
    "WITH"
    + READABLE_EVENTS_CTE
    + """,
cal AS (SELECT CAST(g.d AS DATE) AS d FROM unnest(generate_series(DATE '2023-01-01', DATE '2023-02-28', INTERVAL 1 DAY)) AS g(d))
SELECT s.d AS start_date, e.d AS end_date, CAST(count(DISTINCT ud.user_id) AS DOUBLE) AS users
FROM cal s JOIN cal e ON s.d <= e.d LEFT JOIN ud ON ud.day BETWEEN s.d AND e.d
GROUP BY s.d, e.d
"""
)


def store_daily_sketches(spark: SparkSession, base: str, first: str, last: str, path: str) -> None:
    """Stores a sketch of the users of each day from ``first`` to ``last``. A repeated
    run replaces only the days it covers."""
    write_snapshot(act.daily_sketches(user_events(spark, base, (first, last)), "user_id", "event_date"), path, ["date"])


def active_users_any_period(spark: SparkSession, base: str) -> DataFrame:
    """About how many users were active in each range of days of January and February
    2023, within 2%, read off one stored sketch per day."""
    path, span = workspace(spark, "daily_user_sketches"), ("2023-01-01", "2023-02-28")
    store_daily_sketches(spark, base, *span, path)
    sketches = read_table_at(spark, path, "users binary, date date")
    return act.active_in_ranges(sketches, *span)
