"""Shared pieces of the jobs over the league and web-log tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofold.sources.tables import day_range, read_table, signed_in_events, with_event_time


def web_events(spark: SparkSession, base: str) -> DataFrame:
    """The raw web log."""
    return read_table(spark, base, "web_events")


def typed_web_events(spark: SparkSession, base: str) -> DataFrame:
    """The web log with ``event_ts`` and ``event_date`` (NULL when the time
    does not read)."""
    return with_event_time(web_events(spark, base))


def user_events(spark: SparkSession, base: str, days: tuple[dt.date | str, dt.date | str] | None = None) -> DataFrame:
    """Signed-in events with a readable time, repeats kept; with ``days``, only
    those from its first to its last day. Row groups of the log without such
    days aren't read."""
    log = web_events(spark, base)
    if days is not None:
        first, last = (d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in days)
        log = log.where(day_range(first, last))
    return signed_in_events(log)


def days_between(start: str, end: str) -> list[dt.date]:
    """Calendar days from ``start`` to ``end``, both included."""
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]


def event_day_bounds(events: DataFrame, day_col: str = "event_date") -> tuple[dt.date, dt.date]:
    """Earliest and latest event day, as two scalars on the driver."""
    row = events.agg(F.min(day_col).alias("s"), F.max(day_col).alias("e")).first()
    return row["s"], row["e"]
