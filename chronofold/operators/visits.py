"""What users do one after the other: funnels of steps, and visits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def funnel(events: DataFrame, key: str, ts: str, steps: Sequence[Column]) -> DataFrame:
    """When each key reached each step: ``step_1`` is its earliest event that meets
    the first condition of ``steps``, every further one its earliest event later
    than the step before that meets the next condition, or NULL.

    Each step is a join with the times of the step before and a minimum that
    combines per task, so the events of one key are never gathered."""
    reached = events.where(steps[0]).groupBy(key).agg(F.min(ts).alias("step_1"))
    for number, condition in enumerate(steps[1:], 2):
        later = events.where(condition).select(key, ts).join(reached.select(key, f"step_{number - 1}"), key)
        times = later.where(F.col(ts) > F.col(f"step_{number - 1}")).groupBy(key).agg(F.min(ts).alias(f"step_{number}"))
        reached = reached.join(times, key, "left")
    return reached


VISIT_COLUMNS = ("user_id", "session_start", "session_end", "num_events", "landing_url")
MAX_GAP = "INTERVAL 30 MINUTES"


def _joined(parts: DataFrame, within: Sequence[str]) -> DataFrame:
    """Joins parts of visits that are close enough, among rows equal in ``within``."""
    order = Window.partitionBy(*within).orderBy("session_start", "session_end")
    seen = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    first = F.coalesce(F.col("session_start") > seen + F.expr(MAX_GAP), F.lit(True))
    numbered = parts.withColumn("_first", first.cast("long")).withColumn("_visit", F.sum("_first").over(order))
    # Of parts that start at the same time, the least url.
    landing = F.min(F.struct("session_start", F.col("landing_url").isNull(), "landing_url"))["landing_url"]
    return numbered.groupBy(*within, "_visit").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("num_events").alias("num_events"), landing.alias("landing_url"),
    ).drop("_visit")


def merge_visits(parts: DataFrame) -> DataFrame:
    """Visits put together from ``parts`` of visits (``VISIT_COLUMNS``): parts of a user
    with no more than 30 minutes between them become one, and so do overlapping ones.

    Merging is associative: parts can come from any split of the events. A user's
    parts are first joined within each hour, so even a user with a large share of all
    events leaves few parts to be joined in one task."""
    hours = _joined(parts.withColumn("_hour", F.date_trunc("hour", "session_start")), ["user_id", "_hour"])
    return _joined(hours.drop("_hour"), ["user_id"]).select(*VISIT_COLUMNS)


def event_visits(events: DataFrame) -> DataFrame:
    """The visits in ``events`` (user_id, event_ts, url)."""
    moments = events.groupBy("user_id", "event_ts").agg(F.count(F.lit(1)).alias("num_events"), F.min("url").alias("landing_url"))
    return merge_visits(
        moments.select("user_id", F.col("event_ts").alias("session_start"), F.col("event_ts").alias("session_end"), "num_events", "landing_url")
    )
