"""Streaming jobs: the web log read as a stream keeps the latest date lists,
the daily site_hits counts, the monthly metric arrays and the visits current.

Each job runs its stream until the landed files are consumed, then starts it
again from the same checkpoint, as after a stop: the restart must find
nothing new to do and leave the tables unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronofold.jobs.activity import READABLE_EVENTS_CTE
from chronofold.jobs.metrics import ARRAY_COLUMNS, METRIC_ARRAYS_LOAD_SQL
from chronofold.session import workspace
from chronofold.sinks.versions import read_version
from chronofold.sources.tables import table_path
from chronofold.streaming import web_log

STREAM_USERS_DATELIST_SQL = (
    "WITH"
    + READABLE_EVENTS_CTE
    + """
SELECT user_id, list(day ORDER BY day DESC) AS dates_active, (SELECT max(day) FROM ud) AS date
FROM ud GROUP BY user_id
"""
)

STREAM_DAILY_SITE_HITS_SQL = (
    "WITH" + READABLE_EVENTS_CTE + "SELECT user_id, day AS date, count(*) AS site_hits FROM ev GROUP BY user_id, day"
)

STREAM_METRIC_ARRAYS_SQL = METRIC_ARRAYS_LOAD_SQL

STREAM_WEB_SESSIONS_SQL = (
    "WITH"
    + READABLE_EVENTS_CTE
    + """,
e AS (SELECT user_id, ts, url FROM readable WHERE user_id IS NOT NULL AND ts IS NOT NULL),
starts AS (
    SELECT *, CASE WHEN ts <= lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh FROM e
),
numbered AS (
    SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY ts, fresh DESC ROWS UNBOUNDED PRECEDING) AS visit FROM starts
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS num_events,
       arg_min(url, (ts, url)) AS landing_url
FROM numbered GROUP BY user_id, visit
"""
)


def _twice(run, spark: SparkSession, base: str, name: str, between=None) -> str:
    """Runs a stream, then ``between`` on its table, then the stream again."""
    root = workspace(spark, name)
    table, checkpoint = f"{root}/table", f"{root}/checkpoint"
    run(spark, table_path(base, "web_events"), table, checkpoint)
    if between is not None:
        between(spark, table)
    run(spark, table_path(base, "web_events"), table, checkpoint)
    return table


def stream_users_datelist(spark: SparkSession, base: str) -> DataFrame:
    """Every user's latest date list, kept current from the streamed web log."""
    table = _twice(web_log.stream_datelist, spark, base, "stream_users_datelist", web_log.compact_datelists)
    return web_log.latest_datelists(spark, table)


def stream_daily_site_hits(spark: SparkSession, base: str) -> DataFrame:
    """site_hits per user and day from the streamed web log, late rows on
    their own day."""
    table = _twice(web_log.stream_daily_counts, spark, base, "stream_daily_site_hits", web_log.compact_counts)
    return web_log.latest_counts(spark, table)


def stream_metric_arrays(spark: SparkSession, base: str) -> DataFrame:
    """The monthly site_hits arrays, kept current from the streamed web log."""
    table = _twice(web_log.stream_metric_arrays, spark, base, "stream_metric_arrays")
    return read_version(spark, table).select(*ARRAY_COLUMNS)


def stream_web_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Every signed-in user's visits from the streamed web log: requests with no more
    than 30 minutes between them."""
    table = _twice(web_log.stream_visits, spark, base, "stream_web_sessions", web_log.compact_visits)
    return web_log.latest_visits(spark, table)
