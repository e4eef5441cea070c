"""Declared schemas of the raw feeds and typed readers over them.

Reading with a declared schema keeps a job's types fixed whatever the files
hold, and lets Parquet prune columns and push filters from the first scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronofold.functions.text import readable_timestamp

TEAMS_SCHEMA = T.StructType(
    [
        T.StructField("team_id", T.LongType()),
        T.StructField("abbreviation", T.StringType()),
        T.StructField("nickname", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("arena", T.StringType()),
        T.StructField("yearfounded", T.IntegerType()),
    ]
)

GAMES_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("game_date_est", T.DateType()),
        T.StructField("game_status_text", T.StringType()),
        T.StructField("home_team_id", T.LongType()),
        T.StructField("visitor_team_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("pts_home", T.IntegerType()),
        T.StructField("fg_pct_home", T.DoubleType()),
        T.StructField("pts_away", T.IntegerType()),
        T.StructField("fg_pct_away", T.DoubleType()),
        T.StructField("home_team_wins", T.IntegerType()),
    ]
)

# The sixteen integer box-score measures, in delivered order.
BOX_SCORE_MEASURES: tuple[str, ...] = (
    "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb",
    "reb", "ast", "stl", "blk", "TO", "pf", "pts", "plus_minus",
)

GAME_DETAILS_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("team_abbreviation", T.StringType()),
        T.StructField("team_city", T.StringType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("nickname", T.StringType()),
        T.StructField("start_position", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("min", T.StringType()),
    ]
    + [T.StructField(m, T.IntegerType()) for m in BOX_SCORE_MEASURES]
)

PLAYER_SEASONS_SCHEMA = T.StructType(
    [
        T.StructField("player_name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("height", T.StringType()),
        T.StructField("weight", T.IntegerType()),
        T.StructField("college", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("draft_year", T.StringType()),
        T.StructField("draft_round", T.StringType()),
        T.StructField("draft_number", T.StringType()),
        T.StructField("gp", T.IntegerType()),
        T.StructField("pts", T.DoubleType()),
        T.StructField("reb", T.DoubleType()),
        T.StructField("ast", T.DoubleType()),
        T.StructField("net_rating", T.DoubleType()),
        T.StructField("season", T.IntegerType()),
    ]
)

WEB_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("user_id", T.DecimalType(38, 0)),
        T.StructField("device_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("event_time", T.StringType()),
    ]
)

BOXSCORE_FETCHES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("game_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "teams": TEAMS_SCHEMA,
    "games": GAMES_SCHEMA,
    "game_details": GAME_DETAILS_SCHEMA,
    "player_seasons": PLAYER_SEASONS_SCHEMA,
    "web_events": WEB_EVENTS_SCHEMA,
    "boxscore_fetches": BOXSCORE_FETCHES_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    """Location of the table ``name`` under the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``name`` from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def with_event_time(web_events: DataFrame, text: str = "event_time") -> DataFrame:
    """Adds ``event_ts`` (timestamp without zone, NULL when unreadable) and
    its calendar day ``event_date``."""
    ts = readable_timestamp(text)
    return web_events.withColumn("event_ts", ts).withColumn("event_date", F.to_date("event_ts"))


def day_prefix(day: str, text: str = "event_time") -> Column:
    """A filter implied by "``text`` reads as a time on ``day``". It reaches
    the Parquet scan as a string-prefix predicate, so row groups of other days
    are skipped before parsing."""
    return F.col(text).startswith(day)


def day_range(start: dt.date, end: dt.date, text: str = "event_time") -> Column:
    """A filter implied by "``text`` reads as a time from ``start`` to ``end``",
    both included. It reaches the Parquet scan as bounds on the text."""
    return (F.col(text) >= start.isoformat()) & (F.col(text) < (end + dt.timedelta(days=1)).isoformat())


def signed_in_events(web_events: DataFrame) -> DataFrame:
    """Rows with a user and a readable time: user_id, event_ts, event_date,
    url. Repeated rows are kept."""
    return (
        with_event_time(web_events)
        .where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
        .select("user_id", "event_ts", "event_date", "url")
    )
