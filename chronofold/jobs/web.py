"""Web-log jobs on layout and skew: the quality report, the heaviest users,
salted and split processing of the crawler account, sorted partitioned
writes and their file report, plus box-score joins with a chosen strategy
and a bucketed layout."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofold.jobs.activity import READABLE_EVENTS_CTE
from chronofold.jobs.common import typed_web_events, user_events
from chronofold.jobs.ingest import read_feed
from chronofold.jobs.metrics import site_hits
from chronofold.plans import joins, layout, skew
from chronofold.session import workspace
from chronofold.sources import ingest as land
from chronofold.sources.tables import read_table

# The span the web log is expected to cover: [start, end).
SPAN = ("2023-01-01", "2023-03-01")
QUALITY_RULES = ("anonymous", "null_time", "unreadable_time", "replayed", "outside_span")


def sort_order() -> list:
    """Low-cardinality columns first: host, then user (NULLs first), then time."""
    return [F.col("host"), F.col("user_id").asc_nulls_first(), F.col("event_ts")]

WEB_EVENTS_QUALITY_REPORT_SQL = (
    "WITH"
    + READABLE_EVENTS_CTE
    + """,
grouped AS (SELECT *, count(*) AS n FROM readable GROUP BY ALL),
counts AS (
    SELECT coalesce(sum(n) FILTER (WHERE user_id IS NULL), 0) AS anonymous,
           coalesce(sum(n) FILTER (WHERE event_time IS NULL), 0) AS null_time,
           coalesce(sum(n) FILTER (WHERE event_time IS NOT NULL AND ts IS NULL), 0) AS unreadable_time,
           coalesce(sum(n - 1), 0) AS replayed,
           coalesce(sum(n) FILTER (WHERE ts < TIMESTAMP '2023-01-01' OR ts >= TIMESTAMP '2023-03-01'), 0)
             AS outside_span
    FROM grouped
)
SELECT rule, CAST(rows AS BIGINT) AS rows
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME rule VALUE rows)
"""
)


def web_events_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the web log per quality problem, all five always reported.
    One grouping over all columns finds exact replays; the other counts are
    read off the same groups."""
    raw = typed_web_events(spark, base)
    cols = ["url", "referrer", "user_id", "device_id", "host", "event_time"]
    groups = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"), F.first("event_ts").alias("ts"))
    start, end = (F.to_timestamp_ntz(F.lit(f"{d} 00:00:00")) for d in SPAN)
    n = F.col("n")
    counts = groups.agg(
        F.sum(F.when(F.col("user_id").isNull(), n)).alias("anonymous"),
        F.sum(F.when(F.col("event_time").isNull(), n)).alias("null_time"),
        F.sum(F.when(F.col("event_time").isNotNull() & F.col("ts").isNull(), n)).alias("unreadable_time"),
        F.sum(n - 1).alias("replayed"),
        F.sum(F.when((F.col("ts") < start) | (F.col("ts") >= end), n)).alias("outside_span"),
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("rows"))
                    for r in QUALITY_RULES
                ]
            )
        )
    )


EVENTS_SKEW_PROFILE_SQL = """
WITH c AS (SELECT user_id, count(*) AS rows FROM web_events GROUP BY user_id),
r AS (SELECT *, row_number() OVER (ORDER BY rows DESC, user_id ASC NULLS FIRST) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, user_id, rows, rows / (SELECT count(*) FROM web_events) AS share
FROM r WHERE rank <= 10
"""


def events_skew_profile(spark: SparkSession, base: str) -> DataFrame:
    """The ten heaviest user_id values of the web log and their share."""
    return skew.skew_profile(read_table(spark, base, "web_events"), "user_id", 10).select(
        "rank", "user_id", "rows", "share"
    )


SALTED_USER_AGGREGATE_SQL = (
    "WITH"
    + READABLE_EVENTS_CTE
    + """
SELECT user_id, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(sum(length(url)) AS BIGINT) AS url_chars, sum(length(url)) / count(*) AS mean_url_length
FROM readable WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id
"""
)


def salted_user_aggregate(spark: SparkSession, base: str, salts: int = 16) -> DataFrame:
    """Per signed-in user: events, first and last time and url characters,
    aggregated in two salted stages so the crawler account's rows spread
    over ``salts`` groups first. Equal to a one-stage grouping."""
    events = user_events(spark, base)
    out = skew.salted_aggregate(
        events,
        ["user_id"],
        count="events",
        sums={"url_chars": F.char_length("url").cast("bigint")},
        mins={"first_ts": F.col("event_ts")},
        maxs={"last_ts": F.col("event_ts")},
        means={"mean_url_length": ("url_chars", "events")},
        salts=salts,
    )
    return out.select(
        "user_id", "events", "first_ts", "last_ts", F.col("url_chars").cast("bigint"), "mean_url_length"
    )


HOT_USER_SPLIT_JOIN_SQL = (
    "WITH"
    + READABLE_EVENTS_CTE
    + """,
hits AS (SELECT user_id, day, count(*) AS hits FROM ev GROUP BY user_id, day)
SELECT r.url, r.user_id, r.ts AS event_ts, CAST(r.ts AS DATE) AS date, h.hits AS user_day_hits
FROM readable r JOIN hits h ON r.user_id = h.user_id AND CAST(r.ts AS DATE) = h.day
WHERE r.user_id IS NOT NULL AND r.ts IS NOT NULL
"""
)


def hot_user_split_join(spark: SparkSession, base: str, hot: list | None = None) -> DataFrame:
    """Every signed-in event joined to its user's hit count of that day,
    the heaviest account (found, or given in ``hot``) joined apart."""
    events = user_events(spark, base).select("url", "user_id", "event_ts", F.col("event_date").alias("date"))
    hits = site_hits(user_events(spark, base)).select("user_id", "date", F.col("value").alias("user_day_hits"))
    joined = skew.outlier_split_join(events, hits, ["user_id", "date"], "user_id", hot=hot, top=1)
    return joined.select("url", "user_id", "event_ts", "date", "user_day_hits")


def _landed_events(spark: SparkSession, base: str) -> DataFrame:
    landed, _ = land.land_web_events(read_feed(spark, base, "web_events"))
    return landed


SORTED_EVENTS_WRITE_SQL = (
    "WITH"
    + READABLE_EVENTS_CTE
    + """
SELECT DISTINCT url, referrer, user_id, device_id, host, ts AS event_ts, CAST(ts AS DATE) AS event_date
FROM readable WHERE ts IS NOT NULL
"""
)


def sorted_events_write(spark: SparkSession, base: str, scope: str = "local") -> DataFrame:
    """Writes the landed web events partitioned by day, each file sorted by
    host, then user (NULLs first), then time, and reads them back."""
    path = workspace(spark, "web_events_sorted") + "/web_events"
    layout.write_sorted(_landed_events(spark, base), path, ["event_date"], sort_order(), scope)
    return spark.read.parquet(path).select(*land.LANDED_EVENT_COLUMNS)


EVENTS_LAYOUT_REPORT_SQL = (
    "WITH"
    + READABLE_EVENTS_CTE
    + """
SELECT CAST(ts AS DATE) AS event_date, count(*) AS rows
FROM (SELECT DISTINCT url, referrer, user_id, device_id, host, ts FROM readable WHERE ts IS NOT NULL)
GROUP BY 1
"""
)


def events_layout_report(spark: SparkSession, base: str) -> DataFrame:
    """Files, bytes and rows per day partition of the sorted web events table."""
    path = workspace(spark, "web_events_layout") + "/web_events"
    layout.write_sorted(_landed_events(spark, base), path, ["event_date"], sort_order(), "local")
    return layout.layout_report(spark, path, ["event_date"]).select("event_date", "files", "bytes", "rows")


def sorted_write_compression_gain(spark: SparkSession, base: str) -> DataFrame:
    """Bytes of the landed web events written unsorted (clustered by day
    only) and sorted by low-cardinality columns first, and the saving."""
    root = workspace(spark, "web_events_compression")
    events = _landed_events(spark, base)
    unsorted_path, sorted_path = f"{root}/unsorted", f"{root}/sorted"
    (
        events.hint("rebalance", "event_date")
        .write.mode("overwrite")
        .partitionBy("event_date")
        .parquet(unsorted_path)
    )
    layout.write_sorted(events, sorted_path, ["event_date"], sort_order(), "local")
    u = layout.table_bytes(spark, unsorted_path).select(
        F.col("files").alias("unsorted_files"), F.col("bytes").alias("unsorted_bytes")
    )
    s = layout.table_bytes(spark, sorted_path).select(
        F.col("files").alias("sorted_files"), F.col("bytes").alias("sorted_bytes")
    )
    u_row, s_row = u.first(), s.first()
    return spark.createDataFrame(
        [(u_row["unsorted_files"], u_row["unsorted_bytes"], s_row["sorted_files"], s_row["sorted_bytes"])],
        "unsorted_files bigint, unsorted_bytes bigint, sorted_files bigint, sorted_bytes bigint",
    ).withColumn("saving", 1 - F.col("sorted_bytes") / F.col("unsorted_bytes"))


LOOKUP_FILES = 64


def events_lookup_cost(spark: SparkSession, base: str) -> DataFrame:
    """The share of the web log's files that a search for one user, or for one day, has
    to open: with rows sorted by user and time, and laid out along a curve through both."""
    root = workspace(spark, "events_lookup_cost")
    # Both layouts read the events more than once; their times are parsed here only.
    events = user_events(spark, base)
    events.write.parquet(f"{root}/events")
    events = spark.read.schema(events.schema).parquet(f"{root}/events")
    numbers = {"user_id": F.col("user_id"), "event_date": F.unix_date("event_date")}
    events.repartitionByRange(LOOKUP_FILES, "user_id", "event_ts").sortWithinPartitions("user_id", "event_ts").write.parquet(f"{root}/sorted")
    layout.write_clustered(events, f"{root}/curve", list(numbers.values()), LOOKUP_FILES)
    costs = [
        layout.mean_file_span(spark.read.parquet(f"{root}/{name}"), number).select(
            F.lit(name).alias("layout"), F.lit(column).alias("search_by"), "mean_span"
        )
        for name in ("sorted", "curve")
        for column, number in numbers.items()
    ]
    return reduce(DataFrame.unionByName, costs)


# ---------------------------------------------------------------- box-score joins

DETAILS_TEAM_JOIN_SQL = """
SELECT d.game_id, d.team_id, d.player_id, d.pts, t.nickname, t.city, t.yearfounded
FROM game_details d JOIN (SELECT DISTINCT * FROM teams) t ON d.team_id = t.team_id
"""


def details_team_join(spark: SparkSession, base: str, strategy: str = "broadcast") -> DataFrame:
    """Team attributes on every box-score line; ``strategy`` picks a
    broadcast (size-checked) or sort-merge join and never changes the rows."""
    details = read_table(spark, base, "game_details").select("game_id", "team_id", "player_id", "pts")
    teams = read_table(spark, base, "teams").select("team_id", "nickname", "city", "yearfounded").distinct()
    return joins.hinted_join(details, teams, "team_id", "inner", strategy).select(
        "game_id", "team_id", "player_id", "pts", "nickname", "city", "yearfounded"
    )


BUCKETED_DETAILS_GAMES_JOIN_SQL = """
SELECT d.game_id, d.team_id, d.player_id, d.pts, g.game_date_est, g.season, d.team_id = g.home_team_id AS is_home
FROM game_details d JOIN games g ON d.game_id = g.game_id
"""


def bucketed_details_games_join(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Box-score lines and games stored bucketed by game_id into the same
    power-of-two bucket count, then joined without a shuffle. By default the
    number of lines sets the count."""
    root = workspace(spark, "bucketed_join")
    details = read_table(spark, base, "game_details").select("game_id", "team_id", "player_id", "pts")
    games = read_table(spark, base, "games").select("game_id", "game_date_est", "season", "home_team_id")
    joined = joins.bucketed_join(spark, details, games, "game_id", buckets or joins.bucket_count(details), root)
    return joined.select(
        "game_id", "team_id", "player_id", "pts", "game_date_est", "season",
        (F.col("team_id") == F.col("home_team_id")).alias("is_home"),
    )
