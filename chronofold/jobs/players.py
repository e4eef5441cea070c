"""Players dimension jobs: the cumulative players table built from the
season-stats feed, its steps, backfills, stored partitions and the helpers
that read one snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofold.functions.tiers import SCORING_LABELS, tier_of
from chronofold.operators import checks
from chronofold.operators import cumulative as cum
from chronofold.session import workspace
from chronofold.sinks.tables import previous_snapshot, read_partition, snapshot_lookup, write_snapshot
from chronofold.sources.tables import read_table

# The seasons the dimension covers, both included.
FIRST_SEASON, LAST_SEASON = 1996, 2022
PLAYER_KEY = "player_name"
# Slowly varying text attributes of a player.
PLAYER_ATTRS = ("height", "college", "country", "draft_year", "draft_round", "draft_number")
# Per-season statistics kept in the history, period first.
SEASON_STATS = ("season", "pts", "ast", "reb", "weight")
PLAYERS_COLUMNS = (PLAYER_KEY,) + PLAYER_ATTRS + ("seasons", "scoring_class", "is_active", "current_season")
RECENCY_COLUMNS = (PLAYER_KEY,) + PLAYER_ATTRS + (
    "seasons", "scoring_class", "is_active", "years_since_last_active", "current_season",
)


def player_seasons(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "player_seasons")


def players_backfill(
    spark: SparkSession,
    base: str,
    through: int = LAST_SEASON,
    since: int = FIRST_SEASON,
    prefer: str = cum.PREFER_PREVIOUS,
) -> DataFrame:
    """Snapshots ``since`` through ``through`` of the players dimension in
    one pass; ``prefer="current"`` gives the recency variant."""
    return player_snapshots(player_seasons(spark, base), through, since, prefer)


def player_snapshots(
    rows: DataFrame, through: int = LAST_SEASON, since: int = FIRST_SEASON, prefer: str = cum.PREFER_PREVIOUS
) -> DataFrame:
    """The players dimension built from the season rows ``rows``."""
    recency = prefer == cum.PREFER_CURRENT
    snaps = cum.cumulate_backfill(
        rows,
        PLAYER_KEY,
        "season",
        PLAYER_ATTRS,
        SEASON_STATS,
        "pts",
        through=through,
        since=since,
        prefer=prefer,
        track_recency=recency,
    )
    return snaps.select(*(RECENCY_COLUMNS if recency else PLAYERS_COLUMNS))


def players_step(spark: SparkSession, base: str, prev: DataFrame | None, season: int, prefer: str) -> DataFrame:
    recency = prefer == cum.PREFER_CURRENT
    step = cum.cumulate_step(
        prev,
        player_seasons(spark, base),
        PLAYER_KEY,
        "season",
        season,
        PLAYER_ATTRS,
        SEASON_STATS,
        "pts",
        prefer=prefer,
        track_recency=recency,
    )
    return step.select(*(RECENCY_COLUMNS if recency else PLAYERS_COLUMNS))


# ---------------------------------------------------------------- reference SQL


def _players_sql(lo: int, hi: int, prefer: str = "previous", recency: bool = False) -> str:
    """DuckDB SQL for the players snapshots of seasons lo..hi."""
    pick = "arg_min" if prefer == "previous" else "arg_max"
    attrs = ",\n       ".join(f"{pick}({a}, season) FILTER (WHERE {a} IS NOT NULL) AS {a}" for a in PLAYER_ATTRS)
    years = "current_season - max(season) AS years_since_last_active," if recency else ""
    out_years = "CAST(years_since_last_active AS INTEGER) AS years_since_last_active," if recency else ""
    return f"""
WITH ps AS (SELECT DISTINCT * FROM player_seasons),
firsts AS (SELECT player_name, min(season) AS first_season FROM ps GROUP BY player_name),
snap AS (
    SELECT f.player_name, CAST(r.s AS INTEGER) AS current_season
    FROM firsts f JOIN range({lo}, {hi + 1}) AS r(s) ON f.first_season <= r.s
),
joined AS (
    SELECT sn.current_season, ps.* FROM snap sn
    JOIN ps ON ps.player_name = sn.player_name AND ps.season <= sn.current_season
),
agg AS (
    SELECT player_name, current_season,
       {attrs},
       list({{'season': season, 'pts': pts, 'ast': ast, 'reb': reb, 'weight': weight}} ORDER BY season) AS seasons,
       list(pts ORDER BY season DESC)[1] AS last_pts,
       {years}
       max(season) = current_season AS is_active
    FROM joined GROUP BY player_name, current_season
)
SELECT player_name, {", ".join(PLAYER_ATTRS)}, seasons,
       CASE WHEN last_pts > 20 THEN 'star' WHEN last_pts > 15 THEN 'good'
            WHEN last_pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
       is_active, {out_years} current_season
FROM agg
"""


PLAYER_DIMENSION_LOAD_SQL = _players_sql(FIRST_SEASON, LAST_SEASON)
PLAYERS_CUMULATE_STEP_SQL = _players_sql(2001, 2001)
PLAYERS_CUMULATE_STEP_RECENCY_SQL = _players_sql(2001, 2001, "current", True)
PLAYERS_CUMULATE_BACKFILL_RECENCY_SQL = _players_sql(FIRST_SEASON, LAST_SEASON, "current", True)
PLAYERS_CUMULATE_RANGE_SQL = _players_sql(2015, LAST_SEASON)
PLAYERS_SNAPSHOT_LATEST_SQL = _players_sql(LAST_SEASON, LAST_SEASON)
PLAYERS_CUMULATE_FOLD_SQL = PLAYERS_SNAPSHOT_LATEST_SQL

# ---------------------------------------------------------------- jobs


def players_cumulate_step(spark: SparkSession, base: str) -> DataFrame:
    """The 2001 snapshot from the 2000 snapshot and the 2001 season rows, the
    earlier non-null attribute winning."""
    prev = players_backfill(spark, base, through=2000, since=2000)
    return players_step(spark, base, prev, 2001, cum.PREFER_PREVIOUS)


def players_cumulate_step_recency(spark: SparkSession, base: str) -> DataFrame:
    """The 2001 snapshot of the recency variant: current non-null attributes
    win and years since last active are tracked."""
    prev = players_backfill(spark, base, through=2000, since=2000, prefer=cum.PREFER_CURRENT)
    return players_step(spark, base, prev, 2001, cum.PREFER_CURRENT)


def players_cumulate_backfill_recency(spark: SparkSession, base: str) -> DataFrame:
    """Every season's snapshot of the recency variant, 1996 through 2022."""
    return players_backfill(spark, base, prefer=cum.PREFER_CURRENT)


def players_cumulate_range(spark: SparkSession, base: str) -> DataFrame:
    """Only the snapshots of 2015 through 2022, each with full history."""
    return players_backfill(spark, base, since=2015)


def players_snapshot_latest(spark: SparkSession, base: str) -> DataFrame:
    """The 2022 snapshot of the players dimension, all players."""
    return snapshot_lookup(players_backfill(spark, base, since=LAST_SEASON), "current_season", LAST_SEASON)


PLAYER_FIRST_LAST_RATIO_SQL = """
WITH ps AS (SELECT DISTINCT * FROM player_seasons WHERE season <= 2022),
ends AS (SELECT player_name, arg_min(pts, season) AS first_pts, arg_max(pts, season) AS last_pts
         FROM ps GROUP BY player_name)
SELECT player_name, CASE WHEN last_pts = 0 THEN NULL ELSE first_pts / last_pts END AS ratio FROM ends
"""


def player_first_last_ratio(spark: SparkSession, base: str) -> DataFrame:
    """First season's points over last season's, per player of the 2022
    snapshot, highest first."""
    return cum.first_last_ratio(players_snapshot_latest(spark, base), PLAYER_KEY, "seasons", "pts")


PLAYER_HISTORY_UNNEST_SQL = """
SELECT DISTINCT player_name, season, pts, ast, reb, weight FROM player_seasons WHERE season <= 2022
"""


def player_history_unnest(spark: SparkSession, base: str) -> DataFrame:
    """The 2022 snapshot's histories as one row per player and season."""
    return cum.unnest_history(players_snapshot_latest(spark, base), PLAYER_KEY, "seasons")


SCORING_CLASS_TIERS_SQL = """
SELECT DISTINCT player_name, season, pts,
       CASE WHEN pts > 20 THEN 'star' WHEN pts > 15 THEN 'good' WHEN pts > 10 THEN 'average' ELSE 'bad' END
         AS scoring_class
FROM player_seasons
"""


def scoring_class_tiers(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct player season with its scoring tier."""
    rows = player_seasons(spark, base).select(PLAYER_KEY, "season", "pts").distinct()
    return rows.withColumn("scoring_class", tier_of("pts"))


def fold_players(spark: SparkSession, base: str, path: str, first: int = FIRST_SEASON, last: int = LAST_SEASON) -> None:
    """Maintains the players table at ``path`` season by season: each season
    reads the stored previous snapshot (one pruned partition) and that
    season's rows (a pushed-down filter), and stores the result, which also
    cuts the lineage. The first season continues from the snapshot that the
    table holds of the season before, so a table can be carried on or a season
    repeated at any time. Key and class domain are checked on the stored table."""
    schema = players_step(spark, base, None, first, cum.PREFER_PREVIOUS).schema
    before = previous_snapshot(spark, path, "current_season", first - 1, schema)
    for season in range(first, last + 1):
        prev = before if season == first else read_partition(spark, path, {"current_season": season - 1}, schema)
        write_snapshot(players_step(spark, base, prev, season, cum.PREFER_PREVIOUS), path, ["current_season"])
    stored = spark.read.parquet(path)
    checks.require_primary_key(stored, [PLAYER_KEY, "current_season"], "players")
    checks.require_enum(stored, "scoring_class", SCORING_LABELS, "players")


def player_dimension_load(spark: SparkSession, base: str) -> DataFrame:
    """Builds the players dimension one season at a time from 1996 to 2022
    and stores it partitioned by season."""
    path = workspace(spark, "players") + "/players"
    fold_players(spark, base, path)
    return spark.read.parquet(path).select(*PLAYERS_COLUMNS)


def players_cumulate_fold(spark: SparkSession, base: str) -> DataFrame:
    """The last state of the season-by-season fold, which equals the 2022
    snapshot of the one-pass backfill."""
    path = workspace(spark, "players_fold") + "/players"
    fold_players(spark, base, path)
    return snapshot_lookup(spark.read.parquet(path), "current_season", LAST_SEASON).select(*PLAYERS_COLUMNS)


SNAPSHOT_PARTITION_REWRITE_SQL = f"""
WITH firsts AS (SELECT player_name, min(season) AS first_season FROM player_seasons GROUP BY player_name)
SELECT CAST(r.s AS INTEGER) AS current_season, count(*) AS rows
FROM firsts JOIN range({FIRST_SEASON}, {LAST_SEASON + 1}) AS r(s) ON first_season <= r.s
GROUP BY r.s
"""


def snapshot_partition_rewrite(spark: SparkSession, base: str) -> DataFrame:
    """Stores every snapshot, then rewrites the 2001 partition twice; each
    partition still holds exactly one copy of its snapshot."""
    path = workspace(spark, "players_rewrite") + "/players"
    write_snapshot(players_backfill(spark, base), path, ["current_season"])
    for _ in range(2):
        write_snapshot(players_backfill(spark, base, through=2001, since=2001), path, ["current_season"])
    return (
        spark.read.parquet(path)
        .groupBy("current_season")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


PLAYER_SEASONS_KEY_CHECK_SQL = """
SELECT player_name, season,
       CASE WHEN player_name IS NULL OR season IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS issue,
       sum(n) AS row_count, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM player_seasons GROUP BY ALL)
GROUP BY player_name, season
HAVING player_name IS NULL OR season IS NULL OR sum(n) > 1
"""


def player_seasons_key_check(spark: SparkSession, base: str) -> DataFrame:
    """Player-season keys of the stats feed that are null or repeated."""
    out = checks.check_primary_key(player_seasons(spark, base), [PLAYER_KEY, "season"])
    return out.select(PLAYER_KEY, "season", "issue", F.col("row_count").cast("bigint"), F.col("versions").cast("bigint"))
