"""player_scd jobs: the type-2 history of each player's scoring class and
activity, built from the season snapshots of the players dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofold.jobs.facts import FACT_CTE, game_details_fact
from chronofold.jobs.players import (
    FIRST_SEASON,
    LAST_SEASON,
    PLAYER_ATTRS,
    PLAYER_KEY,
    PLAYERS_COLUMNS,
    SEASON_STATS,
    _players_sql,
    fold_players,
    player_seasons,
    player_snapshots,
    players_backfill,
)
from chronofold.operators import checks, scd
from chronofold.operators.cumulative import cumulate_late
from chronofold.session import workspace
from chronofold.sinks.tables import previous_snapshot, read_partition, snapshot_lookup, write_snapshot
from chronofold.sinks.versions import read_version, write_version

TRACKED = ("scoring_class", "is_active")
SCD_COLUMNS = (PLAYER_KEY,) + TRACKED + ("start_season", "end_season", "current_season")
PERIOD = "current_season"


def season_snapshots(spark: SparkSession, base: str, through: int, since: int = FIRST_SEASON) -> DataFrame:
    """(player_name, current_season, scoring_class, is_active) per snapshot."""
    return players_backfill(spark, base, through=through, since=since).select(PLAYER_KEY, PERIOD, *TRACKED)


def history_as_of(spark: SparkSession, base: str, as_of: int) -> DataFrame:
    return scd.scd2_backfill(season_snapshots(spark, base, as_of), [PLAYER_KEY], PERIOD, TRACKED, as_of)


# ---------------------------------------------------------------- reference SQL


def _runs_sql(as_of: int) -> str:
    """DuckDB SQL: runs of equal (scoring_class, is_active) over consecutive
    snapshot seasons up to ``as_of``, by the islands method."""
    return f"""
WITH snaps AS ({_players_sql(FIRST_SEASON, as_of)}),
islands AS (
    SELECT player_name, scoring_class, is_active, current_season,
           current_season - row_number() OVER (PARTITION BY player_name, scoring_class, is_active
                                               ORDER BY current_season) AS grp
    FROM snaps
)
SELECT player_name, scoring_class, is_active, min(current_season) AS start_season,
       max(current_season) AS end_season, {as_of} AS current_season
FROM islands GROUP BY player_name, scoring_class, is_active, grp
"""


PLAYER_SCD_BACKFILL_SQL = _runs_sql(2021)
PLAYER_SCD_STEP_SQL = _runs_sql(LAST_SEASON)
PLAYER_SCD_LOAD_SQL = PLAYER_SCD_STEP_SQL
PLAYER_SCD_FOLD_SQL = PLAYER_SCD_STEP_SQL

PLAYER_STREAK_IDS_SQL = f"""
WITH snaps AS ({_players_sql(FIRST_SEASON, 2021)}),
lagged AS (
    SELECT player_name, current_season, scoring_class, is_active,
           lag(scoring_class) OVER w AS previous_scoring_class,
           lag(is_active) OVER w AS previous_is_active,
           lag(current_season) OVER w AS previous_season
    FROM snaps WINDOW w AS (PARTITION BY player_name ORDER BY current_season)
),
flagged AS (
    SELECT *, CAST(CASE WHEN previous_season IS NULL THEN 0
                        WHEN scoring_class IS DISTINCT FROM previous_scoring_class
                          OR is_active IS DISTINCT FROM previous_is_active
                          OR previous_season <> current_season - 1 THEN 1 ELSE 0 END AS INTEGER) AS change
    FROM lagged
)
SELECT player_name, current_season, scoring_class, is_active, previous_scoring_class, previous_is_active,
       change, sum(change) OVER (PARTITION BY player_name ORDER BY current_season) AS streak_id
FROM flagged
"""

PLAYER_SCD_DIFF_SQL = f"""
WITH open_rows AS (SELECT * FROM ({_runs_sql(2021)}) WHERE end_season = 2021),
cur AS ({_players_sql(LAST_SEASON, LAST_SEASON)})
SELECT coalesce(o.player_name, c.player_name) AS player_name,
       CASE WHEN o.player_name IS NOT NULL AND c.player_name IS NOT NULL
                 AND o.scoring_class IS NOT DISTINCT FROM c.scoring_class
                 AND o.is_active IS NOT DISTINCT FROM c.is_active THEN 'unchanged'
            WHEN o.player_name IS NOT NULL AND c.player_name IS NOT NULL THEN 'changed'
            WHEN c.player_name IS NOT NULL THEN 'new' ELSE 'missing' END AS change_type,
       o.scoring_class AS old_scoring_class, o.is_active AS old_is_active,
       c.scoring_class AS new_scoring_class, c.is_active AS new_is_active
FROM open_rows o FULL OUTER JOIN cur c ON o.player_name = c.player_name
"""

PLAYER_SCD_EXPAND_CHECK_SQL = f"""
WITH runs AS ({_runs_sql(LAST_SEASON)}),
expanded AS (
    SELECT player_name, scoring_class, is_active, CAST(s.s AS INTEGER) AS season
    FROM runs, range(start_season, end_season + 1) AS s(s)
),
covered AS (
    SELECT player_name, season, count(*) AS n, any_value(scoring_class) AS scoring_class,
           any_value(is_active) AS is_active
    FROM expanded GROUP BY player_name, season
),
snaps AS ({_players_sql(FIRST_SEASON, LAST_SEASON)}),
issues AS (
    SELECT coalesce(c.player_name, s.player_name) AS player_name, coalesce(c.season, s.current_season) AS season,
           CASE WHEN c.n > 1 THEN 'overlap'
                WHEN c.player_name IS NULL THEN 'missing'
                WHEN s.player_name IS NULL THEN 'extra'
                WHEN c.scoring_class IS DISTINCT FROM s.scoring_class
                  OR c.is_active IS DISTINCT FROM s.is_active THEN 'mismatch' END AS issue
    FROM covered c FULL OUTER JOIN snaps s ON c.player_name = s.player_name AND c.season = s.current_season
)
SELECT * FROM issues WHERE issue IS NOT NULL
"""

# ---------------------------------------------------------------- jobs


def player_streak_ids(spark: SparkSession, base: str) -> DataFrame:
    """Streak numbers of unchanged scoring class and activity per player over
    the snapshots up to 2021."""
    out = scd.streak_ids(season_snapshots(spark, base, 2021), [PLAYER_KEY], PERIOD, TRACKED)
    return out.select(
        PLAYER_KEY, PERIOD, *TRACKED, "previous_scoring_class", "previous_is_active", "change", "streak_id"
    )


def player_scd_backfill(spark: SparkSession, base: str) -> DataFrame:
    """The full type-2 history as of 2021 in one pass."""
    return history_as_of(spark, base, 2021)


def player_scd_diff(spark: SparkSession, base: str) -> DataFrame:
    """Unchanged, changed, new or missing per player between the open 2021
    history rows and the 2022 snapshot."""
    hist, cur = _history_and_next(spark, base, 2021)
    open_rows = hist.where(F.col("end_season") == 2021)
    return scd.scd2_diff(open_rows, cur, [PLAYER_KEY], TRACKED)


def _history_and_next(spark: SparkSession, base: str, as_of: int) -> tuple[DataFrame, DataFrame]:
    """The history as of ``as_of`` and the snapshot of the season after, both
    read off one backfill (one scan and one shuffle of the season rows)."""
    snaps = season_snapshots(spark, base, as_of + 1)
    hist = scd.scd2_backfill(snaps.where(F.col(PERIOD) <= as_of), [PLAYER_KEY], PERIOD, TRACKED, as_of)
    return hist, snaps.where(F.col(PERIOD) == as_of + 1)


def player_scd_step(spark: SparkSession, base: str) -> DataFrame:
    """The 2021 history advanced to 2022 with the 2022 snapshot alone."""
    hist, cur = _history_and_next(spark, base, 2021)
    return scd.scd2_step(hist, cur, [PLAYER_KEY], TRACKED, 2021, LAST_SEASON).select(*SCD_COLUMNS)


def player_scd_load(spark: SparkSession, base: str) -> DataFrame:
    """Stores the 2021 history, derives the 2022 history from the stored 2021
    state and the 2022 snapshot, stores it and returns it. Both states live
    in player_scd partitioned by current_season."""
    path = workspace(spark, "player_scd") + "/player_scd"
    write_snapshot(history_as_of(spark, base, 2021), path, [PERIOD])
    stored_2021 = snapshot_lookup(spark.read.parquet(path), PERIOD, 2021)
    cur = season_snapshots(spark, base, LAST_SEASON, since=LAST_SEASON)
    write_snapshot(scd.scd2_step(stored_2021, cur, [PLAYER_KEY], TRACKED, 2021, LAST_SEASON), path, [PERIOD])
    stored = spark.read.parquet(path)
    checks.require_primary_key(stored, [PLAYER_KEY, "start_season", PERIOD], "player_scd")
    return snapshot_lookup(stored, PERIOD, LAST_SEASON).select(*SCD_COLUMNS)


def player_scd_fold(spark: SparkSession, base: str) -> DataFrame:
    """The history stepped one season at a time from 1996 to 2022; each
    season's state is stored before the next step. The season snapshots are
    stored once and each step reads one partition of them."""
    root = workspace(spark, "player_scd_fold")
    snaps_path, hist_path = f"{root}/players", f"{root}/player_scd"
    write_snapshot(season_snapshots(spark, base, LAST_SEASON), snaps_path, [PERIOD])
    snaps_schema = spark.read.parquet(snaps_path).schema
    first_snap = read_partition(spark, snaps_path, {PERIOD: FIRST_SEASON}, snaps_schema)
    first = scd.scd2_backfill(first_snap, [PLAYER_KEY], PERIOD, TRACKED, FIRST_SEASON)
    write_snapshot(first, hist_path, [PERIOD])
    hist_schema = spark.read.parquet(hist_path).schema
    for season in range(FIRST_SEASON + 1, LAST_SEASON + 1):
        prev = read_partition(spark, hist_path, {PERIOD: season - 1}, hist_schema)
        cur = read_partition(spark, snaps_path, {PERIOD: season}, snaps_schema)
        write_snapshot(scd.scd2_step(prev, cur, [PLAYER_KEY], TRACKED, season - 1, season), hist_path, [PERIOD])
    return snapshot_lookup(spark.read.parquet(hist_path), PERIOD, LAST_SEASON).select(*SCD_COLUMNS)


def player_scd_expand_check(spark: SparkSession, base: str) -> DataFrame:
    """Disagreements between the 2022 history, expanded to seasons, and the
    season snapshots up to 2022. A correct history gives no rows."""
    prev, cur = _history_and_next(spark, base, 2021)
    hist = scd.scd2_step(prev, cur, [PLAYER_KEY], TRACKED, 2021, LAST_SEASON)
    snaps = season_snapshots(spark, base, LAST_SEASON).withColumnRenamed(PERIOD, "season")
    return scd.expand_check(hist, snaps, [PLAYER_KEY], "season", TRACKED)


RECENCY_TRACKED = ("scoring_class", "is_active", "college", "country")

PLAYERS_SCD_RECENCY_SQL = f"""
WITH snaps AS ({_players_sql(FIRST_SEASON, LAST_SEASON, "current", True)}),
islands AS (
    SELECT player_name, scoring_class, is_active, college, country, current_season,
           current_season - row_number() OVER (PARTITION BY player_name, scoring_class, is_active, college, country
                                               ORDER BY current_season) AS grp
    FROM snaps
)
SELECT player_name, scoring_class, is_active, college, country, min(current_season) AS start_season,
       max(current_season) AS end_season, {LAST_SEASON} AS current_season
FROM islands GROUP BY player_name, scoring_class, is_active, college, country, grp
"""


def players_scd_recency(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 history as of 2022 of the recency variant of the players
    dimension, tracking college and country (latest non-null values) with
    scoring class and activity: one row per run of equal values."""
    snaps = players_backfill(spark, base, prefer="current").select(PLAYER_KEY, PERIOD, *RECENCY_TRACKED)
    hist = scd.scd2_backfill(snaps, [PLAYER_KEY], PERIOD, RECENCY_TRACKED, LAST_SEASON)
    return hist.select(PLAYER_KEY, *RECENCY_TRACKED, "start_season", "end_season", PERIOD)


LATE_SEASON = 2010


def _late_runs_sql(change: str, seasons: str) -> str:
    """Runs of the 2022 history over ``seasons``, labelled with ``change``."""
    runs = _runs_sql(LAST_SEASON).replace("player_seasons", seasons)
    return f"SELECT player_name, start_season, '{change}' AS change_type, end_season, scoring_class, is_active FROM ({runs})"


PLAYER_HISTORY_LATE_SEASON_SQL = f"""
WITH runs AS (
    {_late_runs_sql("removed", f"(SELECT * FROM player_seasons WHERE season <> {LATE_SEASON})")}
    UNION ALL
    {_late_runs_sql("added", "player_seasons")}
)
SELECT * FROM runs QUALIFY count(*) OVER (PARTITION BY player_name, start_season, end_season, scoring_class, is_active) = 1
"""


def store_player_history(spark: SparkSession, seasons: DataFrame, root: str) -> None:
    """Stores players and player_scd under ``root``, built from the rows ``seasons``:
    a snapshot per season, and the history as of 2021 and of 2022."""
    write_version(player_snapshots(seasons), f"{root}/players", [PERIOD])
    snaps = read_version(spark, f"{root}/players").select(PLAYER_KEY, PERIOD, *TRACKED)
    states = [scd.scd2_backfill(snaps, [PLAYER_KEY], PERIOD, TRACKED, as_of) for as_of in (LAST_SEASON - 1, LAST_SEASON)]
    write_version(states[0].unionByName(states[1]), f"{root}/player_scd", [PERIOD])


def add_late_season(spark: SparkSession, seasons: DataFrame, season: int, root: str) -> None:
    """Adds the rows of a past ``season`` to the stored players and player_scd.

    Only players with such a row change, and of those only the snapshots from that
    season on. Their history is split and merged where its values changed. Each
    table changes all at once, and repeating the run changes nothing."""
    late = seasons.where(F.col("season") == season)
    players = read_version(spark, f"{root}/players")
    stored = players.where(F.col(PERIOD) >= season)
    corrected = cumulate_late(
        stored, players.where(F.col(PERIOD) == season - 1), late,
        PLAYER_KEY, "season", season, LAST_SEASON, PLAYER_ATTRS, SEASON_STATS, "pts",
    )
    others = stored.join(late.select(PLAYER_KEY).distinct(), PLAYER_KEY, "left_anti")
    write_version(others.select(*PLAYERS_COLUMNS).unionByName(corrected.select(*PLAYERS_COLUMNS)), f"{root}/players", [PERIOD])

    changed = read_version(spark, f"{root}/players").where(F.col(PERIOD) >= season)
    changed = changed.join(late.select(PLAYER_KEY).distinct(), PLAYER_KEY, "left_semi").withColumnRenamed(PERIOD, "season")
    history = read_version(spark, f"{root}/player_scd")
    states = [
        scd.scd2_correct(
            history.where(F.col(PERIOD) == as_of), changed.where(F.col("season") <= as_of), [PLAYER_KEY], "season", TRACKED
        ).withColumn(PERIOD, F.lit(as_of))
        for as_of in (LAST_SEASON - 1, LAST_SEASON)
    ]
    write_version(states[0].unionByName(states[1]), f"{root}/player_scd", [PERIOD])
    checks.require_primary_key(read_version(spark, f"{root}/player_scd"), [PLAYER_KEY, "start_season", PERIOD], "player_scd")


def player_history_late_season(spark: SparkSession, base: str) -> DataFrame:
    """Stores players and player_scd without season 2010, adds that season in a run
    of its own, and lists the history rows that this removed or added."""
    root, seasons = workspace(spark, "player_history_late_season"), player_seasons(spark, base)
    store_player_history(spark, seasons.where(F.col("season") != LATE_SEASON), root)
    before = read_version(spark, f"{root}/player_scd")
    add_late_season(spark, seasons, LATE_SEASON, root)
    after = read_version(spark, f"{root}/player_scd")
    runs = before.withColumn("change_type", F.lit("removed")).unionByName(after.withColumn("change_type", F.lit("added")))
    run = [PLAYER_KEY, "start_season", "end_season", *TRACKED]
    single = runs.where(F.col(PERIOD) == LAST_SEASON).groupBy(*run).agg(F.count(F.lit(1)).alias("n"), F.first("change_type").alias("change_type"))
    return single.where("n = 1").select(PLAYER_KEY, "start_season", "change_type", "end_season", *TRACKED)


# ---------------------------------------------------------------- closing a season

PLAYERS_SEASON_CLOSE_SQL = f"""
WITH runs AS (
    SELECT *, lag(scoring_class) OVER (PARTITION BY player_name ORDER BY start_season) AS previous_class
    FROM ({_runs_sql(LAST_SEASON)})
),
played AS (SELECT player_name, count(DISTINCT season) AS n, min(season) AS first_season FROM player_seasons WHERE season <= {LAST_SEASON} GROUP BY player_name)
SELECT player_name, scoring_class, is_active, start_season AS since_season, previous_class,
       CAST(n AS INTEGER) AS seasons_played, first_season
FROM runs JOIN played USING (player_name) WHERE end_season = {LAST_SEASON}
"""


def close_season(spark: SparkSession, base: str, season: int, root: str) -> None:
    """Adds ``season`` to the players and player_scd tables under ``root``, from their
    state of the season before and the new season's rows alone. It is an error if either
    lacks that state. Earlier seasons stay as they are, and a rerun changes nothing."""
    players, history = f"{root}/players", f"{root}/player_scd"
    schema = spark.read.parquet(history).schema
    before = previous_snapshot(spark, history, PERIOD, season - 1, schema)
    if before is None or previous_snapshot(spark, players, PERIOD, season - 1, spark.read.parquet(players).schema) is None:
        raise ValueError(f"{root}: there is no snapshot of {season - 1} to go on from")
    fold_players(spark, base, players, season, season)
    now = snapshot_lookup(spark.read.parquet(players), PERIOD, season).select(PLAYER_KEY, PERIOD, *TRACKED)
    write_snapshot(scd.scd2_step(before, now, [PLAYER_KEY], TRACKED, season - 1, season), history, [PERIOD])


def season_standing(spark: SparkSession, season: int, root: str) -> DataFrame:
    """Where every player stands after ``season``, read from the stored tables: class
    and activity, since when, the class before, and the length of the career."""
    snapshot = snapshot_lookup(spark.read.parquet(f"{root}/players"), PERIOD, season)
    runs = snapshot_lookup(spark.read.parquet(f"{root}/player_scd"), PERIOD, season)
    # One run per season at most.
    runs = runs.groupBy(PLAYER_KEY).agg(F.sort_array(F.collect_list(F.struct("start_season", "scoring_class")), asc=False).alias("runs"))
    return snapshot.join(runs, PLAYER_KEY).select(
        PLAYER_KEY, *TRACKED, F.col("runs")[0]["start_season"].alias("since_season"),
        F.get("runs", F.lit(1))["scoring_class"].alias("previous_class"),
        F.size("seasons").alias("seasons_played"), F.array_min("seasons.season").alias("first_season"),
    )


def players_season_close(spark: SparkSession, base: str) -> DataFrame:
    """Stores players and player_scd through 2021, adds season 2022 in a run of its own
    and reports where every player stands."""
    root = workspace(spark, "players_season_close")
    write_snapshot(players_backfill(spark, base, through=LAST_SEASON - 1), f"{root}/players", [PERIOD])
    snaps = spark.read.parquet(f"{root}/players").select(PLAYER_KEY, PERIOD, *TRACKED)
    write_snapshot(scd.scd2_backfill(snaps, [PLAYER_KEY], PERIOD, TRACKED, LAST_SEASON - 1), f"{root}/player_scd", [PERIOD])
    close_season(spark, base, LAST_SEASON, root)
    return season_standing(spark, LAST_SEASON, root)


FACT_PLAYER_CLASS_ASOF_SQL = (
    "WITH"
    + FACT_CTE
    + f""",
runs AS ({_runs_sql(LAST_SEASON)})
SELECT dim_game_id, dim_team_id, dim_player_id, dim_season, m_pts, scoring_class, is_active
FROM fact LEFT JOIN runs ON player_name = trim(dim_player_name, ' ') AND dim_season BETWEEN start_season AND end_season
"""
)


def fact_player_class_asof(spark: SparkSession, base: str) -> DataFrame:
    """Every line of the fact table with the scoring class and activity that its player
    had in the season of the game, NULL where the history has no such player or season."""
    fact, history = game_details_fact(spark, base), history_as_of(spark, base, LAST_SEASON)
    held = (F.col(PLAYER_KEY) == F.trim("dim_player_name")) & F.col("dim_season").between(F.col("start_season"), F.col("end_season"))
    return fact.join(history, held, "left").select("dim_game_id", "dim_team_id", "dim_player_id", "dim_season", "m_pts", *TRACKED)
