"""Box-score fact jobs: duplicate probes, deduplication, status flags, parsed
minutes, the fct_game_details table, its report and load-rule checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronofold.functions.text import CLOCK_PATTERN, WHOLE_MINUTES_PATTERN, clock_to_minutes_expr, contains_marker
from chronofold.operators import checks, facts
from chronofold.plans.tasks import WIDE_ROWS_PER_TASK, dealt_by
from chronofold.session import workspace
from chronofold.sinks.tables import write_snapshot
from chronofold.sources.tables import BOX_SCORE_MEASURES, GAME_DETAILS_SCHEMA, read_table

DETAIL_GRAIN = ("game_id", "team_id", "player_id")
DETAIL_COLUMNS = tuple(f.name for f in GAME_DETAILS_SCHEMA.fields)
# Allowed start positions: forward, center, guard.
START_POSITIONS = ("F", "C", "G")


def _measure_name(m: str) -> str:
    return "m_turnovers" if m == "TO" else f"m_{m}"


# DuckDB reference SQL pieces: the first version per key over all columns.
_ORDER_ALL = ", ".join(f'"{c}" ASC NULLS FIRST' for c in DETAIL_COLUMNS)
DEDUPED_DETAILS_CTE = f"""
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY {_ORDER_ALL}) AS rn
    FROM game_details
),
deduped AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)
"""
_MINUTES_SQL = r"""CASE WHEN regexp_full_match(min, '\d+:\d+')
         THEN CAST(split_part(min, ':', 1) AS DOUBLE) + CAST(split_part(min, ':', 2) AS DOUBLE) / 60
         WHEN regexp_full_match(min, '\d+') THEN CAST(min AS DOUBLE) END"""
_MEASURES_SQL = ", ".join(f'd."{m}" AS {_measure_name(m)}' for m in BOX_SCORE_MEASURES)
FACT_CTE = (
    DEDUPED_DETAILS_CTE
    + f""",
fact AS (
    SELECT d.game_id AS dim_game_id, d.team_id AS dim_team_id, d.player_id AS dim_player_id,
           g.game_date_est AS dim_game_date, g.season AS dim_season,
           d.player_name AS dim_player_name, d.start_position AS dim_start_position,
           d.team_id = g.home_team_id AS dim_is_playing_at_home,
           coalesce(contains(d.comment, 'DNP'), false) AS dim_did_not_play,
           coalesce(contains(d.comment, 'DND'), false) AS dim_did_not_dress,
           coalesce(contains(d.comment, 'NWT'), false) AS dim_not_with_team,
           {_MINUTES_SQL} AS m_minutes,
           {_MEASURES_SQL}
    FROM deduped d JOIN games g ON d.game_id = g.game_id
)
"""
)


def _details(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "game_details")


def _games(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "games")


GAME_DETAILS_DUPLICATES_SQL = """
SELECT game_id, team_id, player_id, sum(n) AS row_count, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM game_details GROUP BY ALL)
GROUP BY game_id, team_id, player_id
HAVING sum(n) > 1
"""


def game_details_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Box-score keys delivered more than once, with row and version counts."""
    return checks.find_duplicates(_details(spark, base), DETAIL_GRAIN, with_versions=True).select(
        *DETAIL_GRAIN, F.col("row_count").cast("bigint"), F.col("versions").cast("bigint")
    )


GAME_DETAILS_DEDUPE_SQL = "WITH" + DEDUPED_DETAILS_CTE + "SELECT * FROM deduped"


def game_details_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """One box-score line per game, team and player: the version sorting
    first over all columns."""
    return facts.dedupe(dealt_by(_details(spark, base), DETAIL_GRAIN, WIDE_ROWS_PER_TASK), DETAIL_GRAIN).select(*DETAIL_COLUMNS)


STATUS_MARKER_FLAGS_SQL = """
SELECT comment,
       coalesce(contains(comment, 'DNP'), false) AS did_not_play,
       coalesce(contains(comment, 'DND'), false) AS did_not_dress,
       coalesce(contains(comment, 'NWT'), false) AS not_with_team
FROM (SELECT DISTINCT comment FROM game_details)
"""


def status_marker_flags(spark: SparkSession, base: str) -> DataFrame:
    """Did-not-play, did-not-dress and not-with-team flags per distinct comment."""
    return facts.marker_flags(_details(spark, base).select("comment").distinct(), "comment")


MINUTES_TO_DECIMAL_SQL = f"SELECT min, {_MINUTES_SQL} AS minutes FROM (SELECT DISTINCT min FROM game_details)"


def minutes_to_decimal(spark: SparkSession, base: str) -> DataFrame:
    """Fractional minutes per distinct minutes-played text."""
    return facts.clock_to_minutes(_details(spark, base).select("min").distinct(), "min")


def fact_columns() -> list:
    """The 28 columns of fct_game_details over the joined detail and game."""
    return [
        F.col("game_id").alias("dim_game_id"),
        F.col("team_id").alias("dim_team_id"),
        F.col("player_id").alias("dim_player_id"),
        F.col("game_date_est").alias("dim_game_date"),
        F.col("season").alias("dim_season"),
        F.col("player_name").alias("dim_player_name"),
        F.col("start_position").alias("dim_start_position"),
        (F.col("team_id") == F.col("home_team_id")).alias("dim_is_playing_at_home"),
        contains_marker("comment", facts.STATUS_MARKERS["did_not_play"]).alias("dim_did_not_play"),
        contains_marker("comment", facts.STATUS_MARKERS["did_not_dress"]).alias("dim_did_not_dress"),
        contains_marker("comment", facts.STATUS_MARKERS["not_with_team"]).alias("dim_not_with_team"),
        clock_to_minutes_expr("min").alias("m_minutes"),
    ] + [F.col(m).alias(_measure_name(m)) for m in BOX_SCORE_MEASURES]


FACT_KEY = ("dim_game_id", "dim_team_id", "dim_player_id")
FACT_COLUMN_NAMES = (
    "dim_game_id", "dim_team_id", "dim_player_id", "dim_game_date", "dim_season", "dim_player_name",
    "dim_start_position", "dim_is_playing_at_home", "dim_did_not_play", "dim_did_not_dress",
    "dim_not_with_team", "m_minutes",
) + tuple(_measure_name(m) for m in BOX_SCORE_MEASURES)


def game_details_fact(spark: SparkSession, base: str) -> DataFrame:
    """The fct_game_details rows, not stored."""
    games = _games(spark, base).select("game_id", "game_date_est", "season", "home_team_id")
    details = dealt_by(_details(spark, base), DETAIL_GRAIN, WIDE_ROWS_PER_TASK)
    return facts.build_fact(details, games, ["game_id"], DETAIL_GRAIN, fact_columns())


FACT_GAME_DETAILS_LOAD_SQL = "WITH" + FACT_CTE + "SELECT * FROM fact"


def fact_game_details_load(spark: SparkSession, base: str) -> DataFrame:
    """Builds fct_game_details and stores it partitioned by season; a rerun
    replaces only the seasons it writes. The stored key is checked."""
    path = workspace(spark, "fct_game_details") + "/fct_game_details"
    write_snapshot(game_details_fact(spark, base), path, ["dim_season"])
    stored = spark.read.parquet(path)
    checks.require_primary_key(stored, FACT_KEY, "fct_game_details")
    return stored.select(*FACT_COLUMN_NAMES)


NOT_WITH_TEAM_REPORT_SQL = (
    "WITH"
    + FACT_CTE
    + """
SELECT dim_player_name, dim_is_playing_at_home, count(*) AS num_games,
       CAST(sum(m_pts) AS BIGINT) AS total_points,
       count(*) FILTER (WHERE dim_not_with_team) AS bailed_num,
       CAST(count(*) FILTER (WHERE dim_not_with_team) AS DOUBLE) / count(*) AS bail_pct
FROM fact GROUP BY dim_player_name, dim_is_playing_at_home
"""
)


def not_with_team_report(spark: SparkSession, base: str) -> DataFrame:
    """Per player name and home or away: games, points, not-with-team count
    and its share, highest share first."""
    return facts.flag_rate_report(
        game_details_fact(spark, base),
        ["dim_player_name", "dim_is_playing_at_home"],
        "dim_not_with_team",
        "m_pts",
        flag_name="bailed_num",
        share_name="bail_pct",
    )


ORPHAN_GAME_LINES_SQL = """
SELECT d.game_id, CASE WHEN g.game_id IS NULL THEN 'missing_game' ELSE 'not_final' END AS issue,
       count(*) AS line_count
FROM game_details d LEFT JOIN games g ON d.game_id = g.game_id
WHERE g.game_id IS NULL OR g.game_status_text <> 'Final'
GROUP BY ALL
"""


def orphan_game_lines(spark: SparkSession, base: str) -> DataFrame:
    """Box-score games missing from games or not final, with their line
    counts. Lines are counted per game before the join, so the join sees one
    row per game."""
    per_game = _details(spark, base).groupBy("game_id").agg(F.count(F.lit(1)).alias("line_count"))
    games = _games(spark, base).select("game_id", "game_status_text", F.lit(True).alias("_known"))
    return (
        per_game.join(games, "game_id", "left")
        .withColumn(
            "issue",
            F.when(F.col("_known").isNull(), F.lit("missing_game")).when(
                F.col("game_status_text") != F.lit("Final"), F.lit("not_final")
            ),
        )
        .where(F.col("issue").isNotNull())
        .select("game_id", "issue", "line_count")
    )


# The load rules, in report order.
QUALITY_RULES = (
    "duplicate_key",
    "unknown_game",
    "unknown_team",
    "team_not_in_game",
    "bad_minutes",
    "bad_start_position",
    "stats_with_comment",
)

GAME_DETAILS_QUALITY_REPORT_SQL = r"""
WITH keyed AS (
    SELECT d.*, count(*) OVER (PARTITION BY d.game_id, d.team_id, d.player_id) AS key_rows,
           g.game_id IS NOT NULL AS known_game, g.home_team_id, g.visitor_team_id,
           d.team_id IN (SELECT team_id FROM teams) AS known_team
    FROM game_details d LEFT JOIN games g ON d.game_id = g.game_id
),
counts AS (
    SELECT count(*) FILTER (WHERE key_rows > 1) AS duplicate_key,
           count(*) FILTER (WHERE NOT known_game) AS unknown_game,
           count(*) FILTER (WHERE NOT known_team) AS unknown_team,
           count(*) FILTER (WHERE known_game AND team_id <> home_team_id AND team_id <> visitor_team_id) AS team_not_in_game,
           count(*) FILTER (WHERE min IS NOT NULL AND NOT regexp_full_match(min, '\d+:\d+') AND NOT regexp_full_match(min, '\d+')) AS bad_minutes,
           count(*) FILTER (WHERE start_position IS NOT NULL AND start_position NOT IN ('F', 'C', 'G')) AS bad_start_position,
           count(*) FILTER (WHERE comment IS NOT NULL AND pts IS NOT NULL) AS stats_with_comment
    FROM keyed
)
UNPIVOT counts ON COLUMNS(*) INTO NAME rule VALUE violations
"""


def game_details_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the box-score feed breaking each load rule, all seven rules
    always reported, computed in one aggregation over the enriched lines."""
    details = _details(spark, base)
    games = _games(spark, base).select(
        "game_id", "home_team_id", "visitor_team_id", F.lit(True).alias("_known_game")
    )
    teams = read_table(spark, base, "teams").select("team_id").distinct().withColumn("_known_team", F.lit(True))
    key_rows = F.count(F.lit(1)).over(Window.partitionBy(*DETAIL_GRAIN))
    enriched = (
        details.join(games, "game_id", "left")
        .join(teams, "team_id", "left")
        .withColumn("_key_rows", key_rows)
    )
    known_game = F.col("_known_game").isNotNull()
    minutes_ok = F.col("min").rlike(CLOCK_PATTERN) | F.col("min").rlike(WHOLE_MINUTES_PATTERN)
    conditions = {
        "duplicate_key": F.col("_key_rows") > 1,
        "unknown_game": ~known_game,
        "unknown_team": F.col("_known_team").isNull(),
        "team_not_in_game": known_game
        & (F.col("team_id") != F.col("home_team_id"))
        & (F.col("team_id") != F.col("visitor_team_id")),
        "bad_minutes": F.col("min").isNotNull() & ~minutes_ok,
        "bad_start_position": F.col("start_position").isNotNull() & ~F.col("start_position").isin(*START_POSITIONS),
        "stats_with_comment": F.col("comment").isNotNull() & F.col("pts").isNotNull(),
    }
    counts = enriched.agg(*[F.count_if(F.coalesce(conditions[r], F.lit(False))).alias(r) for r in QUALITY_RULES])
    return counts.select(
        F.inline(
            F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations")) for r in QUALITY_RULES])
        )
    )


START_POSITION_ENUM_CHECK_SQL = """
SELECT start_position, count(*) AS row_count FROM game_details
WHERE start_position IS NOT NULL AND start_position NOT IN ('F', 'C', 'G')
GROUP BY start_position
"""


def start_position_enum_check(spark: SparkSession, base: str) -> DataFrame:
    """Start positions outside F, C and G, with their row counts."""
    return checks.check_enum(_details(spark, base), "start_position", START_POSITIONS)


GAME_DETAILS_TEAM_MISMATCH_SQL = """
WITH t AS (SELECT DISTINCT team_id, abbreviation, city FROM teams)
SELECT d.game_id, d.team_id, d.player_id, d.team_abbreviation, d.team_city, t.abbreviation, t.city
FROM game_details d JOIN t ON d.team_id = t.team_id
WHERE d.team_abbreviation IS DISTINCT FROM t.abbreviation OR d.team_city IS DISTINCT FROM t.city
"""


def game_details_team_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Box-score lines whose copied team attributes (abbreviation, city)
    disagree with the teams feed, NULLs compared as values. Lines of unknown
    teams are left to the quality report."""
    teams = read_table(spark, base, "teams").select("team_id", "abbreviation", "city").distinct()
    joined = _details(spark, base).join(teams, "team_id")
    differs = ~F.col("team_abbreviation").eqNullSafe(F.col("abbreviation")) | ~F.col("team_city").eqNullSafe(F.col("city"))
    return joined.where(differs).select(
        "game_id", "team_id", "player_id", "team_abbreviation", "team_city", "abbreviation", "city"
    )


TEAM_SEASON_STANDINGS_SQL = """
WITH sides AS (
    SELECT home_team_id AS team_id, season, true AS is_home, home_team_wins = 1 AS won
    FROM games WHERE game_status_text = 'Final' AND home_team_wins IS NOT NULL
    UNION ALL
    SELECT visitor_team_id, season, false, home_team_wins = 0
    FROM games WHERE game_status_text = 'Final' AND home_team_wins IS NOT NULL
)
SELECT team_id, season, count(*) AS games, count(*) FILTER (WHERE won) AS wins,
       count(*) FILTER (WHERE NOT won) AS losses,
       count(*) FILTER (WHERE is_home AND won) AS home_wins,
       count(*) FILTER (WHERE NOT is_home AND won) AS away_wins,
       CAST(count(*) FILTER (WHERE won) AS DOUBLE) / count(*) AS win_pct
FROM sides GROUP BY team_id, season
"""


def team_season_standings(spark: SparkSession, base: str) -> DataFrame:
    """Per team and season, from final games with a result: games, wins,
    losses, home and away wins and the winning share. Each game becomes a
    home and an away row in one projection, then one aggregation."""
    games = _games(spark, base).where(
        (F.col("game_status_text") == F.lit("Final")) & F.col("home_team_wins").isNotNull()
    )
    sides = games.select(
        "season",
        F.inline(
            F.array(
                F.struct(F.col("home_team_id").alias("team_id"), F.lit(True).alias("is_home"),
                         (F.col("home_team_wins") == 1).alias("won")),
                F.struct(F.col("visitor_team_id").alias("team_id"), F.lit(False).alias("is_home"),
                         (F.col("home_team_wins") == 0).alias("won")),
            )
        ),
    )
    return (
        sides.groupBy("team_id", "season")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count_if("won").alias("wins"),
            F.count_if(~F.col("won")).alias("losses"),
            F.count_if(F.col("is_home") & F.col("won")).alias("home_wins"),
            F.count_if(~F.col("is_home") & F.col("won")).alias("away_wins"),
        )
        .withColumn("win_pct", F.col("wins") / F.col("games"))
    )
