"""Reports over the fact table of box-score lines: season leaders, totals at
several levels, efficiency ratings and scoring streaks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chronofold.jobs.facts import FACT_CTE, game_details_fact
from chronofold.plans.cache import cached_view
from chronofold.plans.tasks import WIDE_ROWS_PER_TASK, task_count
from chronofold.session import workspace
from chronofold.sources.tables import read_table

CATEGORIES = {"points": "m_pts", "rebounds": "m_reb", "assists": "m_ast", "steals": "m_stl", "blocks": "m_blk"}
LEADERS = 10

SEASON_LEADERBOARDS_SQL = (
    "WITH"
    + FACT_CTE
    + ", totals AS ("
    + " UNION ALL ".join(
        f"""SELECT dim_season AS season, '{name}' AS category, dim_player_id AS player_id,
       max(dim_player_name) AS player_name, CAST(sum({measure}) AS BIGINT) AS total
FROM fact GROUP BY dim_season, dim_player_id HAVING sum({measure}) IS NOT NULL"""
        for name, measure in CATEGORIES.items()
    )
    + f""")
SELECT *, CAST(rank() OVER (PARTITION BY season, category ORDER BY total DESC) AS INTEGER) AS rank
FROM totals QUALIFY rank <= {LEADERS}
"""
)


def leaderboard(summary: DataFrame, category: str, leaders: int = LEADERS) -> DataFrame:
    """The players of each season with the ``leaders`` greatest totals of a
    category, ties included. Only the leaders of each task are shuffled."""
    best = Window.partitionBy("season").orderBy(F.col(category).desc())
    ranked = summary.where(F.col(category).isNotNull()).withColumn("rank", F.rank().over(best)).where(F.col("rank") <= leaders)
    return ranked.select("season", F.lit(category).alias("category"), "player_id", "player_name", F.col(category).alias("total"), "rank")


def season_leaderboards(spark: SparkSession, base: str) -> DataFrame:
    """Each season's leading players in five categories. One summary of players and
    seasons is computed once, kept while the five leaderboards are written, and
    released."""
    summary = season_summary(spark, base)
    path = workspace(spark, "season_leaderboards")
    try:
        boards = reduce(DataFrame.unionByName, [leaderboard(summary, name) for name in CATEGORIES])
        boards.write.parquet(path)
    finally:
        summary.unpersist()
    return spark.read.schema(boards.schema).parquet(path)


def season_summary(spark: SparkSession, base: str) -> DataFrame:
    """Totals per season and player as the view season_summary, computed once.
    Call ``unpersist`` when done."""
    totals = [F.sum(measure).alias(name) for name, measure in CATEGORIES.items()]
    players = game_details_fact(spark, base).groupBy(F.col("dim_season").alias("season"), F.col("dim_player_id").alias("player_id"))
    return cached_view(players.agg(F.max("dim_player_name").alias("player_name"), *totals), "season_summary")


# ---------------------------------------------------------------- totals at several levels

# Level: the columns its groups are told apart by.
LEVELS = {
    "player_team": ("player_id", "team_id"),
    "player_season": ("player_id", "season"),
    "team_season": ("team_id", "season"),
    "player": ("player_id",),
    "team": ("team_id",),
    "season": ("season",),
    "all": (),
}
_DIMS = ("player_id", "team_id", "season")

BOX_SCORE_ROLLUP_SQL = (
    "WITH"
    + FACT_CTE
    + " UNION ALL ".join(
        f"""SELECT '{level}' AS level, {", ".join(f"dim_{d} AS {d}" if d in keys else f"NULL AS {d}" for d in _DIMS)},
       count(DISTINCT dim_game_id) AS num_games, count(DISTINCT dim_player_id) AS num_players,
       CAST(sum(m_pts) AS BIGINT) AS total_points, sum(m_minutes) AS total_minutes
FROM fact GROUP BY {", ".join(f"dim_{d}" for d in keys) or "()"}"""
        for level, keys in LEVELS.items()
    )
)


def box_score_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Games, players, points and minutes at seven levels, from player and team up to
    the whole league, in one table.

    Lines are first reduced to one per player, team, season and game, so the levels
    expand that and not the lines; distinct counts are then made in two steps and
    no level, not even the whole league, is gathered into one task. Minutes are summed
    as whole seconds, which gives the same total in any order."""
    lines = game_details_fact(spark, base).select(*[F.col(f"dim_{d}").alias(d) for d in _DIMS], F.col("dim_game_id").alias("game_id"), "m_pts", "m_minutes")
    lines = lines.groupBy(*_DIMS, "game_id").agg(F.sum("m_pts").alias("points"), F.sum(F.round(F.col("m_minutes") * 60)).cast("long").alias("seconds"))
    # A line becomes some twenty rows below. Those of one game mostly fall together.
    tasks = task_count(spark, read_table(spark, base, "game_details").count(), WIDE_ROWS_PER_TASK)
    lines = lines.repartition(tasks, "game_id")
    sets = [[F.col(d) for d in keys] for keys in LEVELS.values()]
    # The grouping id has a bit for each column that a level leaves out, the first one highest.
    left_out = {sum(1 << (2 - i) for i, d in enumerate(_DIMS) if d not in keys): level for level, keys in LEVELS.items()}
    level = F.element_at(F.create_map(*[F.lit(x) for item in left_out.items() for x in item]), F.grouping_id().cast("int"))
    rolled = lines.withColumn("player", F.col("player_id")).groupingSets(sets, *[F.col(d) for d in _DIMS])
    return rolled.agg(
        level.alias("level"), F.count_distinct("game_id").alias("num_games"), F.count_distinct("player").alias("num_players"),
        F.sum("points").alias("total_points"), (F.sum("seconds") / 60).alias("total_minutes"),
    ).select("level", *_DIMS, "num_games", "num_players", "total_points", "total_minutes")


# ---------------------------------------------------------------- efficiency

_SUMMED = ("fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "pts", "reb", "ast", "stl", "blk", "turnovers")

PLAYER_SEASON_EFFICIENCY_SQL = (
    "WITH"
    + FACT_CTE
    + f""", s AS (
    SELECT dim_season AS season, dim_player_id AS player_id, count(DISTINCT dim_game_id) AS num_games,
           {", ".join(f"CAST(coalesce(sum(m_{m}), 0) AS DOUBLE) AS {m}" for m in _SUMMED)}
    FROM fact WHERE m_pts IS NOT NULL GROUP BY ALL
)
SELECT season, player_id, num_games, fgm / nullif(fga, 0) AS fg_pct, fg3m / nullif(fg3a, 0) AS fg3_pct,
       ftm / nullif(fta, 0) AS ft_pct, (fgm + 0.5 * fg3m) / nullif(fga, 0) AS effective_fg_pct,
       pts / nullif(2 * (fga + 0.44 * fta), 0) AS true_shooting_pct,
       (pts + reb + ast + stl + blk - (fga - fgm) - (fta - ftm) - turnovers) / num_games AS efficiency
FROM s
"""
)


def player_season_efficiency(spark: SparkSession, base: str) -> DataFrame:
    """Shooting percentages and efficiency per game of every player's season, as
    ratios of season sums; null where nothing was tried."""
    sums = [F.coalesce(F.sum(f"m_{m}"), F.lit(0)).cast("double").alias(m) for m in _SUMMED]
    played = game_details_fact(spark, base).where(F.col("m_pts").isNotNull())
    s = played.groupBy(F.col("dim_season").alias("season"), F.col("dim_player_id").alias("player_id")).agg(
        F.count_distinct("dim_game_id").alias("num_games"), *sums
    )

    def ratio(part: str, whole: str, name: str) -> Column:
        return F.try_divide(F.expr(part), F.expr(whole).cast("double")).alias(name)

    return s.select(
        "season", "player_id", "num_games",
        ratio("fgm", "fga", "fg_pct"), ratio("fg3m", "fg3a", "fg3_pct"), ratio("ftm", "fta", "ft_pct"),
        ratio("fgm + 0.5D * fg3m", "fga", "effective_fg_pct"), ratio("pts", "2 * (fga + 0.44D * fta)", "true_shooting_pct"),
        ratio("pts + reb + ast + stl + blk - (fga - fgm) - (fta - ftm) - turnovers", "num_games", "efficiency"),
    )


# ---------------------------------------------------------------- streaks

MANY_POINTS = 20

PLAYER_SCORING_STREAKS_SQL = (
    "WITH"
    + FACT_CTE
    + f""", games AS (
    SELECT dim_player_id AS player_id, dim_game_id AS game_id, dim_game_date AS game_date, sum(m_pts) AS pts
    FROM fact GROUP BY ALL HAVING sum(m_pts) IS NOT NULL
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY game_date, game_id) AS n FROM games),
high AS (
    SELECT *, n - row_number() OVER (PARTITION BY player_id ORDER BY n) AS run FROM numbered WHERE pts > {MANY_POINTS}
)
SELECT player_id, arg_min(game_id, n) AS start_game_id, min(game_date) AS start_date, arg_max(game_id, n) AS end_game_id,
       max(game_date) AS end_date, count(*) AS num_games, CAST(sum(pts) AS BIGINT) AS total_points
FROM high GROUP BY player_id, run
"""
)


def player_scoring_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Each player's runs of consecutive games with more than 20 points, from the
    first game to the last, both included. Games in which a player has no points
    recorded weren't played and don't end a run."""
    games = game_details_fact(spark, base).groupBy(
        F.col("dim_player_id").alias("player_id"), F.col("dim_game_date").alias("date"), F.col("dim_game_id").alias("game_id")
    ).agg(F.sum("m_pts").alias("points")).where("points is not null")
    order = Window.partitionBy("player_id").orderBy("date", "game_id")
    # Games of one run have the same number of lesser games before them.
    run = F.count_if(F.col("points") <= MANY_POINTS).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    game = F.struct("date", "game_id")
    runs = games.withColumn("run", run).where(F.col("points") > MANY_POINTS).groupBy("player_id", "run").agg(
        F.min(game).alias("first"), F.max(game).alias("last"), F.count(F.lit(1)).alias("num_games"), F.sum("points").alias("total_points")
    )
    return runs.select(
        "player_id", F.col("first.game_id").alias("start_game_id"), F.col("first.date").alias("start_date"),
        F.col("last.game_id").alias("end_game_id"), F.col("last.date").alias("end_date"), "num_games", "total_points",
    )
