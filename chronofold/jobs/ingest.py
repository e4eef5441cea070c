"""Landing jobs for the raw feeds: the web log, the season-stats feed and
landed box-score API responses, each with a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofold.functions.text import clock_to_minutes_expr, contains_marker
from chronofold.jobs.activity import READABLE_EVENTS_CTE
from chronofold.jobs.facts import FACT_COLUMN_NAMES, FACT_CTE, FACT_KEY, game_details_fact
from chronofold.operators.checks import require_primary_key
from chronofold.operators.facts import STATUS_MARKERS, first_per_key
from chronofold.session import workspace
from chronofold.sinks.tables import write_snapshot
from chronofold.sinks.versions import current_version, merge_version, read_version, write_version
from chronofold.sources import ingest as land
from chronofold.sources.tables import GAME_DETAILS_SCHEMA, SCHEMAS, read_table, table_path

PLAYER_SEASONS_COLUMNS = tuple(f.name for f in SCHEMAS["player_seasons"].fields)


def read_feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    return land.ingest(spark, "parquet", table_path(base, name), SCHEMAS[name])


WEB_EVENTS_INGEST_SQL = (
    "WITH"
    + READABLE_EVENTS_CTE
    + """
SELECT DISTINCT url, referrer, user_id, device_id, host, ts AS event_ts, CAST(ts AS DATE) AS event_date
FROM readable WHERE ts IS NOT NULL
"""
)


def web_events_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Lands the web log: typed times, exact replays once, partitioned by day;
    rows with a missing or unreadable time go to the quarantine table. A
    rerun replaces the partitions it writes."""
    root = workspace(spark, "web_events_landed")
    landed, quarantined = land.land_web_events(read_feed(spark, base, "web_events"))
    quarantined.write.mode("overwrite").parquet(f"{root}/quarantine")
    write_snapshot(landed, f"{root}/web_events", ["event_date"])
    return spark.read.parquet(f"{root}/web_events").select(*land.LANDED_EVENT_COLUMNS)


PLAYER_SEASONS_INGEST_SQL = """
WITH d AS (SELECT DISTINCT * FROM player_seasons),
v AS (SELECT *, count(*) OVER (PARTITION BY player_name, season) AS versions FROM d)
SELECT * EXCLUDE (versions) FROM v WHERE versions = 1
"""


def player_seasons_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Lands the season-stats feed with its declared schema, one row per
    player and season partitioned by season; keys delivered with differing
    versions are quarantined with all their rows."""
    root = workspace(spark, "player_seasons_landed")
    landed, quarantined = land.land_versions(read_feed(spark, base, "player_seasons"), ["player_name", "season"])
    quarantined.write.mode("overwrite").parquet(f"{root}/quarantine")
    write_snapshot(landed, f"{root}/player_seasons", ["season"])
    return spark.read.parquet(f"{root}/player_seasons").select(*PLAYER_SEASONS_COLUMNS)


BOXSCORE_INGEST_SQL = """
WITH parsed AS (
    SELECT f.*, TRY_CAST(payload AS JSON) AS doc FROM boxscore_fetches f
),
lines AS (
    SELECT p.game_id, p.fetch_id, p.fetched_at, unnest(CAST(json_extract(p.doc, '$.lines') AS JSON[])) AS l
    FROM parsed p WHERE p.status_code = 200 AND p.doc IS NOT NULL AND json_type(p.doc) = 'OBJECT'
      AND json_type(p.doc, '$.lines') = 'ARRAY'
),
typed AS (
    SELECT game_id, fetch_id, fetched_at,
           json_type(l, '$.playerId') IN ('UBIGINT', 'BIGINT') AND json_type(l, '$.teamId') IN ('UBIGINT', 'BIGINT')
             AND json_type(l, '$.points') IN ('UBIGINT', 'BIGINT') AS ok,
           l
    FROM lines
),
good_fetches AS (
    SELECT p.fetch_id, p.game_id, p.fetched_at FROM parsed p
    WHERE p.status_code = 200 AND p.doc IS NOT NULL AND json_type(p.doc) = 'OBJECT'
      AND json_type(p.doc, '$.lines') = 'ARRAY'
      AND p.fetch_id NOT IN (SELECT fetch_id FROM typed WHERE NOT ok)
      AND p.fetch_id NOT IN (SELECT fetch_id FROM typed GROUP BY fetch_id, l->>'$.playerId' HAVING count(*) > 1)
),
latest AS (
    SELECT game_id, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM good_fetches GROUP BY game_id
)
SELECT t.game_id, CAST(t.l->>'$.playerId' AS BIGINT) AS player_id, CAST(t.l->>'$.teamId' AS BIGINT) AS team_id,
       t.l->>'$.playerName' AS player_name, t.l->>'$.side' AS side, t.l->>'$.minutes' AS minutes,
       CAST(t.l->>'$.points' AS INTEGER) AS points, TRY_CAST(t.l->>'$.rebounds' AS INTEGER) AS rebounds,
       TRY_CAST(t.l->>'$.assists' AS INTEGER) AS assists, t.l->>'$.note' AS note, t.fetch_id, t.fetched_at
FROM typed t JOIN latest USING (game_id, fetch_id)
"""


# Hash buckets of games in the stored lines; a batch rewrites only those it touches.
GAME_BUCKETS = 32


def _latest_lines(rows: DataFrame) -> DataFrame:
    """Of each game, the lines of its latest fetch, each once."""
    version = F.struct("fetched_at", "fetch_id")
    latest = rows.groupBy("game_id").agg(F.max(version).alias("_latest"))
    kept = rows.join(latest, "game_id").where(version == F.col("_latest")).drop("_latest")
    return kept.dropDuplicates(["game_id", "player_id"]).select(*rows.columns)


def apply_fetches(spark: SparkSession, fetches: DataFrame, root: str) -> DataFrame:
    """Applies box-score responses to the player-line table under ``root`` and
    returns the lines of all games.

    The table holds the lines of the latest good fetch per game (by fetched_at, then
    fetch_id). A later fetch replaces all lines of its game, even by none: one row
    without a player then remembers the fetch. An older or repeated fetch changes
    nothing. Unusable responses go to the quarantine table once each, with a
    reason, and never reach the lines."""
    good, quarantined = land.parse_boxscores(fetches)
    bucket = F.pmod(F.xxhash64("game_id"), F.lit(GAME_BUCKETS)).cast("int")

    def merge(name: str, incoming: DataFrame, combine) -> DataFrame:
        path, incoming = f"{root}/{name}", incoming.withColumn("bucket", bucket)
        merge_version(
            spark, path, incoming, ["bucket"],
            lambda old: combine(incoming if old is None else old.unionByName(incoming)),
        )
        return read_version(spark, path)

    merge("quarantine", quarantined, lambda rows: rows.distinct())
    lines = merge("boxscore_lines", land.boxscore_lines(land.latest_fetches(good), keep_empty=True), _latest_lines)
    return lines.where("player_id is not null").select(*land.BOXSCORE_LINE_COLUMNS)


def boxscore_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Parses landed box-score responses, quarantines unusable ones with a
    reason and keeps the player lines of the latest good response per game."""
    return apply_fetches(spark, read_feed(spark, base, "boxscore_fetches"), workspace(spark, "boxscore_lines"))


def latest_boxscore_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the latest good fetch per game, not stored."""
    good, _ = land.parse_boxscores(read_feed(spark, base, "boxscore_fetches"))
    return land.boxscore_lines(land.latest_fetches(good))


def _detail_order() -> str:
    return ", ".join(f'"{f.name}" ASC NULLS FIRST' for f in GAME_DETAILS_SCHEMA.fields)


BOXSCORE_VS_DETAILS_RECONCILE_SQL = (
    "WITH fetched AS ("
    + BOXSCORE_INGEST_SQL
    + """),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY {order}) AS rn FROM game_details
),
details AS (
    SELECT game_id, player_id, pts FROM ranked
    WHERE rn = 1 AND game_id IN (SELECT game_id FROM fetched)
)
SELECT coalesce(f.game_id, d.game_id) AS game_id, coalesce(f.player_id, d.player_id) AS player_id,
       f.points AS fetched_points, d.pts AS detail_points,
       CASE WHEN d.player_id IS NULL THEN 'missing_in_details'
            WHEN f.player_id IS NULL THEN 'missing_in_fetch'
            ELSE 'points_differ' END AS issue
FROM fetched f FULL OUTER JOIN details d ON f.game_id = d.game_id AND f.player_id = d.player_id
WHERE f.player_id IS NULL OR d.player_id IS NULL OR f.points IS DISTINCT FROM d.pts
""".replace("{order}", _detail_order())
)


def boxscore_vs_details_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Per game with a good fetch and per player: the fetched points against
    the delivered box-score line's points (first version per line), listing
    players missing on either side and points that differ."""
    fetched = latest_boxscore_lines(spark, base).select(
        "game_id", "player_id", F.col("points").alias("fetched_points"), F.lit(True).alias("_in_fetch")
    )
    details = first_per_key(read_feed(spark, base, "game_details"), ["game_id", "team_id", "player_id"])
    compared_games = fetched.select("game_id").distinct()
    details = details.join(compared_games, "game_id", "left_semi").select(
        "game_id", "player_id", F.col("pts").alias("detail_points"), F.lit(True).alias("_in_details")
    )
    j = fetched.join(details, ["game_id", "player_id"], "full")
    issue = (
        F.when(F.col("_in_details").isNull(), F.lit("missing_in_details"))
        .when(F.col("_in_fetch").isNull(), F.lit("missing_in_fetch"))
        .when(~F.col("fetched_points").eqNullSafe(F.col("detail_points")), F.lit("points_differ"))
    )
    return j.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "game_id", "player_id", "fetched_points", "detail_points", "issue"
    )


FACT_BOXSCORE_CORRECTIONS_SQL = (
    "WITH"
    + FACT_CTE
    + ", taken AS (SELECT l.*, g.season FROM ("
    + BOXSCORE_INGEST_SQL
    + """) l JOIN games g ON g.game_id = l.game_id AND g.game_status_text = 'Final'),
old AS (
    SELECT f.*, t.fetch_id AS game_fetch FROM fact f JOIN (SELECT DISTINCT game_id, fetch_id FROM taken) t ON t.game_id = f.dim_game_id
),
merged AS (
    SELECT coalesce(t.game_id, o.dim_game_id) AS game_id, coalesce(t.team_id, o.dim_team_id) AS team_id,
           coalesce(t.player_id, o.dim_player_id) AS player_id, coalesce(t.season, o.dim_season) AS season,
           o.dim_game_id IS NULL AS added, coalesce(t.points, o.m_pts) AS pts, coalesce(t.rebounds, o.m_reb) AS reb,
           coalesce(t.assists, o.m_ast) AS ast, o.m_pts, o.m_reb, o.m_ast, coalesce(t.fetch_id, o.game_fetch) AS fetch_id
    FROM old o FULL OUTER JOIN taken t ON t.game_id = o.dim_game_id AND t.team_id = o.dim_team_id AND t.player_id = o.dim_player_id
)
SELECT game_id, team_id, player_id, season,
       CASE WHEN added THEN 'added'
            WHEN (pts, reb, ast) IS DISTINCT FROM (m_pts, m_reb, m_ast) THEN 'corrected' ELSE 'unchanged' END AS change_type,
       pts, reb, ast, m_pts AS previous_pts, fetch_id
FROM merged
"""
)

# Measures that a response can correct, with the response's names for them.
CORRECTED = {"m_pts": "points", "m_reb": "rebounds", "m_ast": "assists"}


def correct_fact(spark: SparkSession, lines: DataFrame, games: DataFrame, path: str) -> None:
    """Merges box-score ``lines`` into the fact table at ``path``, as a new version.

    A line replaces the points, rebounds and assists of its game, team and player where
    it has them; one that the table lacks becomes a new row. Only the seasons of the
    lines are written, and merging the same lines again changes no row."""
    game = games.select("game_id", "game_date_est", "season", "home_team_id")
    known = lines.join(game, "game_id").select(
        F.col("game_id").alias("dim_game_id"), F.col("team_id").alias("dim_team_id"), F.col("player_id").alias("dim_player_id"),
        F.col("game_date_est").alias("_dim_game_date"), F.col("season").alias("dim_season"), F.col("player_name").alias("_dim_player_name"),
        (F.col("team_id") == F.col("home_team_id")).alias("_dim_is_playing_at_home"),
        *[contains_marker("note", marker).alias(f"_dim_{flag}") for flag, marker in STATUS_MARKERS.items()],
        clock_to_minutes_expr("minutes").alias("_m_minutes"), *[F.col(name).alias(f"_{m}") for m, name in CORRECTED.items()],
        F.lit(True).alias("_sent"),
    )
    key = [*FACT_KEY, "dim_season"]

    def value(name: str):
        if name in CORRECTED:
            return F.coalesce(f"_{name}", name).alias(name)
        if f"_{name}" in known.columns:
            return F.when(F.col("_stored"), F.col(name)).otherwise(F.col(f"_{name}")).alias(name)
        return F.col(name)

    def combine(stored: DataFrame) -> DataFrame:
        return stored.withColumn("_stored", F.lit(True)).join(known, key, "full").select(*[value(c) for c in FACT_COLUMN_NAMES])

    merge_version(spark, path, known, ["dim_season"], combine)
    require_primary_key(read_version(spark, path), FACT_KEY, "fct_game_details")


def fact_boxscore_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Stores the fact table, merges the latest usable response per final game into it
    and reports what became of every row of those games, by comparing the table's
    versions before and after."""
    root = workspace(spark, "fact_boxscore_corrections")
    path = f"{root}/fct_game_details"
    write_version(game_details_fact(spark, base), path, ["dim_season"])
    stored = current_version(spark, path)
    games = read_table(spark, base, "games").where("game_status_text = 'Final'")
    lines = apply_fetches(spark, read_feed(spark, base, "boxscore_fetches"), root).join(games.select("game_id"), "game_id", "left_semi")
    correct_fact(spark, lines, games, path)
    before = read_version(spark, path, stored).select(*FACT_KEY, *[F.col(m).alias(f"_{m}") for m in CORRECTED], F.lit(True).alias("_stored"))
    same = F.lit(True)
    for measure in CORRECTED:
        same = same & F.col(measure).eqNullSafe(F.col(f"_{measure}"))
    change = F.when(F.col("_stored").isNull(), "added").when(same, "unchanged").otherwise("corrected")
    taken = lines.select(F.col("game_id").alias("dim_game_id"), "fetch_id").distinct()
    return read_version(spark, path).join(taken, "dim_game_id").join(before, list(FACT_KEY), "left").select(
        F.col("dim_game_id").alias("game_id"), F.col("dim_team_id").alias("team_id"), F.col("dim_player_id").alias("player_id"),
        F.col("dim_season").alias("season"), change.alias("change_type"), F.col("m_pts").alias("pts"), F.col("m_reb").alias("reb"),
        F.col("m_ast").alias("ast"), F.col("_m_pts").alias("previous_pts"), "fetch_id",
    )
