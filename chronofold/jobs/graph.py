"""Player graph jobs: game, player and team vertices, player pair and
membership edges, the one-hop neighbour report, integrity checks and the
stored vertices and edges tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofold.operators import graph
from chronofold.operators.checks import ConstraintViolation, require_primary_key
from chronofold.operators.components import connected_components, shortest_chains
from chronofold.plans.tasks import dealt_by, task_count
from chronofold.session import workspace
from chronofold.sinks.changes import append_changes, compact, read_merged
from chronofold.sinks.tables import read_partition, write_snapshot
from chronofold.sources.tables import read_table

GAME_PROPS = ("pts_home", "pts_away", "winning_team")
TEAM_PROPS = ("abbreviation", "nickname", "city", "arena", "year_founded")


def _details(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "game_details")


def game_vertex_rows(spark: SparkSession, base: str) -> DataFrame:
    games = read_table(spark, base, "games")
    winner = F.when(F.col("home_team_wins") == 1, F.col("home_team_id")).otherwise(F.col("visitor_team_id"))
    return graph.row_vertices(
        games, "game_id", "game", {"pts_home": "pts_home", "pts_away": "pts_away", "winning_team": winner}
    )


def player_vertex_rows(spark: SparkSession, base: str) -> DataFrame:
    return graph.aggregate_vertices(
        _details(spark, base),
        "player_id",
        "player",
        {
            "player_name": F.max("player_name"),
            "number_of_games": F.count(F.lit(1)),
            "total_points": F.sum("pts").cast("bigint"),
            "teams": F.sort_array(F.collect_set("team_id")),
        },
    )


def team_vertex_rows(spark: SparkSession, base: str) -> DataFrame:
    teams = read_table(spark, base, "teams")
    return graph.deduped_vertices(
        teams,
        "team_id",
        "team",
        {"abbreviation": "abbreviation", "nickname": "nickname", "city": "city", "arena": "arena",
         "year_founded": "yearfounded"},
    )


# Lines of a heavy game that meet in one task, at most about twice.
PART_LINES = 1_000


def heavy_games(details: DataFrame, least: int = 2 * PART_LINES) -> dict:
    """Games with at least ``least`` lines and a thousandth of all pairs of lines, of
    which there are a thousand at most, with the number of parts to split each into."""
    sizes = details.groupBy("game_id").count().where("game_id is not null").withColumn("pairs", F.col("count") * F.col("count"))
    bound = (sizes.agg(F.sum("pairs")).first()[0] or 0) / 1000
    rows = sizes.where((F.col("count") >= least) & (F.col("pairs") >= bound))
    return {r["game_id"]: -(-r["count"] // PART_LINES) for r in rows.collect()}


def pair_tasks(details: DataFrame) -> int:
    """How many tasks the pairs of all games need. A line takes the room of several pairs."""
    n = F.col("count")
    pairs = details.groupBy("game_id").count().agg(F.sum(F.greatest(n * (n - 1) / 2, 4 * n))).first()[0]
    return task_count(details.sparkSession, pairs or 0)


def pair_edges_of(details: DataFrame, hot_games: dict | list | None = None) -> DataFrame:
    """The player pair edges of the box-score lines ``details``."""
    hot = heavy_games(details) if hot_games is None else hot_games
    return graph.cooccurrence_edges(details, "player_id", "game_id", "team_id", "pts", hot_contexts=hot, tasks=pair_tasks(details))


def pair_edge_rows(spark: SparkSession, base: str, hot_games: dict | list | None = None) -> DataFrame:
    return pair_edges_of(_details(spark, base), hot_games)


def membership_edge_rows(spark: SparkSession, base: str) -> DataFrame:
    d = _details(spark, base)
    return graph.membership_edges(d, "player_id", "player", "game_id", "game", "plays_in", task_count(spark, d.count())).unionByName(
        graph.membership_edges(d, "player_id", "player", "team_id", "team", "plays_on")
    )


def all_vertices(spark: SparkSession, base: str) -> DataFrame:
    cols = list(graph.VERTEX_COLUMNS)
    return (
        game_vertex_rows(spark, base).select(*cols)
        .unionByName(player_vertex_rows(spark, base).select(*cols))
        .unionByName(team_vertex_rows(spark, base).select(*cols))
    )


def all_edges(spark: SparkSession, base: str) -> DataFrame:
    cols = list(graph.EDGE_COLUMNS)
    return pair_edge_rows(spark, base).select(*cols).unionByName(membership_edge_rows(spark, base).select(*cols))


# ---------------------------------------------------------------- reference SQL

GAME_VERTICES_SQL = """
SELECT CAST(game_id AS VARCHAR) AS identifier, 'game' AS type, pts_home, pts_away,
       CASE WHEN home_team_wins = 1 THEN home_team_id ELSE visitor_team_id END AS winning_team,
       json_object('pts_home', pts_home, 'pts_away', pts_away,
                   'winning_team', CASE WHEN home_team_wins = 1 THEN home_team_id ELSE visitor_team_id END) AS properties
FROM games
"""

PLAYER_VERTICES_SQL = """
WITH p AS (
    SELECT player_id, max(player_name) AS player_name, count(*) AS number_of_games,
           CAST(sum(pts) AS BIGINT) AS total_points, list(DISTINCT team_id ORDER BY team_id) AS teams
    FROM game_details GROUP BY player_id
)
SELECT CAST(player_id AS VARCHAR) AS identifier, 'player' AS type, player_name, number_of_games, total_points, teams,
       json_object('player_name', player_name, 'number_of_games', number_of_games,
                   'total_points', total_points, 'teams', teams) AS properties
FROM p
"""

TEAM_VERTICES_SQL = """
WITH t AS (SELECT DISTINCT * FROM teams)
SELECT CAST(team_id AS VARCHAR) AS identifier, 'team' AS type, abbreviation, nickname, city, arena,
       yearfounded AS year_founded,
       json_object('abbreviation', abbreviation, 'nickname', nickname, 'city', city, 'arena', arena,
                   'year_founded', yearfounded) AS properties
FROM t
"""

_PAIRS_CTE = """
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY player_id, game_id ORDER BY {order}) AS rn FROM game_details
),
one AS (SELECT game_id, player_id, team_id, pts FROM ranked WHERE rn = 1),
edges AS (
    SELECT CAST(a.player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
           CAST(b.player_id AS VARCHAR) AS object_identifier, 'player' AS object_type,
           CASE WHEN a.team_id = b.team_id THEN 'shares_team' ELSE 'plays_against' END AS edge_type,
           count(*) AS num_games, CAST(sum(a.pts) AS BIGINT) AS subject_points,
           CAST(sum(b.pts) AS BIGINT) AS object_points,
           max(a.player_id) AS subject_id, max(b.player_id) AS object_id
    FROM one a JOIN one b ON a.game_id = b.game_id AND a.player_id > b.player_id
    GROUP BY a.player_id, b.player_id, edge_type
)
"""


def _pairs_cte() -> str:
    from chronofold.jobs.facts import DETAIL_COLUMNS

    return _PAIRS_CTE.format(order=", ".join(f'"{c}" ASC NULLS FIRST' for c in DETAIL_COLUMNS))


PLAYER_PAIR_EDGES_SQL = (
    "WITH"
    + _pairs_cte()
    + """
SELECT subject_identifier, subject_type, object_identifier, object_type, edge_type, num_games, subject_points,
       object_points,
       json_object('num_games', num_games, 'subject_points', subject_points, 'object_points', object_points)
         AS properties
FROM edges
"""
)

PLAYER_PAIR_EDGES_COLLAPSED_SQL = (
    "WITH"
    + _pairs_cte()
    + """
SELECT subject_identifier, 'player' AS subject_type, CAST(max(object_id) AS VARCHAR) AS object_identifier,
       'player' AS object_type, edge_type, CAST(sum(num_games) AS BIGINT) AS num_games,
       CAST(sum(subject_points) AS BIGINT) AS subject_points, CAST(sum(object_points) AS BIGINT) AS object_points
FROM edges GROUP BY subject_identifier, edge_type
"""
)

MEMBERSHIP_EDGES_SQL = """
SELECT DISTINCT CAST(player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(game_id AS VARCHAR) AS object_identifier, 'game' AS object_type, 'plays_in' AS edge_type, '{}' AS properties
FROM game_details
UNION ALL
SELECT DISTINCT CAST(player_id AS VARCHAR), 'player', CAST(team_id AS VARCHAR), 'team', 'plays_on', '{}'
FROM game_details
"""

PLAYER_NEIGHBOR_REPORT_SQL = (
    "WITH"
    + _pairs_cte()
    + """,
pv AS (
    SELECT CAST(player_id AS VARCHAR) AS identifier, max(player_name) AS player_name, count(*) AS number_of_games,
           sum(pts) AS total_points
    FROM game_details GROUP BY player_id
)
SELECT e.subject_identifier, pv.player_name, e.object_identifier, e.edge_type,
       CAST(pv.number_of_games AS DOUBLE) / CASE WHEN pv.total_points = 0 THEN 1 ELSE pv.total_points END
         AS games_per_point,
       CAST(e.subject_points AS VARCHAR) AS subject_points, CAST(e.num_games AS VARCHAR) AS num_games
FROM edges e JOIN pv ON pv.identifier = e.subject_identifier
"""
)

GRAPH_INTEGRITY_CHECK_SQL = """
WITH v AS (
    SELECT CAST(game_id AS VARCHAR) AS identifier, 'game' AS type FROM games
    UNION ALL SELECT DISTINCT CAST(player_id AS VARCHAR), 'player' FROM game_details
    UNION ALL SELECT DISTINCT CAST(team_id AS VARCHAR), 'team' FROM teams
),
e AS (
    SELECT DISTINCT CAST(player_id AS VARCHAR) AS sid, 'player' AS st, CAST(game_id AS VARCHAR) AS oid, 'game' AS ot,
           'plays_in' AS et FROM game_details
    UNION ALL SELECT DISTINCT CAST(player_id AS VARCHAR), 'player', CAST(team_id AS VARCHAR), 'team', 'plays_on'
    FROM game_details
)
SELECT 'dangling_subject' AS issue, sid AS identifier, st AS type, et AS edge_type FROM e
WHERE (sid, st) NOT IN (SELECT (identifier, type) FROM v)
UNION ALL
SELECT 'dangling_object', oid, ot, et FROM e WHERE (oid, ot) NOT IN (SELECT (identifier, type) FROM v)
UNION ALL
SELECT 'duplicate_vertex', identifier, type, NULL FROM v GROUP BY identifier, type HAVING count(*) > 1
"""

PLAYER_GRAPH_LOAD_SQL = (
    "WITH"
    + _pairs_cte()
    + """
SELECT 'vertices' AS "table", 'game' AS type, count(DISTINCT game_id) AS rows FROM games
UNION ALL SELECT 'vertices', 'player', count(DISTINCT player_id) FROM game_details
UNION ALL SELECT 'vertices', 'team', count(DISTINCT team_id) FROM teams
UNION ALL SELECT 'edges', edge_type, count(*) FROM edges GROUP BY edge_type
UNION ALL SELECT 'edges', 'plays_in', count(*) FROM (SELECT DISTINCT player_id, game_id FROM game_details)
UNION ALL SELECT 'edges', 'plays_on', count(*) FROM (SELECT DISTINCT player_id, team_id FROM game_details)
"""
)

# ---------------------------------------------------------------- jobs


def game_vertices(spark: SparkSession, base: str) -> DataFrame:
    """One game vertex per game: home and away points and the winning team."""
    return game_vertex_rows(spark, base).select("identifier", "type", *GAME_PROPS, "properties")


def player_vertices(spark: SparkSession, base: str) -> DataFrame:
    """One player vertex per player id from the raw box-score lines."""
    return player_vertex_rows(spark, base).select(
        "identifier", "type", "player_name", "number_of_games", "total_points", "teams", "properties"
    )


def team_vertices(spark: SparkSession, base: str) -> DataFrame:
    """One team vertex per team id from the teams feed, copies removed."""
    return team_vertex_rows(spark, base).select("identifier", "type", *TEAM_PROPS, "properties")


def player_pair_edges(spark: SparkSession, base: str, hot_games: list | None = None) -> DataFrame:
    """One edge per pair of players and type over the games they shared;
    ``hot_games`` (by default those with very many lines) are paired in salted
    groups."""
    return pair_edge_rows(spark, base, hot_games)


def player_pair_edges_collapsed(spark: SparkSession, base: str) -> DataFrame:
    """Pair edges regrouped to one per subject and type, greatest partner kept."""
    return graph.collapse_edges(pair_edge_rows(spark, base)).select(
        "subject_identifier", "subject_type", "object_identifier", "object_type", "edge_type",
        "num_games", "subject_points", "object_points",
    )


def membership_edges(spark: SparkSession, base: str) -> DataFrame:
    """plays_in (player to game) and plays_on (player to team) edges."""
    return membership_edge_rows(spark, base)


def player_neighbor_report(spark: SparkSession, base: str) -> DataFrame:
    """Each player's outgoing player edges with the player's games per point
    and the edge's points and games as text."""
    hop = graph.neighbor_report(
        player_vertex_rows(spark, base),
        pair_edge_rows(spark, base),
        "player",
        ["player_name", "number_of_games", "total_points"],
        ["subject_points", "num_games"],
    )
    games = F.col("v_number_of_games").cast("double")
    points = F.col("v_total_points").cast("double")
    return hop.select(
        "subject_identifier",
        F.col("v_player_name").alias("player_name"),
        "object_identifier",
        "edge_type",
        (games / F.when(points == 0, F.lit(1.0)).otherwise(points)).alias("games_per_point"),
        F.col("e_subject_points").alias("subject_points"),
        F.col("e_num_games").alias("num_games"),
    )


def graph_integrity_check(spark: SparkSession, base: str) -> DataFrame:
    """Dangling edge ends and repeated vertex or edge keys of the whole graph, whose
    keys are stored once for all checks."""
    root = workspace(spark, "graph_keys")
    keys = {"vertices": all_vertices(spark, base).select("identifier", "type"), "edges": all_edges(spark, base).select(*graph.EDGE_KEY)}
    for name, rows in keys.items():
        rows.write.parquet(f"{root}/{name}")
    return graph.integrity_issues(*[spark.read.schema(rows.schema).parquet(f"{root}/{name}") for name, rows in keys.items()])


def player_graph_load(spark: SparkSession, base: str) -> DataFrame:
    """Stores vertices partitioned by type and edges partitioned by edge type,
    checks keys and edge ends on the stored tables, and reports row counts
    per table and type."""
    root = workspace(spark, "player_graph")
    vpath, epath = f"{root}/vertices", f"{root}/edges"
    write_snapshot(all_vertices(spark, base), vpath, ["type"])
    write_snapshot(all_edges(spark, base), epath, ["edge_type"])
    vertices, edges = spark.read.parquet(vpath), spark.read.parquet(epath)
    require_primary_key(vertices, ["identifier", "type"], "vertices")
    require_primary_key(dealt_by(edges.select(*graph.EDGE_KEY), ["subject_identifier", "object_identifier"]), list(graph.EDGE_KEY), "edges")
    bad = graph.integrity_issues(vertices, edges).limit(1).collect()
    if bad:
        raise ConstraintViolation(f"graph: {bad[0].asDict()}")
    counts_v = vertices.groupBy("type").count().select(F.lit("vertices").alias("table"), "type", F.col("count").alias("rows"))
    counts_e = edges.groupBy(F.col("edge_type").alias("type")).count().select(
        F.lit("edges").alias("table"), "type", F.col("count").alias("rows")
    )
    return counts_v.unionByName(counts_e)


# ---------------------------------------------------------------- edges that grow by season

NEW_SEASON = 2022
SEASON_EDGE_KEY = ["subject_identifier", "object_identifier", "edge_type"]
SEASON_EDGE_COUNTS = ["num_games", "subject_points", "object_points"]


def _season_edges_sql(where: str) -> str:
    """The pair edges over the games of some seasons."""
    lines = f"(SELECT d.* FROM game_details d JOIN games g ON d.game_id = g.game_id WHERE {where})"
    return f"WITH {_pairs_cte()} SELECT * FROM edges".replace("FROM game_details", f"FROM {lines}")


PLAYER_GRAPH_ADD_SEASON_SQL = f"""
WITH total AS ({_season_edges_sql(f"g.season <= {NEW_SEASON}")}),
old AS ({_season_edges_sql(f"g.season < {NEW_SEASON}")}),
fresh AS ({_season_edges_sql(f"g.season = {NEW_SEASON}")})
SELECT t.subject_identifier, t.object_identifier, t.edge_type, CASE WHEN o.num_games IS NULL THEN 'new' ELSE 'updated' END AS change_type,
       coalesce(o.num_games, 0) AS previous_games, t.num_games, t.subject_points, t.object_points
FROM total t JOIN fresh USING (subject_identifier, object_identifier, edge_type)
LEFT JOIN old o USING (subject_identifier, object_identifier, edge_type)
"""


def _sum_edges(rows: DataFrame) -> DataFrame:
    """One edge per key: a game belongs to one season, so counts and points add up."""
    return dealt_by(rows, SEASON_EDGE_KEY).groupBy(*SEASON_EDGE_KEY).agg(*[F.sum(c).alias(c) for c in SEASON_EDGE_COUNTS])


def add_season_edges(details: DataFrame, season: int, path: str) -> DataFrame:
    """Merges the pair edges of one season's box-score lines into the edges stored at
    ``path`` and returns the edges it created or changed.

    Older lines aren't read. The season's edges are a change file of their own that a
    repeated run replaces, so no game counts twice and other edges stay untouched."""
    spark = details.sparkSession
    edges = pair_edges_of(details).select(*SEASON_EDGE_KEY, *SEASON_EDGE_COUNTS)
    append_changes(edges, path, season)
    merged = read_merged(spark, path, edges.schema, _sum_edges)
    require_primary_key(merged, SEASON_EDGE_KEY, "player edges")
    added = read_partition(spark, f"{path}/changes", {"batch": season}, edges.schema)
    previous = F.col("num_games") - F.col("_added")
    return merged.join(added.select(*SEASON_EDGE_KEY, F.col("num_games").alias("_added")), SEASON_EDGE_KEY).select(
        *SEASON_EDGE_KEY, F.when(previous == 0, "new").otherwise("updated").alias("change_type"),
        previous.alias("previous_games"), *SEASON_EDGE_COUNTS,
    )


def player_graph_add_season(spark: SparkSession, base: str) -> DataFrame:
    """Stores the player edges over all games up to season 2021, merges season 2022 in
    a run of its own and lists every edge that this created or changed."""
    path = workspace(spark, "player_edges") + "/player_edges"
    details, games = _details(spark, base), read_table(spark, base, "games")

    def lines(seasons) -> DataFrame:
        return details.join(games.where(seasons).select("game_id"), "game_id", "left_semi").select(*details.columns)

    edges = pair_edges_of(lines(F.col("season") < NEW_SEASON)).select(*SEASON_EDGE_KEY, *SEASON_EDGE_COUNTS)
    append_changes(edges, path, NEW_SEASON - 1)
    compact(spark, path, edges.schema, _sum_edges)
    return add_season_edges(lines(F.col("season") == NEW_SEASON), NEW_SEASON, path)


# ---------------------------------------------------------------- chains of teammates


def separation_from_center(links: DataFrame, players: DataFrame) -> DataFrame:
    """How many ``links`` (a, b) separate each of ``players`` (player_id, games) from the
    most experienced player of its circle, the least player_id on ties, and the player
    before it on the shortest chain."""
    circles = players.join(connected_components(links), F.col("player_id") == F.col("node"), "left")
    circles = circles.select("player_id", "games", F.coalesce("root", "player_id").alias("circle"))
    centers = circles.groupBy("circle").agg(F.min(F.struct(-F.col("games"), "player_id"))["player_id"].alias("node"))
    return shortest_chains(links, centers).select(
        F.col("node").alias("player_id"), F.col("start").alias("center_player_id"), F.col("steps").alias("separation"), F.col("via").alias("via_player_id")
    )


def teammate_separation(spark: SparkSession, base: str) -> DataFrame:
    """Per player, the number of teammate links to the most experienced player that
    they are connected to, and through whom the shortest chain runs."""
    path = workspace(spark, "teammate_links")
    teammates = pair_edge_rows(spark, base).where("edge_type = 'shares_team'")
    teammates.select(F.col("subject_identifier").cast("long").alias("a"), F.col("object_identifier").cast("long").alias("b")).write.parquet(path)
    players = _details(spark, base).groupBy("player_id").agg(F.countDistinct("game_id").alias("games"))
    return separation_from_center(spark.read.schema("a long, b long").parquet(path), players)
