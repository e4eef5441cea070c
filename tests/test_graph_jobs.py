"""Player graph jobs against their DuckDB reference SQL, and the worked
example of pair edges."""

import pytest

from chronofold.jobs import graph as jobs
from chronofold.operators import graph
from tests.conftest import assert_same_rows, data_dir, rows_of, sql_rows

CASES = [
    (jobs.game_vertices, jobs.GAME_VERTICES_SQL),
    (jobs.player_vertices, jobs.PLAYER_VERTICES_SQL),
    (jobs.team_vertices, jobs.TEAM_VERTICES_SQL),
    (jobs.player_pair_edges, jobs.PLAYER_PAIR_EDGES_SQL),
    (jobs.player_pair_edges_collapsed, jobs.PLAYER_PAIR_EDGES_COLLAPSED_SQL),
    (jobs.membership_edges, jobs.MEMBERSHIP_EDGES_SQL),
    (jobs.player_neighbor_report, jobs.PLAYER_NEIGHBOR_REPORT_SQL),
    (jobs.graph_integrity_check, jobs.GRAPH_INTEGRITY_CHECK_SQL),
    (jobs.player_graph_load, jobs.PLAYER_GRAPH_LOAD_SQL),
    (jobs.player_graph_add_season, jobs.PLAYER_GRAPH_ADD_SEASON_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference(spark, job, sql, scale):
    base = data_dir(scale)
    assert_same_rows(rows_of(job(spark, base)), sql_rows(base, sql))


def test_pair_edges_worked_example(spark):
    # Games, players and points made up for the test; one line repeated and
    # one NULL score.
    rows = [(1, 1, "H", 10), (1, 2, "H", 5), (1, 3, "V", 7), (1, 3, "V", 7), (2, 1, "H", 4), (2, 3, "V", None)]
    df = spark.createDataFrame(rows, "game int, player int, team string, pts int")
    edges = graph.cooccurrence_edges(df, "player", "game", "team", "pts")
    got = {tuple(r) for r in edges.select(
        "subject_identifier", "object_identifier", "edge_type", "num_games", "subject_points", "object_points"
    ).collect()}
    assert got == {
        ("2", "1", "shares_team", 1, 5, 10),
        ("3", "1", "plays_against", 2, 7, 14),
        ("3", "2", "plays_against", 1, 7, 5),
    }
    collapsed = {tuple(r) for r in graph.collapse_edges(edges).select(
        "subject_identifier", "object_identifier", "edge_type", "num_games", "subject_points", "object_points"
    ).collect()}
    assert ("3", "2", "plays_against", 3, 14, 19) in collapsed


def test_salting_hot_games_never_changes_edges(spark):
    from pyspark.sql import functions as F

    base = data_dir("sf0.01")
    details = spark.read.parquet(f"{base}/game_details.parquet")
    heavy = [r.game_id for r in details.groupBy("game_id").count().orderBy(F.desc("count"), "game_id").limit(3).collect()]
    plain = rows_of(jobs.player_pair_edges(spark, base))
    assert rows_of(jobs.player_pair_edges(spark, base, hot_games=heavy)) == plain


def test_salted_worked_example(spark):
    rows = [(1, 1, "H", 10), (1, 2, "H", 5), (1, 3, "V", 7), (1, 3, "V", 7), (2, 1, "H", 4), (2, 3, "V", None)]
    df = spark.createDataFrame(rows, "game int, player int, team string, pts int")
    cols = ["subject_identifier", "object_identifier", "edge_type", "num_games", "subject_points", "object_points"]
    plain = {tuple(r) for r in graph.cooccurrence_edges(df, "player", "game", "team", "pts").select(*cols).collect()}
    salted = graph.cooccurrence_edges(df, "player", "game", "team", "pts", hot_contexts=[1], splits=4)
    assert {tuple(r) for r in salted.select(*cols).collect()} == plain


def test_a_crowded_game_is_split_into_bounded_groups(spark):
    """Pairs of a game with 3,000 made-up players, from groups of two parts each."""
    game = spark.range(3000).selectExpr("1 game", "id player", "id % 2 team", "1 pts")
    parts = jobs.heavy_games(game.withColumnRenamed("game", "game_id"))
    assert parts == {1: 3}
    dealt = graph._dealt(game, "player", "game", parts).groupBy("_low", "_high").count().collect()
    assert len(dealt) == 6 and max(row["count"] for row in dealt) < 2.2 * jobs.PART_LINES
    edges = graph.cooccurrence_edges(game, "player", "game", "team", "pts", hot_contexts=parts)
    assert edges.where("num_games = 1").count() == 3000 * 2999 // 2


def test_a_season_merged_twice_counts_once(spark, tmp_path):
    # Lines made up for the test.
    columns = "game_id long, player_id long, team_id long, pts int"
    old = spark.createDataFrame([(1, 1, 7, 5), (1, 2, 7, 6), (2, 3, 7, None), (2, 4, 8, 1)], columns)
    new = spark.createDataFrame([(3, 1, 7, 1), (3, 2, 7, 2), (3, 5, 8, None)], columns)
    path = str(tmp_path / "edges")
    jobs.add_season_edges(old, 2021, path)
    for _ in range(2):
        assert_same_rows(rows_of(jobs.add_season_edges(new, 2022, path)), [
            ("2", "1", "shares_team", "updated", 1, 2, 8, 6),
            ("5", "1", "plays_against", "new", 0, 1, None, 1),
            ("5", "2", "plays_against", "new", 0, 1, None, 2),
        ])


def test_pairs_are_dealt_out_by_number(spark):
    """As many tasks as asked for, however few bytes the pairs take, and the same edges."""
    lines = spark.range(400).selectExpr("id % 40 game", "id % 23 player", "id % 2 team", "1 pts")
    dealt = graph.cooccurrence_edges(lines, "player", "game", "team", "pts", tasks=12)
    assert dealt.rdd.getNumPartitions() == 12
    assert rows_of(dealt) == rows_of(graph.cooccurrence_edges(lines, "player", "game", "team", "pts"))


def test_each_edge_without_a_vertex_is_reported(spark):
    vertices = spark.createDataFrame([("1", "player")], "identifier string, type string")
    keys = ", ".join(f"{c} string" for c in graph.EDGE_KEY)
    edges = spark.createDataFrame([("1", "player", "9", "game", "plays_in"), ("1", "player", "9", "game", "plays_in"), ("1", "player", None, "game", "plays_in")], keys)
    assert rows_of(graph.integrity_issues(vertices, edges)) == sorted(
        [("dangling_object", "9", "game", "plays_in")] * 2
        + [("dangling_object", None, "game", "plays_in"), ("duplicate_edge", "1", "player", "plays_in")], key=repr
    )
