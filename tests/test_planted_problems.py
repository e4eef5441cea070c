"""Checks that report problems, on small made-up tables that have some."""

import datetime as dt
import decimal

from chronofold.jobs import facts
from chronofold.jobs import graph as graph_jobs
from chronofold.jobs.common import user_events
from chronofold.operators import graph, scd
from chronofold.plans import joins
from chronofold.sources.tables import SCHEMAS, table_path


def stored_table(spark, base, name, rows):
    """Writes rows (dicts; missing columns are null) as the table ``name``."""
    fields = SCHEMAS[name].fieldNames()
    spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name]).write.parquet(
        table_path(str(base), name)
    )


def test_history_check_names_every_issue(spark):
    history = [("a", 2000, 2001, "x"), ("a", 2001, 2001, "x"), ("b", 2000, 2001, "x"), ("c", 2000, 2000, "x")]
    seasons = [("a", 2000, "x"), ("a", 2001, "x"), ("b", 2000, "x"), ("c", 2000, "y"), ("c", 2001, "y")]
    found = scd.expand_check(
        spark.createDataFrame(history, "player string, start_season int, end_season int, tier string"),
        spark.createDataFrame(seasons, "player string, season int, tier string"),
        ["player"], "season", ["tier"],
    )
    assert {tuple(r) for r in found.collect()} == {
        ("a", 2001, "overlap"), ("b", 2001, "extra"), ("c", 2000, "mismatch"), ("c", 2001, "missing")
    }


def test_graph_check_names_every_issue(spark):
    vertices = spark.createDataFrame(
        [("1", "player", "{}"), ("1", "player", "{}"), ("7", "game", "{}")], "identifier string, type string, properties string"
    )
    edges = [("1", "player", "7", "game"), ("1", "player", "7", "game"), ("2", "player", "7", "game"), ("1", "player", "8", "game")]
    edges = spark.createDataFrame([(*e, "plays_in", "{}") for e in edges], ", ".join(f"{c} string" for c in graph.EDGE_COLUMNS))
    found = {tuple(r) for r in graph.integrity_issues(vertices, edges).collect()}
    assert found == {
        ("duplicate_vertex", "1", "player", None), ("duplicate_edge", "1", "player", "plays_in"),
        ("dangling_subject", "2", "player", "plays_in"), ("dangling_object", "8", "game", "plays_in"),
    }


def test_orphan_lines_are_found(spark, tmp_path):
    stored_table(spark, tmp_path, "games", [
        {"game_id": 1, "game_status_text": "Final"}, {"game_id": 2, "game_status_text": "PPD"},
    ])
    stored_table(spark, tmp_path, "game_details", [
        {"game_id": g, "team_id": 1, "player_id": p} for g, p in [(1, 1), (2, 1), (3, 1), (3, 2)]
    ])
    found = {r.game_id: r.line_count for r in facts.orphan_game_lines(spark, str(tmp_path)).collect()}
    assert found == {2: 1, 3: 2}


def test_heavy_games_are_found_and_give_the_same_edges(spark, tmp_path):
    lines = [{"game_id": g, "team_id": p % 2, "player_id": p, "pts": 1} for g, n in [(1, 60), (2, 5)] for p in range(n)]
    stored_table(spark, tmp_path, "game_details", lines)
    details = spark.read.parquet(table_path(str(tmp_path), "game_details"))
    assert graph_jobs.heavy_games(details, least=50) == {1: 1}
    salted, plain = (graph_jobs.pair_edge_rows(spark, str(tmp_path), hot) for hot in ([1], []))
    assert salted.count() == 60 * 59 // 2 and salted.exceptAll(plain).count() == 0


def test_bucket_count_follows_the_rows(spark):
    assert [joins.bucket_count(spark.range(n), rows_each=10, least=2) for n in (0, 20, 21, 160, 161)] == [2, 2, 4, 16, 32]


def test_days_bound_the_scan_of_the_log(spark, tmp_path):
    times = ["2022-12-31 23:59:59", "2023-01-01 00:00:00", "2023-01-31 23:59:59.5", "2023-02-01 00:00:00", "2023-01-05", None]
    stored_table(spark, tmp_path, "web_events", [{"user_id": decimal.Decimal(1), "event_time": t} for t in times])
    events = user_events(spark, str(tmp_path), ("2023-01-01", "2023-01-31"))
    assert sorted(str(r.event_date) for r in events.collect()) == ["2023-01-01", "2023-01-31"]
    plan = events._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(event_time,2023-01-01" in plan and "LessThan(event_time,2023-02-01" in plan
