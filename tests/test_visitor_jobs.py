"""Funnels, visits, visitors and chains of teammates, against reference SQL where it
can state them and plain searches where it can't."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from chronofold.jobs import graph, streams, visitors
from chronofold.operators.visits import event_visits, merge_visits
from chronofold.streaming import web_log
from tests.conftest import assert_same_rows, data_dir, duck, rows_of, sql_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (visitors.signup_funnel, visitors.SIGNUP_FUNNEL_SQL),
    (streams.stream_web_sessions, streams.STREAM_WEB_SESSIONS_SQL),
], ids=["funnel", "visits"])
def test_job_matches_reference(spark, job, sql, scale):
    base = data_dir(scale)
    assert_same_rows(rows_of(job(spark, base)), sql_rows(base, sql))


def circles(links) -> dict:
    """The group of every node, by merging the groups at both ends of each link."""
    group = {}
    for a, b in links:
        joined = group.get(a, {a}) | group.get(b, {b})
        for node in joined:
            group[node] = joined
    return group


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_visitors_match_a_plain_search(spark, scale):
    base = data_dir(scale)
    log = duck(base).execute("SELECT user_id, device_id FROM web_events WHERE user_id IS NOT NULL OR device_id IS NOT NULL").fetchall()
    nodes = [[(kind, int(i)) for kind, i in enumerate(row) if i is not None] for row in log]
    group = circles([(row[0], row[-1]) for row in dict.fromkeys(map(tuple, nodes))])
    expected = {}
    for row in nodes:
        members = group[row[0]]
        kind, least = min(members)
        visitor = f"device-{least}" if kind else str(least)
        accounts = sum(1 for k, _ in members if k == 0)
        _, _, _, events, anonymous = expected.get(visitor, (0, 0, 0, 0, 0))
        expected[visitor] = (visitor, accounts, len(members) - accounts, events + 1, anonymous + (row[0][0] == 1))
    assert_same_rows(rows_of(visitors.visitor_identity(spark, base)), list(expected.values()))


def test_chains_match_a_plain_search(spark):
    # Links made up for the test: a ring with a tail, a pair, and a player alone.
    links = [(1, 2), (2, 3), (3, 4), (4, 5), (5, 1), (4, 6), (6, 7), (20, 21), (3, 2)]
    games = {1: 3, 2: 9, 3: 9, 4: 1, 5: 1, 6: 1, 7: 2, 20: 5, 21: 5, 30: 1}
    got = graph.separation_from_center(spark.createDataFrame(links, "a long, b long"), spark.createDataFrame(list(games.items()), "player_id long, games long"))
    expected = []
    group = circles(links)
    for player in games:
        members = group.get(player, {player})
        center = min(members, key=lambda m: (-games[m], m))
        steps, edge = {center: 0}, [center]
        while edge:
            edge = [n for a in edge for link in links if a in link for n in link if n not in steps]
            steps |= dict.fromkeys(edge, max(steps.values()) + 1)
        before = [n for link in links if player in link for n in link if steps.get(n, -1) == steps[player] - 1]
        expected.append((player, center, steps[player], min(before) if player != center else None))
    assert_same_rows(rows_of(got), expected)


def test_every_player_is_one_step_further_than_the_one_before(spark):
    found = {row.player_id: row for row in graph.teammate_separation(spark, data_dir("odd")).collect()}
    assert set(found) == {row[0] for row in duck(data_dir("odd")).execute("SELECT DISTINCT player_id FROM game_details").fetchall()}
    for row in found.values():
        assert (row.separation == 0) == (row.player_id == row.center_player_id) == (row.via_player_id is None)
        if row.separation:
            assert found[row.via_player_id].separation == row.separation - 1


def test_visits_merge_from_any_split(spark):
    """Also where a late event joins two visits, or a pause is exactly as long as allowed."""
    start = dt.datetime(2023, 1, 1, 23, 50)
    minutes = [0, 30, 61, 90, 200, 200, 230, 261, 1500]
    events = spark.createDataFrame([(1, start + dt.timedelta(minutes=m), f"/{i}") for i, m in enumerate(minutes)], "user_id long, event_ts timestamp_ntz, url string")
    whole = rows_of(event_visits(events))
    assert [(row[3], row[4]) for row in whole] == [(2, "/0"), (2, "/2"), (3, "/4"), (1, "/7"), (1, "/8")]
    odd = events.url.substr(2, 1).cast("int") % 2 == 1
    assert rows_of(merge_visits(event_visits(events.where(odd)).union(event_visits(events.where(~odd))))) == whole
    late = spark.createDataFrame([(1, start + dt.timedelta(minutes=45), "/late")], events.schema)
    assert rows_of(merge_visits(event_visits(events).union(event_visits(late))))[0][3] == 5


def test_visits_survive_restarts_and_late_files(spark, tmp_path):
    log = pq.read_table(os.path.join(data_dir("sf0.001"), "web_events.parquet"))
    live, table, checkpoint = tmp_path / "live", str(tmp_path / "table"), str(tmp_path / "checkpoint")
    live.mkdir()
    # Every third row, so that each file holds events of all visits.
    for part in range(3):
        pq.write_table(log.take(list(range(part, log.num_rows, 3))), str(live / f"{part}.parquet"))
        web_log.stream_visits(spark, str(live), table, checkpoint)
        if part == 1:
            web_log.compact_visits(spark, table)
    assert_same_rows(rows_of(web_log.latest_visits(spark, table)), sql_rows(data_dir("sf0.001"), streams.STREAM_WEB_SESSIONS_SQL))
