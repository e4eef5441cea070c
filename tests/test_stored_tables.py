"""Stored tables carried on period by period: a repeated period changes
nothing, and adding the next one equals building everything at once."""

import datetime as dt

import pytest

from chronofold.jobs import activity, ingest
from chronofold.sinks import versions
from chronofold.sinks.versions import read_version
from tests.conftest import assert_same_rows, rows_of

BASE = "sf0.001"
DAYS = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(6)]


def events(spark, folder, days):
    """Made-up web log with one request of one user on each day."""
    rows = [("/", None, 7, 1, "h", f"{d} 10:00:00.000000") for d in days]
    schema = "url string, referrer string, user_id decimal(38,0), device_id bigint, host string, event_time string"
    from decimal import Decimal

    rows = [(u, r, Decimal(i), d, h, t) for u, r, i, d, h, t in rows]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/web_events.parquet")


def fetch(spark, fetch_id, lines, status=200):
    """One made-up box-score response of game 5."""
    payload = None if lines is None else '{"gameId": 5, "status": "Final", "source": "s", "lines": [%s]}' % lines
    schema = "fetch_id bigint, game_id bigint, fetched_at timestamp_ntz, status_code int, payload string"
    return spark.createDataFrame([(fetch_id, 5, dt.datetime(2023, 1, fetch_id), status, payload)], schema)


def test_later_fetch_replaces_all_lines(spark, tmp_path):
    line = '{"playerId": %d, "teamId": 1, "points": 3}'
    apply = lambda *f: [(r.player_id, r.fetch_id) for r in ingest.apply_fetches(spark, fetch(spark, *f), str(tmp_path)).collect()]
    assert sorted(apply(1, f"{line % 8}, {line % 9}")) == [(8, 1), (9, 1)]
    assert apply(2, line % 8) == [(8, 2)]
    assert apply(3, None, 500) == [(8, 2)]
    assert apply(4, "") == []
    assert apply(2, line % 8) == []
    assert read_version(spark, f"{tmp_path}/quarantine").count() == 1


def test_a_response_naming_a_player_twice_stays_out(spark, tmp_path):
    line = '{"playerId": 8, "teamId": 1, "points": %d}'
    apply = lambda *f: [(r.player_id, r.points) for r in ingest.apply_fetches(spark, fetch(spark, *f), str(tmp_path)).collect()]
    assert apply(1, line % 3) == [(8, 3)]
    assert apply(2, f"{line % 4}, {line % 5}") == [(8, 3)]
    assert apply(3, line % 6) == [(8, 6)]
    assert [r.reason for r in read_version(spark, f"{tmp_path}/quarantine").collect()] == ["repeated_player"]


@pytest.mark.parametrize("job", [ activity.users_datelist_load, activity.users_datelist_fold])
def test_an_empty_log_gives_an_empty_table(spark, tmp_path, job):
    events(spark, tmp_path, [])
    assert job(spark, str(tmp_path)).count() == 0


def test_two_writers_of_one_version(spark, tmp_path, monkeypatch):
    rows, path = spark.createDataFrame([(1, "a/b=+ c"), (2, None)], "id int, part string"), f"{tmp_path}/t"
    first = versions.write_version(rows, path, ["part"])
    monkeypatch.setattr(versions, "current_version", lambda *_: None)
    with pytest.raises(RuntimeError, match="another run"):
        versions.write_version(rows.where("id = 1"), path, ["part"])
    monkeypatch.undo()
    assert_same_rows(rows_of(read_version(spark, path)), [(1, "a/b=+ c"), (2, None)])
    assert versions.read_all_versions(spark, path).count() == 2 and first.number == 0
