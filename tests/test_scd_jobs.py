"""player_scd jobs against their DuckDB reference SQL, and the worked
example of runs, nulls and gaps."""

import pytest

from chronofold.jobs import players
from chronofold.jobs import scd as jobs
from chronofold.operators import scd
from chronofold.sinks import versions
from chronofold.sinks.tables import write_snapshot
from tests.conftest import assert_same_rows, data_dir, rows_of, sql_rows

CASES = [
    (jobs.player_streak_ids, jobs.PLAYER_STREAK_IDS_SQL),
    (jobs.player_scd_backfill, jobs.PLAYER_SCD_BACKFILL_SQL),
    (jobs.player_scd_diff, jobs.PLAYER_SCD_DIFF_SQL),
    (jobs.player_scd_step, jobs.PLAYER_SCD_STEP_SQL),
    (jobs.player_scd_load, jobs.PLAYER_SCD_LOAD_SQL),
    (jobs.player_scd_expand_check, jobs.PLAYER_SCD_EXPAND_CHECK_SQL),
    (jobs.players_scd_recency, jobs.PLAYERS_SCD_RECENCY_SQL),
    (jobs.player_history_late_season, jobs.PLAYER_HISTORY_LATE_SEASON_SQL),
    (jobs.players_season_close, jobs.PLAYERS_SEASON_CLOSE_SQL),
    (jobs.fact_player_class_asof, jobs.FACT_PLAYER_CLASS_ASOF_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference(spark, job, sql, scale):
    base = data_dir(scale)
    assert_same_rows(rows_of(job(spark, base)), sql_rows(base, sql))


def test_fold_matches_reference(spark):
    base = data_dir("odd")
    assert_same_rows(rows_of(jobs.player_scd_fold(spark, base)), sql_rows(base, jobs.PLAYER_SCD_FOLD_SQL))


def _snaps(spark):
    # Keys and periods made up for the test: same, changed, new, gone, a
    # NULL in the middle, and a skipped period.
    rows = [
        ("same", 1, "A"), ("same", 2, "A"), ("same", 3, "A"),
        ("changed", 1, "A"), ("changed", 2, "A"), ("changed", 3, "B"),
        ("new", 3, "A"),
        ("gone", 1, "A"), ("gone", 2, "A"),
        ("nulls", 1, "A"), ("nulls", 2, None), ("nulls", 3, "A"),
        ("gap", 1, "A"), ("gap", 3, "A"),
    ]
    return spark.createDataFrame(rows, "k string, p int, v string")


EXPECTED = {
    ("same", "A", 1, 3), ("changed", "A", 1, 2), ("changed", "B", 3, 3), ("new", "A", 3, 3),
    ("gone", "A", 1, 2), ("nulls", "A", 1, 1), ("nulls", None, 2, 2), ("nulls", "A", 3, 3),
    ("gap", "A", 1, 1), ("gap", "A", 3, 3),
}


def test_backfill_worked_example(spark):
    got = scd.scd2_backfill(_snaps(spark), ["k"], "p", ["v"], 3, "s", "e", "asof").collect()
    assert {(r.k, r.v, r.s, r.e) for r in got} == EXPECTED


def test_step_equals_backfill_on_worked_example(spark):
    snaps = _snaps(spark)
    prev = scd.scd2_backfill(snaps, ["k"], "p", ["v"], 2, "s", "e", "asof")
    cur = snaps.where("p = 3")
    stepped = scd.scd2_step(prev, cur, ["k"], ["v"], 2, 3, "s", "e", "asof").collect()
    # Stepping cannot see the gap's skipped period when the key is absent
    # from period 2's snapshot: its old run is closed, so it matches.
    assert {(r.k, r.v, r.s, r.e) for r in stepped} == EXPECTED


def test_a_late_season_equals_a_full_build(spark, tmp_path):
    """Also when added twice, and without touching other players or seasons."""
    seasons = players.player_seasons(spark, data_dir("odd"))
    jobs.store_player_history(spark, seasons, str(tmp_path / "whole"))
    late = str(tmp_path / "late")
    jobs.store_player_history(spark, seasons.where("season <> 2010"), late)
    earlier = versions.current_version(spark, f"{late}/players").folders
    for _ in range(2):
        jobs.add_late_season(spark, seasons, 2010, late)
        for table in ("players", "player_scd"):
            got, whole = (rows_of(versions.read_version(spark, f"{root}/{table}").orderBy("player_name")) for root in (late, tmp_path / "whole"))
            assert_same_rows(got, whole)
    now = versions.current_version(spark, f"{late}/players").folders
    assert {p for p in now if now[p] == earlier.get(p)} == {f"current_season={s}" for s in range(1996, 2010)}


def test_corrections_split_and_merge_runs(spark):
    history = [("a", "x", 1, 9), ("b", "x", 1, 3), ("b", "y", 4, 4), ("b", "x", 5, 9), ("c", None, 2, 4), ("d", "x", 1, 2)]
    fixes = [("a", "y", 4), ("a", "y", 5), ("a", "z", 9), ("b", "x", 4), ("c", None, 5), ("c", "x", 1), ("e", "x", 7), ("a", "x", 1)]
    got = scd.scd2_correct(
        spark.createDataFrame(history, "k string, v string, start_season int, end_season int"),
        spark.createDataFrame(fixes, "k string, v string, p int"), ["k"], "p", ["v"],
    )
    assert_same_rows(rows_of(got), [
        ("a", "x", 1, 3), ("a", "y", 4, 5), ("a", "x", 6, 8), ("a", "z", 9, 9), ("b", "x", 1, 9),
        ("c", "x", 1, 1), ("c", None, 2, 5), ("d", "x", 1, 2), ("e", "x", 7, 7),
    ])


def test_a_season_closes_once_and_needs_the_one_before(spark, tmp_path):
    base, root = data_dir("sf0.001"), str(tmp_path)
    write_snapshot(players.players_backfill(spark, base, through=2020), f"{root}/players", [jobs.PERIOD])
    write_snapshot(jobs.history_as_of(spark, base, 2020), f"{root}/player_scd", [jobs.PERIOD])
    with pytest.raises(ValueError, match="2021"):
        jobs.close_season(spark, base, 2022, root)
    before = sorted(p for p in tmp_path.rglob("*.parquet"))
    jobs.close_season(spark, base, 2021, root)
    jobs.close_season(spark, base, 2022, root)
    first = rows_of(jobs.season_standing(spark, 2022, root))
    jobs.close_season(spark, base, 2022, root)
    assert rows_of(jobs.season_standing(spark, 2022, root)) == first
    assert all(p.exists() for p in before)
