"""Box-score fact jobs against their DuckDB reference SQL."""

import pytest

from chronofold.jobs import facts as jobs
from tests.conftest import assert_same_rows, data_dir, rows_of, sql_rows

CASES = [
    (jobs.game_details_duplicates, jobs.GAME_DETAILS_DUPLICATES_SQL),
    (jobs.game_details_dedupe, jobs.GAME_DETAILS_DEDUPE_SQL),
    (jobs.status_marker_flags, jobs.STATUS_MARKER_FLAGS_SQL),
    (jobs.minutes_to_decimal, jobs.MINUTES_TO_DECIMAL_SQL),
    (jobs.fact_game_details_load, jobs.FACT_GAME_DETAILS_LOAD_SQL),
    (jobs.not_with_team_report, jobs.NOT_WITH_TEAM_REPORT_SQL),
    (jobs.orphan_game_lines, jobs.ORPHAN_GAME_LINES_SQL),
    (jobs.game_details_quality_report, jobs.GAME_DETAILS_QUALITY_REPORT_SQL),
    (jobs.start_position_enum_check, jobs.START_POSITION_ENUM_CHECK_SQL),
    (jobs.game_details_team_mismatch, jobs.GAME_DETAILS_TEAM_MISMATCH_SQL),
    (jobs.team_season_standings, jobs.TEAM_SEASON_STANDINGS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference(spark, job, sql, scale):
    base = data_dir(scale)
    assert_same_rows(rows_of(job(spark, base)), sql_rows(base, sql))


def test_report_is_ordered_by_share(spark):
    rows = jobs.not_with_team_report(spark, data_dir("sf0.01")).collect()
    shares = [r["bail_pct"] for r in rows]
    assert shares == sorted(shares, reverse=True)


def test_minutes_examples(spark):
    from pyspark.sql import functions as F
    from chronofold.functions.text import clock_to_minutes_expr

    df = spark.createDataFrame([("12:30",), ("12",), ("x",), (None,), ("--",), ("",)], "min string")
    got = {r[0]: r[1] for r in df.select("min", clock_to_minutes_expr(F.col("min"))).collect()}
    assert got == {"12:30": 12.5, "12": 12.0, "x": None, None: None, "--": None, "": None}


def test_team_mismatch_finds_planted_lines(spark, tmp_path):
    from chronofold.sources.tables import GAME_DETAILS_SCHEMA, TEAMS_SCHEMA

    # Made-up teams (one delivered twice) and lines: one consistent, one
    # with a stale city, one with a NULL abbreviation, one of an unknown team.
    teams = [(1, "AAA", "Alpha", "Ashton", None, 1950), (1, "AAA", "Alpha", "Ashton", None, 1950),
             (2, "BBB", "Beta", "Bexley", "Beta Arena", 1960)]
    spark.createDataFrame(teams, TEAMS_SCHEMA).write.parquet(str(tmp_path / "teams.parquet"))
    blank = [None] * 20
    lines = [
        (10, 1, "AAA", "Ashton", 100, "P One", *blank),
        (10, 2, "BBB", "Old Bexley", 200, "P Two", *blank),
        (11, 2, None, "Bexley", 201, "P Three", *blank),
        (11, 3, "CCC", "Nowhere", 300, "P Four", *blank),
    ]
    spark.createDataFrame(lines, GAME_DETAILS_SCHEMA).write.parquet(str(tmp_path / "game_details.parquet"))
    got = {(r.player_id, r.team_city, r.city) for r in jobs.game_details_team_mismatch(spark, str(tmp_path)).collect()}
    assert got == {(200, "Old Bexley", "Bexley"), (201, "Bexley", "Bexley")}
