"""Fact-table reports against their DuckDB reference SQL."""

import pytest
from pyspark.sql import functions as F

from chronofold.jobs import box_scores as jobs
from tests.conftest import assert_same_rows, data_dir, rows_of, sql_rows

CASES = [
    (jobs.season_leaderboards, jobs.SEASON_LEADERBOARDS_SQL),
    (jobs.box_score_rollup, jobs.BOX_SCORE_ROLLUP_SQL),
    (jobs.player_season_efficiency, jobs.PLAYER_SEASON_EFFICIENCY_SQL),
    (jobs.player_scoring_streaks, jobs.PLAYER_SCORING_STREAKS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference(spark, job, sql, scale):
    base, got = data_dir(scale), job(spark, data_dir(scale))
    if job is jobs.box_score_rollup:
        # The reference adds up fractions of minutes, with an error in the last digits.
        got, sql = (got.withColumn("total_minutes", F.round("total_minutes", 6)), f"SELECT * REPLACE (round(total_minutes, 6) AS total_minutes) FROM ({sql})")
    assert_same_rows(rows_of(got), sql_rows(base, sql))


def test_leaderboards_share_one_summary(spark):
    """The five leaderboards read the kept summary and not the lines."""
    summary = jobs.season_summary(spark, data_dir("sf0.001"))
    boards = jobs.leaderboard(summary, "points").union(jobs.leaderboard(summary, "blocks"))
    boards.collect()
    plan = boards._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("InMemoryRelation") == 2 and spark.catalog.isCached("season_summary")
    summary.unpersist()
    assert not spark.catalog.isCached("season_summary")
