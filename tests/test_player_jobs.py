"""Players dimension jobs against their DuckDB reference SQL."""

import pytest

from chronofold.jobs import players as jobs
from tests.conftest import assert_same_rows, data_dir, rows_of, sql_rows

CASES = [
    (jobs.players_cumulate_step, jobs.PLAYERS_CUMULATE_STEP_SQL),
    (jobs.players_cumulate_step_recency, jobs.PLAYERS_CUMULATE_STEP_RECENCY_SQL),
    (jobs.players_cumulate_backfill_recency, jobs.PLAYERS_CUMULATE_BACKFILL_RECENCY_SQL),
    (jobs.players_cumulate_range, jobs.PLAYERS_CUMULATE_RANGE_SQL),
    (jobs.players_snapshot_latest, jobs.PLAYERS_SNAPSHOT_LATEST_SQL),
    (jobs.player_first_last_ratio, jobs.PLAYER_FIRST_LAST_RATIO_SQL),
    (jobs.player_history_unnest, jobs.PLAYER_HISTORY_UNNEST_SQL),
    (jobs.scoring_class_tiers, jobs.SCORING_CLASS_TIERS_SQL),
    (jobs.player_seasons_key_check, jobs.PLAYER_SEASONS_KEY_CHECK_SQL),
    (jobs.snapshot_partition_rewrite, jobs.SNAPSHOT_PARTITION_REWRITE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference(spark, job, sql, scale):
    base = data_dir(scale)
    assert_same_rows(rows_of(job(spark, base)), sql_rows(base, sql))


@pytest.mark.parametrize("job,sql", [
    (jobs.player_dimension_load, jobs.PLAYER_DIMENSION_LOAD_SQL),
    (jobs.players_cumulate_fold, jobs.PLAYERS_CUMULATE_FOLD_SQL),
], ids=["player_dimension_load", "players_cumulate_fold"])
def test_season_fold_matches_reference(spark, job, sql):
    base = data_dir("odd")
    assert_same_rows(rows_of(job(spark, base)), sql_rows(base, sql))
