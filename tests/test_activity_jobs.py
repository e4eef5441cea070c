"""Web-log activity jobs against their DuckDB reference SQL."""

import pytest
from pyspark.sql import functions as F

from chronofold.jobs import activity as jobs
from chronofold.jobs.common import days_between, user_events
from chronofold.operators import activity as act
from tests.conftest import assert_same_rows, data_dir, rows_of, sql_rows

CASES = [
    (jobs.events_time_bounds, jobs.EVENTS_TIME_BOUNDS_SQL),
    (jobs.date_spine, jobs.DATE_SPINE_SQL),
    (jobs.daily_active_users, jobs.DAILY_ACTIVE_USERS_SQL),
    (jobs.users_datelist_backfill, jobs.USERS_DATELIST_BACKFILL_SQL),
    (jobs.users_datelist_step, jobs.USERS_DATELIST_STEP_SQL),
    (jobs.active_users_entry, jobs.ACTIVE_USERS_ENTRY_SQL),
    (jobs.activity_bitmap_latest, jobs.ACTIVITY_BITMAP_LATEST_SQL),
    (jobs.activity_bitmap_as_written, jobs.ACTIVITY_BITMAP_AS_WRITTEN_SQL),
    (jobs.active_user_counts_daily, jobs.ACTIVE_USER_COUNTS_DAILY_SQL),
    (jobs.user_growth_accounting, jobs.USER_GROWTH_ACCOUNTING_SQL),
    (jobs.user_retention_cohorts, jobs.USER_RETENTION_COHORTS_SQL),
    (jobs.activity_bitmap_fold, jobs.ACTIVITY_BITMAP_FOLD_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference(spark, job, sql, scale):
    base = data_dir(scale)
    assert_same_rows(rows_of(job(spark, base)), sql_rows(base, sql))


@pytest.mark.parametrize("job,sql", [
    (jobs.users_datelist_load, jobs.USERS_DATELIST_LOAD_SQL),
    (jobs.users_datelist_fold, jobs.USERS_DATELIST_FOLD_SQL),
], ids=["users_datelist_load", "users_datelist_fold"])
def test_daily_fold_matches_reference(spark, job, sql):
    base = data_dir("sf0.001")
    assert_same_rows(rows_of(job(spark, base)), sql_rows(base, sql))


def test_rolled_bitmaps_equal_those_of_the_date_lists(spark, tmp_path):
    base, days = data_dir("sf0.001"), days_between("2023-01-20", "2023-02-28")
    path = str(tmp_path / "bitmaps")
    # In two runs, of which the second repeats a day.
    jobs.fold_bitmaps(spark, base, days[:25], path)
    jobs.fold_bitmaps(spark, base, days[24:], path)
    lists = act.datelist_backfill(user_events(spark, base), "user_id", "event_date", days[0], days[-1])
    expected = act.activity_bitmap(lists, "dates_active", F.col("date")).select("user_id", "bitmap", "date")
    assert_same_rows(rows_of(spark.read.parquet(path).select("user_id", "bitmap", "date")), rows_of(expected))


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_estimated_users_of_any_period(spark, scale):
    base = data_dir(scale)
    exact = {(a, b): n for a, b, n in sql_rows(base, jobs.ACTIVE_USERS_ANY_PERIOD_SQL)}
    got = {(r.start_date, r.end_date): r.users for r in jobs.active_users_any_period(spark, base).collect()}
    assert got.keys() == exact.keys() and len(got) == 1770
    assert all(abs(got[k] - exact[k]) <= 0.02 * exact[k] for k in exact)


def test_large_sketches_stay_small_and_close(spark):
    events = spark.range(600_000).selectExpr("id % 300000 user_id", "date_add(date'2023-01-01', cast(id % 2 as int)) day")
    sketches = act.daily_sketches(events, "user_id", "day")
    assert sketches.agg(F.max(F.octet_length("users"))).first()[0] <= (1 << 20) + 64
    for row in act.active_in_ranges(sketches, "2023-01-01", "2023-01-03").collect():
        users = 0 if row.start_date.day == 3 else 300_000 if row.start_date.day == 1 < row.end_date.day else 150_000
        assert abs(row.users - users) <= 0.02 * users
