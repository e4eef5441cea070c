"""Operator-level tests on small inputs built here, including odd rows:
NULLs, repeats, gaps, boundaries and old dates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chronofold.operators import activity, checks, cumulative
from chronofold.plans.cache import cached_view
from chronofold.sinks.tables import write_snapshot
from chronofold.sources.ingest import ingest

D = dt.date

# Made-up season rows: player, season, college, pts.
SEASONS = [("a", 2000, "X", 10.0), ("a", 2001, "Y", 20.0), ("b", 2000, "X", 21.0), ("c", 2001, None, 0.0)]


def _seasons(spark):
    return spark.createDataFrame(SEASONS, "player string, season int, college string, pts double")


def _snap(rows):
    return {
        r.player: (r.college, tuple(x.pts for x in r.seasons), r.scoring_class, r.is_active,
                   getattr(r, "years_since_last_active", None))
        for r in rows
    }


@pytest.mark.parametrize("prefer,college_a,recency", [("previous", "X", False), ("current", "Y", True)])
def test_cumulative_worked_example(spark, prefer, college_a, recency):
    src = _seasons(spark)
    args = ("player", "season", ["college"], ["season", "pts"], "pts")
    prev = cumulative.cumulate_backfill(src, *args, through=2000, since=2000, prefer=prefer, track_recency=recency)
    stepped = cumulative.cumulate_step(prev, src, "player", "season", 2001, ["college"], ["season", "pts"], "pts",
                                       prefer=prefer, track_recency=recency)
    backfilled = cumulative.cumulate_backfill(src, *args, through=2001, since=2001, prefer=prefer, track_recency=recency)
    expected = {
        "a": (college_a, (10.0, 20.0), "good", True, 0 if recency else None),
        "b": ("X", (21.0,), "star", False, 1 if recency else None),
        "c": (None, (0.0,), "bad", True, 0 if recency else None),
    }
    assert _snap(stepped.collect()) == expected
    assert _snap(backfilled.collect()) == expected
    ratios = {r.player: r.ratio for r in cumulative.first_last_ratio(backfilled, "player", "seasons", "pts").collect()}
    assert ratios == {"a": 0.5, "b": 1.0, "c": None}


def test_tier_boundaries(spark):
    df = spark.createDataFrame([(20.0,), (20.01,), (15.0,), (10.0,), (10.5,), (None,)], "pts double")
    got = [r.scoring_class for r in cumulative.classify_tiers(df, "pts").collect()]
    assert got == ["good", "star", "average", "bad", "average", "bad"]


def _datelists(spark, lists):
    rows = [(str(i), [D(2023, 1, d) if isinstance(d, int) else d for d in days]) for i, days in enumerate(lists)]
    return spark.createDataFrame(rows, "user_id string, dates_active array<date>")


def test_bitmap_worked_example(spark):
    # Made-up activity: a user on days 31, 30, 24, 1; one on 31 only; one on
    # 25 only; one active only more than 64 days back.
    lists = [[31, 30, 24, 1], [31], [25], [D(2022, 10, 1)]]
    snap = _datelists(spark, lists)
    flags = activity.activity_flags(activity.activity_bitmap(snap, "dates_active", "2023-01-31"))
    got = [(r.bitmap, r.days_in_month, r.days_in_week, r.days_in_day) for r in flags.orderBy("user_id").collect()]
    assert got == [(0xC1000002, 4, 2, 1), (0x80000000, 1, 1, 1), (0x02000000, 1, 1, 0), (0, 0, 0, 0)]
    as_written = activity.activity_bitmap(snap, "dates_active", "2023-01-30", days=30)
    assert [r.bitmap for r in as_written.orderBy("user_id").collect()] == [0x82000004, 0, 0x04000000, 0]
    assert flags.orderBy("user_id").first().bits == "11000001000000000000000000000010"


def test_bitmap_and_flags_add_no_exchange(spark, tmp_path):
    path = str(tmp_path / "lists")
    _datelists(spark, [[31, 30], [2]]).write.parquet(path)
    out = activity.activity_flags(activity.activity_bitmap(spark.read.parquet(path), "dates_active", "2023-01-31"))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_datelist_step_is_idempotent(spark):
    prev = _datelists(spark, [[30, 29], [28]])
    today = spark.createDataFrame([("0",), ("0",), ("9",)], "user_id string")
    once = activity.datelist_step(prev, today, "2023-01-31")
    twice = activity.datelist_step(once.drop("date"), today, "2023-01-31")
    rows = {r.user_id: r.dates_active for r in twice.collect()}
    assert rows == {"0": [D(2023, 1, 31), D(2023, 1, 30), D(2023, 1, 29)], "1": [D(2023, 1, 28)], "9": [D(2023, 1, 31)]}


def test_date_spine_empty_when_reversed(spark):
    assert activity.date_spine_between(spark, "2023-01-05", "2023-01-01").count() == 0
    assert [r.day_index for r in activity.date_spine_between(spark, "2023-01-01", "2023-01-03").collect()] == [0, 1, 2]


def test_key_checks_find_planted_violations(spark):
    # Made-up keyed rows: a repeat, a conflicting version and a NULL key part.
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 1, "x"), ("b", 1, "x"), ("b", 1, "y"), (None, 2, "z"), ("c", 3, "w")],
        "k string, p int, v string",
    )
    got = {(r.k, r.p, r.issue, r.row_count, r.versions) for r in checks.check_primary_key(df, ["k", "p"]).collect()}
    assert got == {("a", 1, "duplicate_key", 2, 1), ("b", 1, "duplicate_key", 2, 2), (None, 2, "null_key", 1, 1)}
    with pytest.raises(checks.ConstraintViolation):
        checks.require_primary_key(df, ["k", "p"])
    enum = {(r.v, r.row_count) for r in checks.check_enum(df, "v", ["x", "y", "z"]).collect()}
    assert enum == {("w", 1)}


def test_snapshot_rewrite_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1, 2000), (2, 2000), (1, 2001)], "k int, p int")
    write_snapshot(df, path, ["p"])
    write_snapshot(df.where("p = 2001"), path, ["p"])
    write_snapshot(df.where("p = 2001"), path, ["p"])
    counts = {r.p: r["count"] for r in spark.read.parquet(path).groupBy("p").count().collect()}
    assert counts == {2000: 2, 2001: 1}


def test_cached_view_serves_sql(spark):
    df = spark.range(10).withColumn("sq", F.col("id") * F.col("id"))
    cached = cached_view(df, "squares_for_test", "memory")
    assert spark.sql("SELECT sum(sq) FROM squares_for_test").first()[0] == 285
    cached.unpersist()


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_ingest_reads_declared_schema(spark, tmp_path, fmt):
    path = str(tmp_path / fmt)
    df = spark.createDataFrame([(1, "a"), (2, None)], "id long, name string")
    getattr(df.write.mode("overwrite").option("header", "true"), fmt)(path)
    got = ingest(spark, fmt, path, df.schema)
    assert got.schema == df.schema
    assert sorted(tuple(r) for r in got.collect()) == [(1, "a"), (2, None)]


def test_growth_states_worked_example(spark):
    # Made-up date lists as of January 10: first seen today, active both
    # days, back after a gap, quiet since yesterday, quiet for longer.
    rows = [
        ("n", [D(2023, 1, 10)]),
        ("r", [D(2023, 1, 10), D(2023, 1, 9), D(2023, 1, 2)]),
        ("b", [D(2023, 1, 10), D(2023, 1, 5)]),
        ("c", [D(2023, 1, 9)]),
        ("s", [D(2023, 1, 3)]),
    ]
    df = spark.createDataFrame(rows, "user_id string, dates_active array<date>").withColumn(
        "date", F.lit(D(2023, 1, 10))
    )
    got = {r.user_id: r.state for r in df.select("user_id", activity.growth_state("dates_active", "date").alias("state")).collect()}
    assert got == {"n": "new", "r": "retained", "b": "resurrected", "c": "churned", "s": "stale"}
    counts = {r.state: r.users for r in activity.growth_accounting(df).collect()}
    assert counts == {"new": 1, "retained": 1, "resurrected": 1, "churned": 1, "stale": 1}


def test_history_reads_add_no_exchange(spark, tmp_path):
    path = str(tmp_path / "snap")
    src = _seasons(spark)
    cumulative.cumulate_backfill(src, "player", "season", ["college"], ["season", "pts"], "pts", through=2001).write.parquet(path)
    snap = spark.read.parquet(path)
    for df in (
        cumulative.unnest_history(snap, "player", "seasons"),
        snap.select("player", F.try_divide(F.try_element_at("seasons", F.lit(1))["pts"],
                                           F.try_element_at("seasons", F.lit(-1))["pts"]).alias("ratio")),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Python" not in plan, plan
    assert {tuple(r) for r in cumulative.unnest_history(snap.where("current_season = 2001"), "player", "seasons").collect()} == {
        ("a", 2000, 10.0), ("a", 2001, 20.0), ("b", 2000, 21.0), ("c", 2001, 0.0)
    }


def test_retention_cohorts_worked_example(spark):
    # Made-up activity: a in weeks 1 and 2, b in week 2 (twice), c in weeks 1
    # and 3, and an anonymous event that counts nowhere. 2023-01-02 is a Monday.
    rows = [("a", D(2023, 1, 3)), ("a", D(2023, 1, 10)), ("b", D(2023, 1, 9)), ("b", D(2023, 1, 11)),
            ("c", D(2023, 1, 8)), ("c", D(2023, 1, 17)), (None, D(2023, 1, 3))]
    df = spark.createDataFrame(rows, "user_id string, event_date date")
    got = {(r.cohort_start, r.periods_since, r.cohort_users, r.active_users) for r in
           activity.retention_cohorts(df, "user_id", "event_date").collect()}
    assert got == {
        (D(2023, 1, 2), 0, 2, 2), (D(2023, 1, 2), 1, 2, 1), (D(2023, 1, 2), 2, 2, 1),
        (D(2023, 1, 9), 0, 1, 1),
    }


def test_broadcast_over_bound_falls_back_to_merge(spark):
    from chronofold.plans.joins import hinted_join

    a = spark.range(100).withColumn("k", F.col("id") % 10)
    b = spark.range(10).withColumnRenamed("id", "k").withColumn("v", F.col("k") * 2)
    small = hinted_join(a, b, "k", strategy="broadcast", max_broadcast_rows=100)
    over = hinted_join(a, b, "k", strategy="broadcast", max_broadcast_rows=5)
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    over_plan = over._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in over_plan and "BroadcastHashJoin" not in over_plan
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, over.collect()))
