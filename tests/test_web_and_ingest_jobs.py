"""Landing, layout, skew and join-strategy jobs against their DuckDB
reference SQL, plus the plan properties they promise."""

import pytest

from chronofold.jobs import ingest, web
from tests.conftest import assert_same_rows, data_dir, rows_of, sql_rows

CASES = [
    (ingest.web_events_ingest, ingest.WEB_EVENTS_INGEST_SQL),
    (ingest.player_seasons_ingest, ingest.PLAYER_SEASONS_INGEST_SQL),
    (ingest.boxscore_ingest, ingest.BOXSCORE_INGEST_SQL),
    (ingest.boxscore_vs_details_reconcile, ingest.BOXSCORE_VS_DETAILS_RECONCILE_SQL),
    (web.web_events_quality_report, web.WEB_EVENTS_QUALITY_REPORT_SQL),
    (ingest.fact_boxscore_corrections, ingest.FACT_BOXSCORE_CORRECTIONS_SQL),
    (web.events_skew_profile, web.EVENTS_SKEW_PROFILE_SQL),
    (web.salted_user_aggregate, web.SALTED_USER_AGGREGATE_SQL),
    (web.hot_user_split_join, web.HOT_USER_SPLIT_JOIN_SQL),
    (web.sorted_events_write, web.SORTED_EVENTS_WRITE_SQL),
    (web.details_team_join, web.DETAILS_TEAM_JOIN_SQL),
    (web.bucketed_details_games_join, web.BUCKETED_DETAILS_GAMES_JOIN_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference(spark, job, sql, scale):
    base = data_dir(scale)
    assert_same_rows(rows_of(job(spark, base)), sql_rows(base, sql))


def test_layout_report_rows(spark):
    base = data_dir("sf0.01")
    got = web.events_layout_report(spark, base)
    assert_same_rows(rows_of(got.select("event_date", "rows")), sql_rows(base, web.EVENTS_LAYOUT_REPORT_SQL))
    assert all(r.files >= 1 and r.bytes > 0 for r in got.collect())


@pytest.mark.parametrize("strategy", ["merge", "shuffle_hash", "auto"])
def test_join_strategy_never_changes_rows(spark, strategy):
    base = data_dir("sf0.01")
    expected = rows_of(web.details_team_join(spark, base, "broadcast"))
    assert rows_of(web.details_team_join(spark, base, strategy)) == expected


def test_salts_never_change_aggregate(spark):
    base = data_dir("sf0.01")
    assert rows_of(web.salted_user_aggregate(spark, base, salts=1)) == rows_of(
        web.salted_user_aggregate(spark, base, salts=64)
    )


def test_split_join_equals_plain_join_for_any_hot_keys(spark):
    from decimal import Decimal

    base = data_dir("sf0.01")
    expected = rows_of(web.hot_user_split_join(spark, base, hot=[]))
    assert rows_of(web.hot_user_split_join(spark, base, hot=[Decimal("10500000000000000042")])) == expected


def test_bucketed_join_has_no_exchange(spark):
    df = web.bucketed_details_games_join(spark, data_dir("sf0.01"), buckets=8)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan, plan


def test_global_sort_scope_reads_back_same_rows(spark):
    base = data_dir("sf0.01")
    assert rows_of(web.sorted_events_write(spark, base, scope="global")) == sql_rows(base, web.SORTED_EVENTS_WRITE_SQL)


def test_compression_gain_reports_both_sizes(spark):
    row = web.sorted_write_compression_gain(spark, data_dir("sf0.01")).first()
    assert row.unsorted_bytes > 0 and row.sorted_bytes > 0


def test_table_bytes_equal_files_on_disk(spark, tmp_path):
    import os

    from pyspark.sql import functions as F

    from chronofold.plans import layout

    path = str(tmp_path / "t")
    df = spark.range(5000).withColumn("d", (F.col("id") % 3).cast("int")).withColumn("s", F.col("id").cast("string"))
    layout.write_sorted(df, path, ["d"], ["s"], "local")
    on_disk = []
    for root, _, files in os.walk(path):
        on_disk += [os.path.getsize(os.path.join(root, f)) for f in files if f.endswith(".parquet")]
    row = layout.table_bytes(spark, path).first()
    assert (row.files, row.bytes) == (len(on_disk), sum(on_disk))
    report = {r.d: (r.files, r.rows) for r in layout.layout_report(spark, path, ["d"]).collect()}
    assert sum(rows for _, rows in report.values()) == 5000 and set(report) == {0, 1, 2}


def test_a_curve_skips_files_for_either_column(spark, tmp_path):
    """Numbers made up for the test: a search by either of two columns opens few of 64
    files, while sorting by one column leaves the other spread over all."""
    from pyspark.sql import functions as F

    from chronofold.plans import layout

    rows = spark.range(100_000).select(F.pmod(F.xxhash64("id"), F.lit(1000)).alias("a"), (F.col("id") % 50).alias("b"))
    rows = rows.withColumn("a", F.when(F.col("a") > 0, F.col("a")))
    layout.write_clustered(rows, str(tmp_path / "t"), [F.col("a"), F.col("b")], 64)
    stored = spark.read.parquet(str(tmp_path / "t"))
    assert rows_of(stored.groupBy("a", "b").count()) == rows_of(rows.groupBy("a", "b").count())
    for column in ("a", "b"):
        assert layout.mean_file_span(stored, F.col(column)).first()[0] < 0.25
    empty = rows.limit(0)
    layout.write_clustered(empty, str(tmp_path / "empty"), [F.col("a")], 4)


@pytest.mark.parametrize("buckets", [1, 7, 2**18])
def test_heavy_keys_are_exact_for_any_sketch(spark, buckets):
    """Keys made up for the test, with ties and NULL; a small sketch counts more keys."""
    from pyspark.sql import functions as F

    from chronofold.plans.skew import heavy_key_counts

    keys = spark.range(20_000).select(F.when(F.col("id") % 9 > 0, F.floor(F.sqrt("id"))).alias("key"))
    order = [F.col("rows").desc(), F.col("key").asc_nulls_first()]
    counts, total = heavy_key_counts(keys, "key", 5, buckets)
    plain = keys.groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
    assert total == 20_000
    assert counts.orderBy(*order).limit(5).collect() == plain.orderBy(*order).limit(5).collect()
    if buckets == 2**18:
        assert counts.count() < plain.count() / 2
