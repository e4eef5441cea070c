"""Streaming jobs: results equal the batch definitions, across batch splits
and restarts."""

import os

import pyarrow.parquet as pq
import pytest

from chronofold.jobs import streams as jobs
from chronofold.sinks import versions
from chronofold.sinks.changes import append_changes
from chronofold.sinks.versions import read_version
from chronofold.streaming import web_log
from tests.conftest import assert_same_rows, data_dir, rows_of, sql_rows

CASES = [
    (jobs.stream_users_datelist, jobs.STREAM_USERS_DATELIST_SQL),
    (jobs.stream_daily_site_hits, jobs.STREAM_DAILY_SITE_HITS_SQL),
    (jobs.stream_metric_arrays, jobs.STREAM_METRIC_ARRAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_reference(spark, job, sql):
    base = data_dir("sf0.01")
    assert_same_rows(rows_of(job(spark, base)), sql_rows(base, sql))


@pytest.fixture(scope="module")
def split_source(tmp_path_factory):
    """The sf0.001 web log cut into four files in arrival order, so that
    late rows arrive in later batches."""
    src = tmp_path_factory.mktemp("web_events_split")
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "web_events.parquet"))
    n = table.num_rows
    bounds = [0, n // 4, n // 2, 3 * n // 4, n]
    for i in range(4):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), str(src / f"part-{i}.parquet"))
    return src


@pytest.mark.parametrize("run,sql", [
    (web_log.stream_datelist, jobs.STREAM_USERS_DATELIST_SQL),
    (web_log.stream_daily_counts, jobs.STREAM_DAILY_SITE_HITS_SQL),
    (web_log.stream_metric_arrays, jobs.STREAM_METRIC_ARRAYS_SQL),
], ids=["datelists", "daily_counts", "metric_arrays"])
def test_batches_and_restarts_equal_batch(spark, tmp_path, split_source, run, sql):
    # Feed the first two files, stop, then land the rest and restart.
    live = tmp_path / "live"
    live.mkdir()
    files = sorted(os.listdir(split_source))
    for f in files[:2]:
        os.link(split_source / f, live / f)
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    run(spark, str(live), table, checkpoint)
    for f in files[2:]:
        os.link(split_source / f, live / f)
    run(spark, str(live), table, checkpoint)
    run(spark, str(live), table, checkpoint)
    if run is web_log.stream_datelist:
        got = web_log.latest_datelists(spark, table)
    elif run is web_log.stream_daily_counts:
        got = web_log.latest_counts(spark, table)
    else:
        got = read_version(spark, table).select("user_id", "month_start", "metric_name", "metric_array")
    assert_same_rows(rows_of(got), sql_rows(data_dir("sf0.001"), sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_reads_a_folder_of_part_files(spark, tmp_path, split_source, job, sql):
    os.symlink(split_source, tmp_path / "web_events.parquet")
    assert_same_rows(rows_of(job(spark, str(tmp_path))), sql_rows(data_dir("sf0.001"), sql))


def size(folder) -> int:
    return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)


@pytest.mark.parametrize("name", ["datelist", "counts"])
def test_compaction_between_and_within_batches(spark, tmp_path, split_source, name, monkeypatch):
    """Batches add to compacted tables, a compaction that breaks off changes
    nothing, and a repeated batch isn't counted twice."""
    run, tidy, read, sql = {
        "datelist": (web_log.stream_datelist, web_log.compact_datelists, web_log.latest_datelists, jobs.STREAM_USERS_DATELIST_SQL),
        "counts": (web_log.stream_daily_counts, web_log.compact_counts, web_log.latest_counts, jobs.STREAM_DAILY_SITE_HITS_SQL),
    }[name]
    live = tmp_path / "live"
    live.mkdir()
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    tidy(spark, table)
    for number, f in enumerate(sorted(os.listdir(split_source))):
        os.link(split_source / f, live / f)
        run(spark, str(live), table, checkpoint)
        before = rows_of(read(spark, table))
        if number == 2:
            with monkeypatch.context() as broken:
                broken.setattr(versions._Files, "create", lambda *a: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    tidy(spark, table)
        elif number < 3:
            tidy(spark, table)
        assert_same_rows(rows_of(read(spark, table)), before)
    assert_same_rows(before, sql_rows(data_dir("sf0.001"), sql))


def test_a_small_batch_writes_little(spark, tmp_path):
    """A batch with one day of every hundredth user leaves the other lists alone."""
    many = spark.range(200_000).selectExpr("cast(id as string) user_id", "sequence(date'2023-01-01', date'2023-01-20') dates_active")
    few = many.where("user_id % 100 = 0").selectExpr("user_id", "array(date'2023-01-21') dates_active")
    table = str(tmp_path / "t")
    append_changes(many, table, 0)
    web_log.compact_datelists(spark, table)
    before = size(table)
    append_changes(few, table, 1)
    assert size(table) - before < before / 20
    lists = web_log.latest_datelists(spark, table)
    assert lists.count() == 200_000 and lists.where("size(dates_active) = 21").count() == 2000
