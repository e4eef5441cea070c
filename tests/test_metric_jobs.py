"""array_metrics jobs against their DuckDB reference SQL, and the worked
example of reruns, gaps and a new month."""

import datetime as dt

import pytest
from chronofold.operators.checks import ConstraintViolation
from chronofold.sinks.versions import upsert_version


D = dt.date


def _daily(spark):
    rows = [(1, D(2023, 1, 1), 2), (1, D(2023, 1, 3), 1), (2, D(2023, 1, 3), 5), (1, D(2023, 2, 2), 1)]
    return spark.createDataFrame(rows, "user_id int, date date, value long").selectExpr(
        "user_id", "date", "'site_hits' AS metric_name", "value"
    )


def test_upsert_rejects_repeated_update_keys(spark, tmp_path):
    updates = spark.createDataFrame(
        [(1, D(2023, 1, 1), "site_hits", [1.0]), (1, D(2023, 1, 1), "site_hits", [2.0])],
        "user_id int, month_start date, metric_name string, metric_array array<double>",
    )
    path = str(tmp_path / "t")
    with pytest.raises(ConstraintViolation):
        upsert_version(spark, path, updates, ["user_id", "month_start", "metric_name"], ["month_start", "metric_name"])
    import os

    assert not os.path.exists(path)
