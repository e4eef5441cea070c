"""Sizing tasks by rows.

Spark sizes the tasks behind a shuffle by compressed bytes. Narrow, repetitive rows
compress so well that one task can get tens of millions of them, and a sort, join or
aggregation then needs gigabytes. Dealing such rows out by number keeps a task's
memory the same however large the table gets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 1_000_000


# Rows of thirty columns take about the room of four narrow ones.
WIDE_ROWS_PER_TASK = 250_000


def task_count(spark: SparkSession, rows: int, rows_each: int = ROWS_PER_TASK) -> int:
    """The number of tasks that leaves each at most ``rows_each`` rows on average, and
    no core without one."""
    return max(spark.sparkContext.defaultParallelism, -(-int(rows) // rows_each))


def dealt_by(df: DataFrame, keys: Sequence[str], rows_each: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` dealt out by ``keys``, about ``rows_each`` rows to a task. Groupings, windows
    and joins on these keys need no further shuffle. The rows are counted first, so
    ``df`` should be a stored table."""
    return df.repartition(task_count(df.sparkSession, df.count(), rows_each), *keys)
