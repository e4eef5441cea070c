"""Type-2 slowly changing dimensions: one row per run of equal tracked
values, with its first and last period, both inclusive.

Runs are found from dense per-period snapshots: a run breaks where a tracked
value changes (NULLs compare equal) or a period is skipped. The one-pass
backfill numbers streaks with a single window over the key; the incremental
step touches only the open rows and the new snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def streak_ids(df: DataFrame, keys: Sequence[str], period: str, tracked: Sequence[str]) -> DataFrame:
    """Adds ``previous_<col>`` for each tracked column, ``change`` (1 when a
    value differs from the key's preceding row, NULLs equal, or when the
    preceding period is not the one just before; 0 for the first row) and
    ``streak_id``, the running sum of ``change``. Both windows share one
    partitioning and sort."""
    keys, tracked = list(keys), list(tracked)
    w = Window.partitionBy(*keys).orderBy(period)
    out = df
    for c in tracked:
        out = out.withColumn(f"previous_{c}", F.lag(c).over(w))
    prev_period = F.lag(period).over(w)
    differs = F.lit(False)
    for c in tracked:
        differs = differs | ~_same(F.col(c), F.col(f"previous_{c}"))
    change = (
        F.when(prev_period.isNull(), F.lit(0))
        .when(differs | (prev_period != F.col(period) - 1), F.lit(1))
        .otherwise(F.lit(0))
    )
    out = out.withColumn("change", change.cast("int"))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.withColumn("streak_id", F.sum("change").over(running).cast("bigint"))


def scd2_backfill(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    tracked: Sequence[str],
    as_of: int,
    start: str = "start_season",
    end: str = "end_season",
    stamp: str = "current_season",
) -> DataFrame:
    """The full history up to ``as_of``: a row per streak with its tracked
    values and first and last period, stamped with ``as_of``. The grouping
    reuses the window's partitioning on the key, so there is one shuffle."""
    keys, tracked = list(keys), list(tracked)
    streaks = streak_ids(df.where(F.col(period) <= F.lit(as_of)), keys, period, tracked)
    return (
        streaks.groupBy(*keys, "streak_id", *tracked)
        .agg(
            F.min(period).alias(start),
            F.max(period).alias(end),
        )
        .select(*keys, *tracked, start, end, F.lit(as_of).cast("int").alias(stamp))
    )


CHANGE_TYPES = ("unchanged", "changed", "new", "missing")


def scd2_diff(
    open_rows: DataFrame, cur: DataFrame, keys: Sequence[str], tracked: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Labels each key ``unchanged``, ``changed``, ``new`` or ``missing``
    between the open history rows and the new snapshot, with ``old_`` and
    ``new_`` values, and ``old_`` values of the open rows' columns ``carry``. One
    full outer join with presence markers."""
    keys, tracked, carry = list(keys), list(tracked), list(carry)
    o = open_rows.select(*keys, *[F.col(c).alias(f"old_{c}") for c in tracked + carry], F.lit(True).alias("_in_old"))
    n = cur.select(*keys, *[F.col(c).alias(f"new_{c}") for c in tracked], F.lit(True).alias("_in_new"))
    j = o.join(n, keys, "full")
    same = F.lit(True)
    for c in tracked:
        same = same & _same(F.col(f"old_{c}"), F.col(f"new_{c}"))
    in_old, in_new = F.col("_in_old").isNotNull(), F.col("_in_new").isNotNull()
    label = (
        F.when(in_old & in_new & same, F.lit("unchanged"))
        .when(in_old & in_new, F.lit("changed"))
        .when(in_new, F.lit("new"))
        .otherwise(F.lit("missing"))
    )
    return j.select(
        *keys,
        label.alias("change_type"),
        *[F.col(f"old_{c}") for c in tracked],
        *[F.col(f"new_{c}") for c in tracked],
        *[F.col(f"old_{c}") for c in carry],
    )


def scd2_step(
    scd: DataFrame,
    cur: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    prev_as_of: int,
    as_of: int,
    start: str = "start_season",
    end: str = "end_season",
    stamp: str = "current_season",
) -> DataFrame:
    """Advances a history stamped ``prev_as_of`` by the snapshot ``cur`` of
    period ``as_of``. Closed rows pass through; unchanged open rows extend to
    ``as_of``; a change keeps the old row and opens ``[as_of, as_of]``; new
    keys open ``[as_of, as_of]``; a key missing from ``cur`` keeps its row.
    Only open rows meet the snapshot in a join."""
    keys, tracked = list(keys), list(tracked)
    is_open = F.col(end) == F.lit(prev_as_of)
    closed = scd.where(~is_open).select(*keys, *tracked, start, end)
    open_rows = scd.where(is_open).select(*keys, *tracked, start, end)
    labelled = scd2_diff(open_rows, cur, keys, tracked, carry=[start])
    old_row = F.struct(
        *[F.col(f"old_{c}").alias(c) for c in tracked],
        F.col(f"old_{start}").alias(start),
        F.when(F.col("change_type") == "unchanged", F.lit(as_of)).otherwise(F.lit(prev_as_of)).alias(end),
    )
    new_row = F.struct(
        *[F.col(f"new_{c}").alias(c) for c in tracked],
        F.lit(as_of).alias(start),
        F.lit(as_of).alias(end),
    )
    ct = F.col("change_type")
    rows = (
        F.when(ct == "changed", F.array(old_row, new_row))
        .when(ct == "new", F.array(new_row))
        .otherwise(F.array(old_row))
    )
    advanced = labelled.select(*keys, F.inline(rows))
    return (
        closed.unionByName(advanced)
        .select(*keys, *tracked, F.col(start).cast("int"), F.col(end).cast("int"))
        .withColumn(stamp, F.lit(as_of).cast("int"))
    )


def scd2_correct(
    scd: DataFrame,
    corrections: DataFrame,
    keys: Sequence[str],
    period: str,
    tracked: Sequence[str],
    start: str = "start_season",
    end: str = "end_season",
) -> DataFrame:
    """The history ``scd`` after the past periods in ``corrections`` (keys, period,
    tracked values; one row per key and period) have changed or been added.

    Rows are split around corrected periods, and neighbours that now agree are
    merged, so the result equals a history built anew. Only keys with a correction
    take part; the rows of the others pass through as they are. Other columns of
    ``scd`` are dropped."""
    keys, tracked = list(keys), list(tracked)
    rows = scd.select(*keys, *tracked, start, end)
    fixes = corrections.select(*keys, *tracked, F.col(period).alias(start), F.col(period).alias(end))
    cuts = corrections.groupBy(*keys).agg(F.array_sort(F.collect_set(F.col(period))).alias("_cuts"))
    inside = F.filter("_cuts", lambda p: p.between(F.col(start), F.col(end)))
    pieces = F.arrays_zip(
        F.concat(F.array(start), F.transform(inside, lambda p: p + 1)).alias(start),
        F.concat(F.transform(inside, lambda p: p - 1), F.array(end)).alias(end),
    )
    split = rows.join(cuts, keys).select(*keys, *tracked, F.inline(F.filter(pieces, lambda x: x[start] <= x[end])))

    w = Window.partitionBy(*keys).orderBy(start)
    follows = F.lag(end).over(w) == F.col(start) - 1
    for c in tracked:
        follows = follows & _same(F.col(c), F.lag(c).over(w))
    marked = split.unionByName(fixes).withColumn("_new", F.when(follows, 0).otherwise(1))
    runs = marked.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = runs.groupBy(*keys, "_run", *tracked).agg(F.min(start).alias(start), F.max(end).alias(end))
    return rows.join(cuts, keys, "left_anti").unionByName(merged.drop("_run"))


def expand_check(
    scd: DataFrame,
    snapshots: DataFrame,
    keys: Sequence[str],
    period: str,
    tracked: Sequence[str],
    start: str = "start_season",
    end: str = "end_season",
) -> DataFrame:
    """Expands each history row to one row per period and compares with the
    snapshots on (key, period). Reports ``overlap`` (a period covered twice),
    ``missing`` (a snapshot period not covered), ``extra`` (a covered period
    without snapshot) and ``mismatch`` (tracked values differ, NULLs equal).
    A correct history gives no rows."""
    keys, tracked = list(keys), list(tracked)
    expanded = scd.select(
        *keys, *[F.col(c).alias(f"_h_{c}") for c in tracked], F.explode(F.sequence(F.col(start), F.col(end))).alias(period)
    )
    covered = expanded.groupBy(*keys, period).agg(
        F.count(F.lit(1)).alias("_runs"), *[F.first(f"_h_{c}").alias(f"_h_{c}") for c in tracked]
    )
    snaps = snapshots.select(*keys, period, *[F.col(c).alias(f"_s_{c}") for c in tracked], F.lit(True).alias("_snap"))
    j = covered.join(snaps, keys + [period], "full")
    same = F.lit(True)
    for c in tracked:
        same = same & _same(F.col(f"_h_{c}"), F.col(f"_s_{c}"))
    has_run, has_snap = F.col("_runs").isNotNull(), F.col("_snap").isNotNull()
    issues = F.array_compact(
        F.array(
            F.when(F.col("_runs") > 1, F.lit("overlap")),
            F.when(has_snap & ~has_run, F.lit("missing")),
            F.when(has_run & ~has_snap, F.lit("extra")),
            F.when(has_run & has_snap & (F.col("_runs") == 1) & ~same, F.lit("mismatch")),
        )
    )
    return j.select(*keys, F.col(period), F.explode(issues).alias("issue"))
