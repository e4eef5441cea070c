"""Skewed keys: finding the heaviest keys, two-stage salted aggregation and
joins that handle hot keys apart from the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronofold.plans.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast
from chronofold.session import workspace


def heavy_key_counts(df: DataFrame, key: str, top: int, buckets: int = 2**18) -> tuple[DataFrame, int]:
    """Exact row counts of few keys that surely include the ``top`` heaviest, and the
    number of all rows, without shuffling every key.

    A first pass counts rows per hash bucket. This sketch never grows beyond ``buckets``
    entries a task, and its parts add up. The keys of the fullest buckets are counted
    exactly, and the last of their ``top`` sets a bar: a bucket below it holds no key
    that belongs to the heaviest. Only keys of the other buckets are counted."""
    spark = df.sparkSession
    bucketed = df.select(key, F.pmod(F.xxhash64(key), F.lit(buckets)).alias("_bucket"))
    path = workspace(spark, "key_sketch")
    bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows")).write.parquet(path)
    sketch = spark.read.schema("_bucket long, _rows long").parquet(path)

    def counts(chosen: DataFrame) -> DataFrame:
        # At most ``buckets`` numbers.
        return bucketed.join(F.broadcast(chosen.select("_bucket")), "_bucket", "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("rows"))

    fullest = sketch.orderBy(F.col("_rows").desc(), "_bucket").limit(top)
    least = [row["rows"] for row in counts(fullest).orderBy(F.col("rows").desc()).limit(top).collect()]
    bar = least[-1] if len(least) == top else 0
    return counts(sketch.where(F.col("_rows") >= bar)), sketch.agg(F.sum("_rows")).first()[0] or 0


def skew_profile(df: DataFrame, key: str, top: int = 10) -> DataFrame:
    """The ``top`` keys with the most rows (NULL is a key of its own), with
    their share of all rows and a rank; ties go to the smaller key, NULL
    first."""
    counts, total = heavy_key_counts(df, key, top)
    order = [F.col("rows").desc(), F.col(key).asc_nulls_first()]
    ranked = counts.orderBy(*order).limit(top)
    w = Window.orderBy(*order)
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col(key),
        F.col("rows"),
        (F.col("rows") / F.lit(total).cast("double")).alias("share"),
    )


def salted_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    count: str = "events",
    sums: dict[str, Column] | None = None,
    mins: dict[str, Column] | None = None,
    maxs: dict[str, Column] | None = None,
    means: dict[str, tuple[str, str]] | None = None,
    salts: int = 16,
    salt_on: Sequence[str] | None = None,
) -> DataFrame:
    """Count, sums, minimums and maximums per key in two stages: first per
    (key, salt), the salt a hash of the row, so a hot key's rows spread over
    ``salts`` groups; then per key, combining the partial results. Means
    are ``sum / count`` of the combined parts (``means[name] = (sum, count)``).
    The result does not depend on ``salts``. The salt is computed from the
    row's values, so a retried task assigns the same salts."""
    keys = list(keys)
    sums, mins, maxs, means = sums or {}, mins or {}, maxs or {}, means or {}
    salt_cols = list(salt_on) if salt_on else [c for c in df.columns]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salts)))
    stage1 = salted.groupBy(*keys, "_salt").agg(
        F.count(F.lit(1)).alias(count),
        *[F.sum(e).alias(n) for n, e in sums.items()],
        *[F.min(e).alias(n) for n, e in mins.items()],
        *[F.max(e).alias(n) for n, e in maxs.items()],
    )
    stage2 = stage1.groupBy(*keys).agg(
        F.sum(count).alias(count),
        *[F.sum(n).alias(n) for n in sums],
        *[F.min(n).alias(n) for n in mins],
        *[F.max(n).alias(n) for n in maxs],
    )
    for name, (s, c) in means.items():
        stage2 = stage2.withColumn(name, F.col(s) / F.col(c))
    return stage2


def hot_keys(df: DataFrame, key: str, top: int = 10, min_share: float = 0.0) -> list:
    """The values of the ``top`` heaviest non-null keys holding at least
    ``min_share`` of the rows: at most ``top`` values reach the driver."""
    prof = skew_profile(df.where(F.col(key).isNotNull()), key, top)
    return [r[key] for r in prof.where(F.col("share") >= min_share).select(key).collect()]


def outlier_split_join(
    a: DataFrame,
    b: DataFrame,
    on: Sequence[str],
    key: str,
    hot: list | None = None,
    top: int = 1,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Inner join of ``a`` and ``b`` on ``on`` with the hot values of ``key``
    joined apart: the hot slice of ``b`` is broadcast (after a size check) to
    the tasks holding the hot rows of ``a``, so no task receives all of a
    hot key; the rest is a plain shuffle join. The rows equal those of one
    plain join whatever keys are chosen. ``hot`` is found with
    ``hot_keys(a, key, top)`` when not given."""
    on = list(on)
    values = hot if hot is not None else hot_keys(a, key, top)
    if not values:
        return a.join(b, on)
    spark = a.sparkSession
    hot_df = spark.createDataFrame([(v,) for v in values], a.select(key).schema)
    a_hot = a.join(F.broadcast(hot_df), key, "left_semi")
    a_cold = a.join(F.broadcast(hot_df), key, "left_anti")
    b_hot = b.join(F.broadcast(hot_df), key, "left_semi")
    b_cold = b.join(F.broadcast(hot_df), key, "left_anti")
    hot_part = (
        a_hot.join(F.broadcast(b_hot), on)
        if fits_broadcast(b_hot, max_broadcast_rows)
        else a_hot.join(b_hot, on)
    )
    return hot_part.unionByName(a_cold.join(b_cold, on))
