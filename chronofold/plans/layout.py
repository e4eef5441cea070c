"""File layout: sorted partitioned writes and a per-partition file report.

Sorting rows by low-cardinality columns first makes long runs of equal
values within each file, which Parquet's dictionary and run-length encodings
store compactly, and gives tight min/max statistics for skipping.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCOPES = ("local", "global")


def write_sorted(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    sort_by: Sequence[Column | str],
    scope: str = "local",
) -> None:
    """Writes ``df`` partitioned by ``partition_by`` with rows ordered by
    ``sort_by`` inside every file. ``local`` clusters rows by partition value
    and sorts within each task (one shuffle, no global order); adaptive
    execution splits a large partition value over several tasks and files.
    ``global``
    range-partitions on the partition and sort columns and sorts totally."""
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {SCOPES}, got {scope!r}")
    order = [F.col(c) if isinstance(c, str) else c for c in sort_by]
    parts = [F.col(c) for c in partition_by]
    if scope == "local":
        laid = df.hint("rebalance", *partition_by).sortWithinPartitions(*parts, *order)
    else:
        laid = df.orderBy(*parts, *order)
    (
        laid.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def curve_position(df: DataFrame, numbers: Sequence[Column], bits: int = 7) -> Column:
    """Each row's place on a curve that keeps rows close in all of ``numbers`` together.

    Each number is cut into 2**bits ranges of about equal row counts, and the bits of the
    range numbers are interleaved. NULL counts as the first range. ``df`` is read once to
    find the ranges, which are small enough to be part of the plan."""
    cuts = [i / 2**bits for i in range(1, 2**bits)]
    found = df.agg(*[F.percentile_approx(n.cast("double"), cuts, 10 * 2**bits).alias(f"_{at}") for at, n in enumerate(numbers)]).first()

    def bits_of(at: int, number: Column) -> Column:
        """The range of ``number``, found by halving, with its bits in their places."""
        bounds, value = found[at] or [], number.cast("double")

        def spread(place: int) -> int:
            return sum((place >> bit & 1) << (bit * len(numbers) + len(numbers) - 1 - at) for bit in range(bits))

        def search(low: int, size: int) -> Column:
            if size == 1 or not bounds:
                return F.lit(spread(low)).cast("long")
            half = size // 2
            return F.when(value >= bounds[low + half - 1], search(low + half, half)).otherwise(search(low, half))

        return search(0, 2**bits)

    return reduce(Column.__add__, [bits_of(at, number) for at, number in enumerate(numbers)])


def write_clustered(df: DataFrame, path: str, numbers: Sequence[Column], files: int, bits: int = 7) -> None:
    """Writes ``df`` to about ``files`` files, each a stretch of the curve through all of
    ``numbers``. A filter on any one of them then skips most files and row groups, where a
    plain sort helps its first column alone."""
    # Converted once, not at every comparison.
    names = [f"_number{at}" for at in range(len(numbers))]
    numbered = df.withColumns({name: number.cast("double") for name, number in zip(names, numbers, strict=True)})
    placed = numbered.withColumn("_place", curve_position(numbered, [F.col(name) for name in names], bits)).drop(*names)
    placed.repartitionByRange(files, "_place").sortWithinPartitions("_place").drop("_place").write.parquet(path)


def mean_file_span(stored: DataFrame, number: Column) -> DataFrame:
    """The share of the whole range of ``number`` that a file of ``stored`` spans on
    average: about the share of files that a search for one value must open."""
    value = number.cast("double")
    files = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.min(value).alias("low"), F.max(value).alias("high"))
    whole = F.max("high") - F.min("low")
    return files.agg((F.avg(F.col("high") - F.col("low")) / F.nullif(whole, F.lit(0.0))).alias("mean_span"))


def layout_report(spark: SparkSession, path: str, partition_by: Sequence[str]) -> DataFrame:
    """Per partition of the table at ``path``: data files, their bytes and
    rows, read from the scan's file metadata (no file listing on the
    driver)."""
    t = spark.read.parquet(path)
    per_file = t.select(
        *partition_by, F.col("_metadata.file_path").alias("_f"), F.col("_metadata.file_size").alias("_b")
    ).groupBy(*partition_by, "_f").agg(F.count(F.lit(1)).alias("_rows"), F.max("_b").alias("_b"))
    return per_file.groupBy(*partition_by).agg(
        F.count(F.lit(1)).alias("files"), F.sum("_b").alias("bytes"), F.sum("_rows").alias("rows")
    )


def table_bytes(spark: SparkSession, path: str) -> DataFrame:
    """Total data bytes and files of the table at ``path``."""
    t = spark.read.parquet(path)
    return (
        t.select(F.col("_metadata.file_path").alias("_f"), F.col("_metadata.file_size").alias("_b"))
        .groupBy("_f")
        .agg(F.max("_b").alias("_b"))
        .agg(F.count(F.lit(1)).alias("files"), F.sum("_b").alias("bytes"))
    )
