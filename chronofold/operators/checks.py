"""Key and domain checks. Parquet tables carry no constraints, so keys and
enumerations are checked by queries that return the offending values, and
loads call the ``require_`` forms, which fail the job on any violation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key value: ``row_count`` rows and ``versions`` distinct rows, all
    columns compared with NULLs equal. Two aggregations, both combined
    map-side, so no key's rows are ever gathered in one place."""
    keys = list(keys)
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return distinct_rows.groupBy(*keys).agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("versions")
    )


def find_duplicates(df: DataFrame, keys: Sequence[str], with_versions: bool = False) -> DataFrame:
    """Key values that occur in more than one row, with ``row_count`` (and
    ``versions``, the number of distinct rows, when asked)."""
    keys = list(keys)
    if with_versions:
        return key_versions(df, keys).where(F.col("row_count") > 1)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that break a primary key: ``null_key`` when a part is NULL
    (NULL parts group together), otherwise ``duplicate_key`` when the value
    occurs more than once. Returns the key, ``issue``, ``row_count`` and
    ``versions``."""
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (
        key_versions(df, keys)
        .withColumn("issue", F.when(any_null, F.lit("null_key")).when(F.col("row_count") > 1, F.lit("duplicate_key")))
        .where(F.col("issue").isNotNull())
        .select(*keys, "issue", "row_count", "versions")
    )


def check_enum(df: DataFrame, col: str, labels: Sequence[str]) -> DataFrame:
    """Distinct non-null values of ``col`` outside ``labels`` (exact match),
    each with the number of rows holding it."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(labels)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


class ConstraintViolation(ValueError):
    """A key or domain check found offending rows."""


def require_primary_key(df: DataFrame, keys: Sequence[str], what: str = "table") -> None:
    """Fails when a key part is NULL or a key value repeats."""
    keys = list(keys)
    bad = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    cond = F.col("_n") > 1
    for k in keys:
        cond = cond | F.col(k).isNull()
    hit = bad.where(cond).limit(1).collect()
    if hit:
        raise ConstraintViolation(f"{what}: key {keys} is null or repeated, e.g. {hit[0].asDict()}")


def require_enum(df: DataFrame, col: str, labels: Sequence[str], what: str = "table") -> None:
    """Fails when ``col`` holds a non-null value outside ``labels``."""
    hit = df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(labels))).select(col).limit(1).collect()
    if hit:
        raise ConstraintViolation(f"{what}: {col} = {hit[0][0]!r} is outside {list(labels)}")
