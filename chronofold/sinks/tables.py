"""Partitioned Parquet tables: snapshot writes and lookups, and the merging of
keyed updates.

A snapshot write replaces exactly the partitions present in the data
(dynamic partition overwrite), so reloading a period is idempotent and
leaves the other periods alone. Tables that are updated from their own rows are
kept in versions instead (``chronofold.sinks.versions``), because a partition
cannot safely be read and replaced by the same job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from chronofold.operators.checks import ConstraintViolation


def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Adds or replaces the partitions of ``df`` in the table at ``path``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _is_missing(error: AnalysisException) -> bool:
    """True if the path doesn't exist; any other fault of a table is none of
    an empty one and must not pass for it."""
    return error.getCondition() == "PATH_NOT_FOUND"


def read_table_at(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """The table at ``path``, or None when nothing was written there yet. With
    its ``schema`` given, a table without rows can be read too."""
    try:
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    except AnalysisException as error:
        if _is_missing(error):
            return None
        raise


def _partition_value(value) -> str:
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value)


def read_partition(spark: SparkSession, path: str, values: Mapping[str, object], schema: T.StructType) -> DataFrame:
    """The rows of one partition of the table at ``path`` (partition columns
    included), read from that partition's folder alone with the table's
    ``schema``: no discovery of the other partitions and no schema
    inference. An absent partition reads as no rows."""
    sub = "/".join(f"{k}={_partition_value(v)}" for k, v in values.items())
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/{sub}")
    except AnalysisException as error:
        if _is_missing(error):
            return spark.createDataFrame([], schema)
        raise


def previous_snapshot(spark: SparkSession, path: str, period: str, previous, schema: T.StructType) -> DataFrame | None:
    """The stored snapshot of the period ``previous``, from which the next one
    is built; None if the table holds no period up to then. A table that ends
    earlier lacks a step in between, which is an error: going on would lose
    history."""
    table = read_table_at(spark, path)
    last = None if table is None else table.where(F.col(period) <= F.lit(previous)).agg(F.max(period)).first()[0]
    if last is None:
        return None
    if last != previous:
        raise ValueError(f"{path}: the snapshot of {previous} is missing; the last one before it is {last}")
    return read_partition(spark, path, {period: previous}, schema)


def snapshot_lookup(df: DataFrame, period: str, as_of, where=None) -> DataFrame:
    """One snapshot of a table partitioned by ``period`` (pruned to that
    partition on a stored table), optionally narrowed by ``where``."""
    out = df.where(F.col(period) == F.lit(as_of))
    return out if where is None else out.where(where)


def require_unique_updates(updates: DataFrame, keys: Sequence[str]) -> None:
    """Raises ConstraintViolation if a key repeats within the updates."""
    dup = updates.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).limit(1).collect()
    if dup:
        raise ConstraintViolation(f"upsert: key {list(keys)} repeats within the updates, e.g. {dup[0].asDict()}")


def merge_updates(
    target: DataFrame | None,
    updates: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Rows after the upsert: new keys inserted, the ``update_cols`` (all
    non-key columns by default) of existing keys replaced, other rows of
    ``target`` unchanged. Presence is read from a marker column, never from
    a nullable attribute."""
    keys = list(keys)
    cols = [c for c in updates.columns]
    if target is None:
        return updates.select(*cols)
    replace = set(update_cols) if update_cols is not None else {c for c in cols if c not in keys}
    t = target.select(*[F.col(c).alias(f"_t_{c}") if c not in keys else F.col(c) for c in cols])
    u = updates.select(*[F.col(c).alias(f"_u_{c}") if c not in keys else F.col(c) for c in cols]).withColumn(
        "_in_u", F.lit(True)
    )
    merged = t.join(u, keys, "full")
    present = F.col("_in_u").isNotNull()
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
        elif c in replace:
            out.append(F.when(present, F.col(f"_u_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        else:
            out.append(F.coalesce(F.col(f"_t_{c}"), F.col(f"_u_{c}")).alias(c))
    return merged.select(*out)
