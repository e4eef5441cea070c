"""Tables kept as a base and small change files.

A batch appends only its own changes, however many keys of the table they touch.
Readers merge them with the base. A separate step compacts both into a new base
now and then. The number of batches since the last one bounds how much a reader
has to merge.

Layout of the table at ``path``: ``base`` is a versioned table whose label names the
last batch in it, and ``changes`` is partitioned by ``batch``. A batch written twice
replaces itself, and changes up to the base's batch are skipped, so a stream that
repeats a batch or a compaction that breaks off does no harm.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronofold.sinks.tables import read_table_at, write_snapshot
from chronofold.sinks.versions import current_version, read_version, write_version

# Merges rows with a ``batch`` (the base's come with its last batch) to one per key.
Merge = Callable[[DataFrame], DataFrame]


def append_changes(changes: DataFrame, path: str, batch: int) -> None:
    """Adds the changes of one batch. A repeated batch replaces itself."""
    write_snapshot(changes.withColumn("batch", F.lit(batch).cast("long")), f"{path}/changes", ["batch"])


def _newer(spark: SparkSession, path: str, schema: T.StructType, last: int) -> DataFrame | None:
    full = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    changes = read_table_at(spark, f"{path}/changes", full)
    return None if changes is None else changes.where(F.col("batch") > last)


def read_merged(spark: SparkSession, path: str, schema: T.StructType, merge: Merge) -> DataFrame:
    """The table's rows: the base merged with all newer changes."""
    base = current_version(spark, path=f"{path}/base")
    last = int(base.label) if base else -1
    rows = _newer(spark, path, schema, last)
    if base:
        old = read_version(spark, f"{path}/base", base).select(*schema.names, F.lit(last).cast("long").alias("batch"))
        rows = old if rows is None else old.unionByName(rows)
    return spark.createDataFrame([], schema) if rows is None else merge(rows).select(*schema.names)


def compact(spark: SparkSession, path: str, schema: T.StructType, merge: Merge, partition_by: Sequence[str] = ()) -> None:
    """Writes base and changes as the new base. Without newer changes, nothing
    happens. Old files stay until someone deletes them."""
    base = current_version(spark, f"{path}/base")
    newer = _newer(spark, path, schema, int(base.label) if base else -1)
    last = None if newer is None else newer.agg(F.max("batch")).first()[0]
    if last is not None:
        write_version(read_merged(spark, path, schema, merge), f"{path}/base", partition_by, str(last), keep_others=False)
