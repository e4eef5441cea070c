"""Helpers that several of the text and vector operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chronofold.session import workspace

# A word: a run of anything but space, tab, newline, vertical tab, form feed
# and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared storage and read back.

    Used where several later steps read a costly intermediate result: the
    written table outlives lost executors and cuts the lineage."""
    spark = df.sparkSession
    path = workspace(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character kept."""
    kept = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    # Without other characters, the much faster general function does the same.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(kept)


def tiled(df: DataFrame, keys: list[str], row_id: str, limit: int) -> DataFrame:
    """Splits groups of more than ``limit`` rows so that no task needs a
    whole group to compare its rows with each other.

    A group of n rows is dealt into ceil(n / limit) parts by a hash of
    ``row_id``, and each pair of parts becomes one tile. Every row is copied
    into the tiles of its part, so any two rows of a group meet in exactly one
    tile: in (p, p) if they share a part, else in (p, q) with p < q. Adds
    ``part``, ``tile_low`` and ``tile_high``. Groups within the limit make one
    tile, (0, 0)."""
    large = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > limit)
        .select(*keys, F.ceil(F.col("_rows") / limit).cast("int").alias("_parts"))
    )
    parts = F.coalesce(F.col("_parts"), F.lit(1))
    return (
        df.join(large, keys, "left")
        .withColumn("part", F.pmod(F.xxhash64(row_id, F.lit("part")), parts).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("tile_low", F.least("part", "_other"))
        .withColumn("tile_high", F.greatest("part", "_other"))
        .drop("_parts", "_other")
    )


def with_group_values(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Joins every row to the values of its group; null keys match null keys.

    ``groups`` has one row per group, with the group's number of rows in the
    column ``size``. Groups with over a thousandth of all rows are broadcast:
    there are fewer than a thousand, and their rows stay where they are instead of
    meeting in one task. The other groups are joined by a shuffle. Both frames
    are read several times, so store them first if they are costly."""
    total = groups.agg(F.sum(size)).first()[0] or 0
    named = groups.withColumnsRenamed({key: f"_group_{key}" for key in keys})
    hidden = [f"_group_{key}" for key in keys]

    def on(side: DataFrame) -> list[Column]:
        return [rows[key].eqNullSafe(side[f"_group_{key}"]) for key in keys]

    large = F.broadcast(named.where(F.col(size) * 1000 > total))
    small = named.where(F.col(size) * 1000 <= total)
    rest = rows.join(large, on(large), "left_anti")
    return rows.join(large, on(large)).drop(*hidden).unionByName(rest.join(small, on(small)).drop(*hidden))


def running_totals(rows: DataFrame, key: str, chunk: Column, order: list[Column], values: list[str]) -> DataFrame:
    """Replaces each of ``values`` by its sum over the rows of the same ``key`` up
    to this one in ``order``.

    The rows of a key are cut into chunks, which must ascend with ``order``. Chunks
    are summed on their own and then moved on by the total of those before, so a
    key with very many rows is spread over tasks. ``rows`` is read twice."""
    rows = rows.withColumn("_chunk", chunk)
    totals = rows.groupBy(key, "_chunk").agg(*[F.sum(v).alias(v) for v in values])
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(key, "_chunk", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_before_{v}") for v in values])
    within = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {v: F.sum(v).over(within) + F.col(f"_before_{v}") for v in values}
    joined = rows.join(before, [key, "_chunk"])
    return joined.select(*[sums[c].alias(c) if c in sums else F.col(c) for c in rows.columns if c != "_chunk"])
