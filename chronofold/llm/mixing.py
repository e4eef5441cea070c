"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Every document gets an exponential key, divided by its quality weight. Within
a source, documents are taken in the order of their keys until the source's
budget of words is spent. If the budget exceeds the source, complete epochs
come first and only the rest is sampled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronofold.llm.common import WORD, stored, table


def text_quality(text: Column) -> Column:
    """A sampling weight from 0.1 to 1: the share of letters and white space
    in the text, squared. Empty and null texts weigh 0.1."""
    kept = F.try_divide(F.length(F.regexp_replace(text, r"[^\p{L}\s]++", "")), F.length(text))
    return F.greatest(F.lit(0.1), F.coalesce(kept * kept, F.lit(0.0)))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Adds ``target`` to one row per source (source, source_size).

    Sources in code point order, null last, take ``weights`` in turn. They
    divide ``share`` times the total size in proportion to them, but none
    gets more than ``most`` times its own size; what a source can't take goes
    to the others by weight."""
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy(F.col("_limit") / F.col("_weight"), "_turn")
    everything = Window.partitionBy()
    turns = sizes.withColumn("_turn", F.row_number().over(in_turn) - 1)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("_turn") % len(weights))
    # Sources fill up in the order of limit over weight. The level that the
    # rest shares is the highest of the levels before each next one fills up.
    so_far = fill.rowsBetween(Window.unboundedPreceding, -1)
    onwards = fill.rowsBetween(0, Window.unboundedFollowing)
    level = (
        share * F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(so_far), F.lit(0.0))
    ) / F.sum("_weight").over(onwards)
    return (
        turns.withColumn("_weight", weight)
        .withColumn("_limit", most * F.col("source_size"))
        .withColumn("_level", level)
        .withColumn("target", F.least("_limit", F.max("_level").over(everything) * F.col("_weight")))
        .drop("_turn", "_weight", "_limit", "_level")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 11,
    bins: int = 4096,
) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, text, source).

    Returns doc_id, source, size (words), source_size, target (words of the
    source), times (how often the document is taken), taken (times size) and
    text_hash.
    Every document is taken for each complete epoch of its source, and once more
    while the source's remaining budget lasts; the last document is taken if at
    least half of it fits. Null texts have size 0; null sources form one source.
    Equal rows share a key and may differ in times at the budget's edge only.
    The same input gives the same mix.

    The keys of a source are cut into ``bins`` ranges. Sums per range give each
    range's starting position, so that a source of any size is ordered and
    summed by many tasks."""
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    sized = stored(
        docs.select(
            "doc_id",
            "source",
            F.xxhash64("text").alias("text_hash"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            (-F.log(draw) / text_quality(F.col("text"))).alias("key"),
        ).withColumn("bin", F.floor((1 - F.exp(-F.col("key"))) * bins).cast("int")),
        "document-sizes",
    )
    per_bin = sized.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    targets = source_targets(
        per_bin.groupBy("source").agg(F.sum("bin_size").alias("source_size")), weights, share, most
    )
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        per_bin.withColumn("ahead", F.coalesce(F.sum("bin_size").over(before), F.lit(0)))
        .withColumnRenamed("source", "_source")
        .join(targets, F.col("_source").eqNullSafe(F.col("source")))
        .select("_source", F.col("bin").alias("_bin"), "ahead", "source_size", "target")
    )
    within = Window.partitionBy("source", "bin").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    position = F.col("ahead") + F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size") / 2
    return (
        sized.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bin") == F.col("_bin")))
        .withColumn("_epochs", epochs)
        .withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size"))
        .withColumn("times", (F.col("_epochs") + (position <= F.col("_rest")).cast("int")).cast("int"))
        .select(
            "doc_id", "source", "size", "source_size", "target", "times",
            (F.col("times") * F.col("size")).alias("taken"), "text_hash"
        )
    )


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The mix of all documents: doc_id, size, source_size, target, taken."""
    return mix_sources(table(spark, base, "documents")).select("doc_id", "size", "source_size", "target", "taken")
