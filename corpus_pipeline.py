"""From raw documents to a training mix of encoded texts.

Each stage takes the documents its predecessor kept and applies one operator of
``chronofold.llm``. ``run`` writes every stage's result to the session's shared
storage and reads it back for the next one. Columns beside doc_id, text and source
pass through every stage, whatever their names; the last one replaces text, piece_ids,
n_pieces and round_trip. A null text counts as empty, and no documents give none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofold.llm.common import stored, table
from chronofold.llm.mixing import mix_sources
from chronofold.llm.personal_data import redact
from chronofold.llm.piece_codec import encode_texts
from chronofold.llm.quality import score_quality
from chronofold.llm.simhash import simhash_groups


def _same_text(other: DataFrame):
    """Matches rows of ``other`` (doc_id, text_hash) by id and text."""
    return F.col("doc_id").eqNullSafe(other["_id"]) & (F.xxhash64("text") == other["_hash"])


def _free(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` has it."""
    while name in docs.columns:
        name += "_"
    return name


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scores = score_quality(docs, table(spark, sf_dir, "labels"))
    rejected = scores.where("predicted = 0").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    return docs.join(rejected, _same_text(rejected), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id,
    and of several texts with that id the one with the smallest hash. Documents
    without an id come last. Different texts never count as one document for
    sharing an id or having none."""
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    kept = (
        simhash_groups(docs)
        .groupBy("group_fp")
        .agg(F.min(order).alias("first"))
        .select(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"))
    )
    text_hash = _free(docs, "_hash")
    return (
        docs.join(kept, _same_text(kept), "left_semi")
        .withColumn(text_hash, F.xxhash64("text"))
        .dropDuplicates(["doc_id", text_hash])
        .drop(text_hash)
    )


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in brackets."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    times = (
        mix_sources(docs)
        .where("times > 0")
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        .agg(F.max("times").alias("_times"))
    )
    copy = _free(docs, "_copy")
    return (
        docs.join(times, _same_text(times))
        .withColumn(copy, F.explode(F.sequence(F.lit(1), times["_times"])))
        .drop(times["_id"], times["_hash"], times["_times"])
        .drop(copy)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' texts as vocabulary pieces."""
    return encode_texts(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents of the folder ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
