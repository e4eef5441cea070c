"""Short codes for vectors: each part of a vector is replaced by the number of the
nearest entry in that part's codebook.

Codebooks are learnt with Lloyd's rounds in whole numbers, so that any order of
summing gives the same result. The parts live with the entry they belong to: rows
are partitioned by (position, entry, salt), where the salt deals the members of a
popular entry over many tasks. An entry's owners sum up their members where they
are. Only parts that change their entry move, in the next round's shuffle; the
others stay in their partition.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofold.llm.common import stored, table, with_group_values

PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Components are kept as whole multiples of 1/SCALE.
SCALE = 1024
# Largest whole component, so that squared distances fit 64 bits.
_LIMIT = 1 << 28
_OWNER = ("position", "entry", "salt")


def whole_components(vector: Column) -> Column:
    """The components times ``SCALE``, rounded down."""
    return F.transform(
        vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(_LIMIT)), F.lit(-_LIMIT)).cast("int")
    )


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the number of the nearest row of ``codebook``,
    the lower one of equals, and its squared distance. Exact: doubles are used
    only where every sum fits them."""
    largest = max(int(np.abs(parts).max(initial=0)), int(np.abs(codebook).max(initial=0)), 1)
    kind = np.float64 if 4 * largest**2 * parts.shape[1] < 1 << 53 else np.int64
    entries = np.empty(len(parts), np.int32)
    rest = (codebook.astype(kind) ** 2).sum(axis=1)
    turned = -2 * codebook.astype(kind).T
    for low in range(0, len(parts), 4096):
        entries[low : low + 4096] = (parts[low : low + 4096].astype(kind) @ turned + rest).argmin(axis=1)
    gaps = parts.astype(np.int64) - codebook[entries]
    return entries, (gaps * gaps).sum(axis=1)


def _assigned(codebooks: np.ndarray) -> Column:
    """The nearest entry of a row (position int, part array<int>)."""

    @F.arrow_udf("int")
    def entry(position: pa.Array, part: pa.Array) -> pa.Array:
        at, values = position.to_numpy(zero_copy_only=False), _matrix(part)
        out = np.zeros(len(at), np.int32)
        for number, codebook in enumerate(codebooks):
            out[at == number] = nearest(values[at == number], codebook)[0]
        return pa.array(out)

    return entry("position", "part")


def _updated(members: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks with every entry moved to the mean of its members, rounded
    down. Entries without members stay. Owners sum up their own members, so only
    one row per owner moves."""
    width = codebooks.shape[2]
    sums = [F.sum(F.get("part", F.lit(i))).alias(f"s{i}") for i in range(width)]
    owners = members.groupBy(*_OWNER).agg(F.count(F.lit(1)).alias("n"), *sums)
    totals = owners.groupBy("position", "entry").agg(F.sum("n"), *[F.sum(f"s{i}") for i in range(width)])
    out = codebooks.copy()
    for position, entry, n, *total in totals.collect():
        out[position, entry] = [value // n for value in total]
    return out


def resettled(tagged: DataFrame, tasks: int) -> DataFrame:
    """Members after their entry has become the ``nearest`` one. Only those that
    change it are shuffled: both sides of the union are partitioned by owner into
    ``tasks`` partitions, so the others stay where they are."""
    moving = F.col("nearest") != F.col("entry")
    staying = tagged.where(~moving).drop("nearest")
    moved = tagged.where(moving).drop("entry").withColumnRenamed("nearest", "entry").select(*staying.columns)
    return staying.union(moved.repartition(tasks, *_OWNER))


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The parts of the ``entries`` vectors with the smallest ids, ascending, as
    an array (part, entry, component)."""
    first = vectors.select(F.struct(F.col("vec_id").isNull().alias("last"), "vec_id", "whole").alias("v"))
    # Gathered by one task and not by the driver, which gets these rows alone.
    rows = first.orderBy("v").limit(entries).agg(F.sort_array(F.collect_list("v")).alias("v")).first()["v"]
    whole = np.array([row["whole"] for row in rows], np.int64)
    return np.stack(np.split(whole, parts, axis=1)) if len(whole) else np.zeros((parts, 0, 1), np.int64)


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for ``vectors`` (vec_id, whole array<int>, all of one length
    that ``parts`` divides), as an array (part, entry, component). Repeated rows
    count as often as they occur."""
    codebooks = first_codebooks(vectors, parts, entries)
    width = codebooks.shape[2]
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = F.array(*[F.slice("whole", 1 + i * width, width) for i in range(parts)])
    members = vectors.select(
        F.pmod(F.xxhash64("vec_id", "whole"), F.lit(tasks)).cast("int").alias("salt"), F.posexplode(cut).alias("position", "part")
    )
    members = members.withColumn("entry", _assigned(codebooks)).repartition(tasks, *_OWNER).persist()
    codebooks = _updated(members, codebooks)
    for _ in range(rounds - 1):
        tagged = members.withColumn("nearest", _assigned(codebooks)).persist()
        settled = resettled(tagged, tasks).persist()
        codebooks = _updated(settled, codebooks)
        tagged.unpersist()
        members.unpersist()
        members = settled
    members.unpersist()
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vectors`` (with whole array<int>) with their ``code``, two hex digits per
    part, and ``error``, the squared distances to the entries, summed."""

    @F.arrow_udf("code string, error long")
    def encode(whole: pa.Array) -> pa.Array:
        found = [nearest(p, c) for p, c in zip(np.split(_matrix(whole), len(codebooks), axis=1), codebooks, strict=True)]
        entries = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
        codes = [row.tobytes().hex() for row in entries]
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(sum(error for _, error in found))], ["code", "error"])

    return vectors.withColumn("_found", encode("whole")).select("*", "_found.code", "_found.error").drop("_found")


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes for ``vectors`` (vec_id, embedding array<float>, label), as rows
    (vec_id, label, code, error), and the codebooks.

    Vectors that are null, or hold null or non-finite components, are left out,
    and so are those of another length than the one with the smallest id.
    Components beyond 2**18 count as that. Repeated rows give repeated results; a
    null id comes last. Other columns are ignored. Raises ValueError if the length
    can't be cut into ``PARTS`` equal parts."""
    kept = vectors.where(usable(F.col("embedding"))).select("vec_id", "label", whole_components(F.col("embedding")).alias("whole"))
    order = F.struct(F.col("vec_id").isNull(), "vec_id", "whole")
    length = kept.agg(F.min_by(F.size("whole"), order)).first()[0] or 0
    if length % PARTS:
        raise ValueError(f"vectors of {length} components can't be cut into {PARTS} equal parts")
    kept = kept.where(F.size("whole") == length)
    codebooks = learn_codebooks(kept)
    return encode_vectors(kept, codebooks).select("vec_id", "label", "code", "error"), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' components as decimal numbers, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def coded_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every usable embedding's code and error, with the error of all vectors of
    its label and a digest of the codebooks."""
    coded, codebooks = compress_vectors(table(spark, base, "embeddings"))
    coded = stored(coded, "vector-codes")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("_rows"))
    return with_group_values(coded, labels, ["label"], "_rows").select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )
