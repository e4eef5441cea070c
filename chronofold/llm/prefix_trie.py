"""The trie of conversation beginnings that conversations share.

Conversations of one family begin with turns of the family's first conversation:
each is rebuilt from a head of that one and its own later turns. The rebuilt
conversations are never written out. A sequence of turns has a fingerprint that is
a sum over its turns, each weighed by a power of its place, so fingerprints can be
put together: the one of a rebuilt beginning is the head's plus the own turns',
moved by the difference in length.

Rows with equal fingerprints form a node. Every row refers to the stored turn it
ends with. Nodes reached through different stored turns are checked by comparing
those turns' texts; should two beginnings share a fingerprint by chance, all are
hashed anew.

Sums over subtrees need no walk: every node is booked on its smallest member, which
also passes through all nodes above, so a running sum along each conversation and a
sum over each node's members give them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronofold.llm.common import WORD, running_totals, stored, table, with_group_values

# A family is this many neighbouring ids; heads have fewer than HEADS turns.
FAMILY = 20
HEADS = 4
# Turns of a conversation that are summed up by one task.
_CHUNK = 1024
# The three largest primes below 2**31, with a base for each. Products fit 64 bits.
_PRIMES = (2147483647, 2147483629, 2147483587)
_BASES = (1000003, 1000033, 1000037)
_SUMS = ["sum0", "sum1", "sum2"]
_NODE = ["depth", "high", "low"]
_UP = ["up_depth", "up_high", "up_low"]


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in _SUMS]))
def _weighed(name: pa.Array, place: pa.Array) -> pa.Array:
    """Each turn's hash times base**place, for every prime."""
    names = name.to_numpy(zero_copy_only=False)
    out = []
    for number, (prime, base) in enumerate(zip(_PRIMES, _BASES, strict=True)):
        left, factor = place.to_numpy(zero_copy_only=False).copy(), base
        # Another 31 bits of the hash for every prime.
        value = ((names >> (16 * number)) & 0x7FFFFFFF) % prime
        while left.any():
            value = np.where(left & 1, value * factor % prime, value)
            factor, left = factor * factor % prime, left >> 1
        out.append(pa.array(value))
    return pa.StructArray.from_arrays(out, _SUMS)


def placed_turns(conversations: DataFrame, seed: int) -> DataFrame:
    """Every turn with its place in the conversation from 1, and the fingerprint of
    the conversation's beginning up to it and before it (arrays ``sums`` and
    ``before``)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.xxhash64(role, text, F.lit(seed)).alias("name"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"), F.lit(1).cast("long").alias("place"),
    )
    turns = stored(turns, "conversation-turns")
    first = F.coalesce(F.floor(F.col("turn") / _CHUNK), F.lit(-(1 << 62)))
    order = [F.col("turn").asc_nulls_first(), F.col("name")]
    turns = running_totals(turns, "conv_id", first, order, ["place"])
    turns = stored(turns.withColumn("_term", _weighed("name", "place")).select("*", "_term.*").drop("_term"), "conversation-places")
    terms = turns.withColumn("terms", F.array(*_SUMS))
    summed = running_totals(terms, "conv_id", F.floor(F.col("place") / _CHUNK), [F.col("place")], _SUMS)
    return stored(
        summed.withColumn("before", F.array(*[F.col(s) - F.get("terms", F.lit(i)) for i, s in enumerate(_SUMS)]))
        .withColumn("sums", F.array(*_SUMS))
        .drop("terms", *_SUMS),
        "conversation-sums",
    )


def _node(sums: list[Column], prefix: str = "") -> list[Column]:
    """Three fingerprints as two columns, of 62 and 31 bits."""
    a, b, c = (F.pmod(s, F.lit(p)) for s, p in zip(sums, _PRIMES, strict=True))
    return [(a * (1 << 31) + b).alias(f"{prefix}high"), c.alias(f"{prefix}low")]


def rebuilt_beginnings(turns: DataFrame) -> DataFrame:
    """One row per rebuilt conversation and number of turns it begins with, the
    textless beginning included: the node, the node above, the words of the last
    turn, a reference to that turn, and whether the conversation ends there."""
    heads = F.when(F.col("place") < HEADS, F.struct("place", "sums"))
    known = turns.groupBy("conv_id").agg(F.max("place").alias("n"), F.array_sort(F.collect_list(heads)).alias("heads"))
    base = known.select(F.col("conv_id").alias("base"), F.col("n").alias("base_n"), F.col("heads").alias("base_heads"))
    plans = known.withColumn("skip", F.pmod(F.crc32(F.col("conv_id").cast("string")), F.lit(HEADS)))
    plans = plans.withColumn("base", F.col("conv_id") - F.col("conv_id") % FAMILY).join(base, "base", "left")
    plans = plans.withColumn("head", F.least("skip", F.coalesce("base_n", F.lit(0))))
    plans = plans.withColumn("length", F.col("head") + F.greatest(F.col("n") - F.col("skip"), F.lit(0)))

    def up_to(heads: str, place: str, prime: int) -> Column:
        return F.coalesce(F.get(F.get(heads, (F.col(place) - 1).cast("int"))["sums"], F.lit(prime)) % _PRIMES[prime], F.lit(0))

    # Own turns move up by skip - head places, a factor of base**(head - skip).
    factors = [F.element_at(F.array(*[F.lit(pow(b, -i, p)) for i in range(HEADS)]), (F.col("skip") - F.col("head") + 1).cast("int"))
               for b, p in zip(_BASES, _PRIMES, strict=True)]
    moved = [(up_to("base_heads", "head", i) - up_to("heads", "skip", i) * factors[i] % p).alias(f"shift{i}") for i, p in enumerate(_PRIMES)]
    plans = stored(
        plans.select("conv_id", "base", "skip", "head", "length", F.array(*factors).alias("factors"), F.array(*moved).alias("shifts")),
        "conversation-plans",
    )

    def sums(column: str) -> list[Column]:
        return [F.get(column, F.lit(i)) for i in range(3)]

    def joined(column: str) -> list[Column]:
        return [F.get(column, F.lit(i)) % p * F.get("factors", F.lit(i)) % p + F.get("shifts", F.lit(i)) for i, p in enumerate(_PRIMES)]

    last = F.struct(F.col("source"), F.col("turn"), F.col("name")).alias("last_turn")
    sources = turns.withColumnRenamed("conv_id", "source")
    from_head = plans.join(sources.where(F.col("place") < HEADS), F.col("base") == F.col("source")).where("place <= head")
    own = plans.join(sources, F.col("conv_id") == F.col("source")).where("place > skip")
    depth = (F.col("head") + F.col("place") - F.col("skip")).alias("depth")
    rows = [
        from_head.select("conv_id", "length", F.col("place").alias("depth"), *_node(sums("sums")), *_node(sums("before"), "up_"), "words", last),
        own.select("conv_id", "length", depth, *_node(joined("sums")), *_node(joined("before"), "up_"), "words", last),
    ]
    nothing = F.lit(None).cast("long")
    root = plans.select(
        "conv_id", "length", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("high"), F.lit(0).cast("long").alias("low"),
        nothing.alias("up_high"), nothing.alias("up_low"), F.lit(0).cast("long").alias("words"), F.lit(None).cast(rows[0].schema["last_turn"].dataType).alias("last_turn"),
    )
    return stored(root.union(rows[0]).union(rows[1]), "conversation-beginnings")


def nodes_differ(nodes: DataFrame, rows: DataFrame, conversations: DataFrame, seed: int) -> bool:
    """True if some node holds different beginnings: different nodes above it, or
    last turns with different texts."""
    if not nodes.where("above <> above_most").isEmpty():
        return True
    several = rows.join(nodes.where("last_turn <> last_turn_most").select(*_NODE), _NODE, "left_semi")
    referred = several.select(*_NODE, "last_turn.*").distinct()
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    texts = conversations.select(
        F.col("conv_id").alias("source"), F.col("turn").alias("_turn"), F.xxhash64(role, text, F.lit(seed)).alias("name"),
        F.struct(role.alias("role"), text.alias("text")).alias("said"),
    )
    found = referred.join(texts, ["source", "name"]).where(F.col("turn").eqNullSafe(F.col("_turn")))
    return not found.groupBy(*_NODE).agg(F.min("said").alias("a"), F.max("said").alias("b")).where("a <> b").isEmpty()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, joined by commas. The rows come sorted by node
    and id and are hashed as they pass, so a node may have any number."""
    node, digest, done = None, None, []

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(dict(zip([*_NODE, "ends"], zip(*done, strict=True), strict=True)))

    for batch in batches:
        ids = batch.column(3).to_pylist()
        keys = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
        starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(ids)]
        for low, high in zip(starts, starts[1:], strict=False):
            if low == high:
                continue
            joined = ",".join(map(str, ids[low:high])).encode()
            if node == tuple(keys[low].tolist()):
                digest.update(b"," + joined)
                continue
            if node is not None:
                done.append((*node, digest.hexdigest()))
            node, digest = tuple(keys[low].tolist()), hashlib.sha256(joined)
        if done:
            yield rows()
            done = []
    if node is not None:
        done.append((*node, digest.hexdigest()))
        yield rows()


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of rebuilt conversations.

    ``conversations`` has a row per turn (conv_id long, turn long, role, text). Turns
    are ordered by number, null first; equal numbers by a hash of role and text. A
    null role or text counts as empty, rows without a conversation are left out, and
    other columns are ignored. Conversation c begins with the first h turns of the
    first of its family, c - c % 20, where h is crc32(c) % 4; its own turns after the
    first h follow.

    A node is a distinct beginning of ``depth`` turns; the root has none. Columns:
    conv_id (smallest member), depth, parent_conv_id, n_convs (members), n_children,
    n_leaves (childless nodes at or below it), saved_tokens (words that needn't be
    read again at or below it, as members share turns) and ends_sha256 (digest of the
    members that end here)."""
    for seed in range(100):
        turns = placed_turns(conversations, seed)
        rows = rebuilt_beginnings(turns)
        above = F.struct("up_high", "up_low")
        nodes = rows.groupBy(*_NODE).agg(
            F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"),
            F.min(above).alias("above"), F.max(above).alias("above_most"),
            F.min("last_turn").alias("last_turn"), F.max("last_turn").alias("last_turn_most"),
        )
        nodes = stored(nodes.withColumn("up_depth", F.col("depth") - 1).select("*", "above.*"), "trie-nodes")
        if not nodes_differ(nodes, rows, conversations, seed):
            return _with_subtrees(nodes, rows)
    raise RuntimeError("no seed tells all conversation beginnings apart")


def _with_subtrees(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    children = nodes.where("depth > 0").groupBy(*_UP).agg(F.count(F.lit(1)).alias("n_children"))
    children = children.withColumnsRenamed(dict(zip(_UP, _NODE, strict=True)))
    nodes = stored(nodes.join(children, _NODE, "left").na.fill(0, ["n_children"]), "trie-children")

    # What a node saves, and whether it is a leaf, is booked on its smallest member.
    seen = with_group_values(
        rows.select("conv_id", *_NODE), nodes.select(*_NODE, "first", "n_convs", "words", "n_children"), _NODE, "n_convs"
    )
    booked = F.col("conv_id") == F.col("first")
    seen = seen.select(
        "conv_id", *_NODE,
        F.when(booked, (F.col("n_convs") - 1) * F.col("words")).otherwise(0).alias("saved_tokens"),
        (booked & (F.col("n_children") == 0)).cast("long").alias("n_leaves"),
    )
    upwards = running_totals(
        stored(seen, "trie-bookings"), "conv_id", -F.floor(F.col("depth") / _CHUNK), [F.col("depth").desc()], ["saved_tokens", "n_leaves"]
    )
    sums = upwards.groupBy(*_NODE).agg(F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves"))

    ends = rows.where("depth = length").select(*_NODE, "conv_id").repartition(*_NODE).sortWithinPartitions(*_NODE, "conv_id")
    ends = ends.mapInArrow(_digests, "depth long, high long, low long, ends string")
    full = nodes.join(sums, _NODE).join(ends, _NODE, "left")
    full = stored(full.select(*_NODE, *_UP, "first", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"), "trie-sums")

    parents = full.where("n_children > 0").select(
        *[F.col(k).alias(u) for k, u in zip(_NODE, _UP, strict=True)], F.col("first").alias("parent_conv_id"), F.col("n_children").alias("_rows")
    )
    below = with_group_values(full.where("depth > 0"), parents, _UP, "_rows")
    root = full.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return below.unionByName(root, allowMissingColumns=True).select(
        F.col("first").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def conversation_trie(spark: SparkSession, base: str) -> DataFrame:
    """The beginnings that the rebuilt conversations share, and what sharing saves."""
    return prefix_trie(table(spark, base, "conversations"))
