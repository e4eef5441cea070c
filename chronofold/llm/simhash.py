"""Near-duplicate documents by SimHash and a binary trie self-join.

Every text becomes a 64-bit fingerprint of its word shingles. Two fingerprints
link when they differ in at most a few bits. Documents reachable over links
form one group.

The join compares a binary trie of the fingerprints with itself: it descends
through pairs of nodes, adds up the bits in which their paths differ, and
leaves a pair as soon as the sum exceeds the allowed distance. To spread the
trie over tasks, the 64 bits are cut into (distance + 1) blocks. Two
fingerprints within the distance agree on at least one whole block, so the trie
is built once per block with that block's bits on top, and each subtree
below an equal block value is joined on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofold.llm.common import stored, table, tiled
from chronofold.llm.components import local_roots
from chronofold.operators.components import connected_components

_WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
_HASH = partial(xxhash.xxh64_intdigest, seed=42)
_BYTE_LANES = np.uint64(0x0101010101010101)
# Most node pairs that one step of the descent holds at a time.
_STEP = 1 << 20


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set, lowest bit first."""
    # 255 hashes at a time: each byte of a word then counts without overflow.
    padded = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    padded[: len(hashes)] = hashes
    rows = padded.reshape(-1, 255)
    counts = np.empty((8, 8), np.int64)
    for bit in range(8):
        lanes = ((rows >> np.uint64(bit)) & _BYTE_LANES).sum(axis=1, dtype=np.uint64)
        counts[:, bit] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.reshape(64)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The unsigned SimHash of a text: a bit is 1 if it is set in over half
    of the shingles' XXH64 hashes. Repeated shingles count each time. A text
    of fewer words than ``shingle`` is one shingle; without words, 0."""
    words = _WORDS.findall((text or "").encode().lower())
    if not words:
        return 0
    if len(words) < shingle:
        joined = [b" ".join(words)]
    else:
        joined = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    hashes = np.fromiter(map(_HASH, joined), np.uint64)
    return int(np.packbits(2 * _bit_counts(hashes) > len(hashes), bitorder="little").view(np.uint64)[0])


def close_pairs(keys: np.ndarray, top: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of ``keys`` (sorted, distinct, unsigned 64 bit) that agree on
    their ``top`` highest bits and differ in at most ``budget`` others.

    A trie node is a range of the sorted keys. Holds a bounded number of node
    pairs at a time."""
    if len(keys) < 2:
        return
    ones = np.zeros((64 - top, len(keys) + 1), np.int32)
    for bit in range(64 - top):
        np.cumsum((keys >> np.uint64(bit)) & np.uint64(1), out=ones[bit, 1:])
    starts = np.flatnonzero(np.r_[True, np.diff(keys >> np.uint64(64 - top)) != 0])
    ends = np.r_[starts[1:], len(keys)]
    nodes = np.stack([starts, ends, starts, ends, np.zeros_like(starts)])[:, ends - starts > 1]
    waiting = [(63 - top, nodes)]
    while waiting:
        bit, pairs = waiting.pop()
        if pairs.shape[1] > _STEP:
            half = pairs.shape[1] // 2
            waiting += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        if bit < 0:
            yield pairs[0], pairs[2]
            continue
        a, a_end, b, b_end, spent = pairs
        a_mid = a_end - (ones[bit, a_end] - ones[bit, a])
        b_mid = b_end - (ones[bit, b_end] - ones[bit, b])
        below = np.concatenate(
            [
                np.stack([a, a_mid, b, b_mid, spent]),
                np.stack([a_mid, a_end, b_mid, b_end, spent]),
                np.stack([a, a_mid, b_mid, b_end, spent + 1]),
                np.stack([a_mid, a_end, b, b_mid, spent + 1])[:, a != b],
            ],
            axis=1,
        )
        a, a_end, b, b_end, spent = below
        alone = (a == b) & (a_end - a < 2)
        below = below[:, (a < a_end) & (b < b_end) & (spent <= budget) & ~alone]
        if below.shape[1]:
            waiting.append((bit - 1, below))


def _links(batches: Iterator[pd.DataFrame], widths: list[int], distance: int) -> Iterator[pd.DataFrame]:
    """One link from each fingerprint of the task to its local root."""
    rows = pd.concat([pd.DataFrame({"block": [], "fp": []}, dtype=np.int64), *batches])
    for block, group in rows.groupby("block"):
        shift = sum(widths[: int(block)])
        fp = np.unique(group["fp"].to_numpy(np.int64)).view(np.uint64)
        turned = (fp << np.uint64(shift)) | (fp >> np.uint64(64 - shift)) if shift else fp
        order = np.argsort(turned)
        fp = fp[order].view(np.int64)
        root = np.arange(len(fp))
        for a, b in close_pairs(turned[order], widths[int(block)], distance):
            linked = local_roots(len(fp), np.r_[a, np.arange(len(fp))], np.r_[b, root])
            root = linked
        far = root != np.arange(len(fp))
        yield pd.DataFrame({"a": fp[far], "b": fp[root[far]]})


def fingerprint_links(fingerprints: DataFrame, distance: int = 3, limit: int = 100_000) -> DataFrame:
    """Links (a, b) that connect all fingerprints (column ``fp``, long) which
    are reachable over steps of at most ``distance`` differing bits.

    Not every close pair is returned, but enough of them to connect the same
    groups. Equal fingerprints are joined once. Groups of more than ``limit``
    distinct fingerprints with an equal block are split over tasks."""
    blocks = distance + 1
    widths = [64 // blocks + (i < 64 % blocks) for i in range(blocks)]
    starts = [64 - sum(widths[: i + 1]) for i in range(blocks)]
    values = F.array(
        *[
            F.struct(
                F.lit(i).cast("long").alias("block"),
                F.shiftrightunsigned("fp", at).bitwiseAND(F.lit((1 << width) - 1)).alias("value"),
            )
            for i, (at, width) in enumerate(zip(starts, widths, strict=True))
        ]
    )
    keyed = fingerprints.select("fp").distinct().select("fp", F.explode(values).alias("k")).select("fp", "k.*")
    return (
        tiled(keyed, ["block", "value"], "fp", limit)
        .repartition("block", "value", "tile_low", "tile_high")
        .select("block", "fp")
        .mapInPandas(lambda batches: _links(batches, widths, distance), "a long, b long")
    )


def simhash_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, text_hash, fp (the fingerprint
    as a signed long), group_fp (the smallest fingerprint of its group, which no
    other group has) and component_id, the smallest doc_id of its group.

    A null text counts as empty; all texts without words share fingerprint
    0. Repeated rows are returned as often as they occur. A null doc_id
    never becomes a component_id unless its group has no other. Where ids
    repeat, groups may share a component_id."""
    as_fp = F.pandas_udf(
        lambda texts: pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)), "long"
    )
    prints = stored(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), as_fp("text").alias("fp")), "fingerprints"
    )
    roots = connected_components(fingerprint_links(prints, distance))
    firsts = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    rooted = firsts.join(roots, firsts.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("group_fp")
    )
    least = rooted.groupBy("group_fp").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(least, "group_fp").select("fp", "group_fp", "component_id"), "fp").select(
        "doc_id", "text_hash", "fp", "group_fp", "component_id"
    )


def simhash_documents(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document: doc_id, fingerprint (16 hex
    digits), component_id."""
    return simhash_groups(table(spark, base, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
