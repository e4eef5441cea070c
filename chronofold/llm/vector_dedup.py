"""Near-duplicate vectors by Euclidean (p-stable) hashing.

Vectors of length 1 are projected on random normal directions. Each
projection, shifted and cut into cells of fixed width, is one hash, and
``hashes`` of them make the bucket of one table. Vectors that share a bucket
in any table are compared by exact cosine in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofold.llm.common import stored, table, tiled
from chronofold.llm.components import local_roots
from chronofold.operators.components import connected_components


# What one table entry of a vector costs, in comparisons of two vectors.
ENTRY_COST = 20

_TILE = ["at", "bucket", "tile_low", "tile_high"]


def collision_chance(distance: float, width: float) -> float:
    """Chance that two vectors at this Euclidean distance fall into the same
    cell of one projection."""
    r = width / distance
    below = 0.5 * math.erfc(r / math.sqrt(2))
    return 1 - 2 * below - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


@dataclass(frozen=True)
class Buckets:
    """``width`` of a cell and ``hashes`` per table. The number of tables
    follows from ``recall``: the share of pairs exactly at the threshold that
    meet in some table (closer pairs meet more often)."""

    width: float = 2.5
    hashes: int = 12
    recall: float = 0.995
    seed: int = 7

    def for_rows(self, rows: int, cosine: float) -> Buckets:
        """With as many hashes per table as cost least for this number of vectors.

        More hashes keep unrelated vectors apart but need more tables. With the best
        number, the comparisons of a vector grow with about the fourth root of the rows;
        with a fixed number they would grow with the rows themselves."""
        unrelated = collision_chance(math.sqrt(2), self.width)

        def cost(hashes: int) -> float:
            return replace(self, hashes=hashes).tables(cosine) * (ENTRY_COST + rows * unrelated**hashes)

        return replace(self, hashes=min(range(8, 49), key=cost))

    def tables(self, cosine: float) -> int:
        meet = collision_chance(math.sqrt(2 - 2 * cosine), self.width) ** self.hashes
        return math.ceil(math.log(1 - self.recall) / math.log(1 - meet))


def _bucket_ids(batches: Iterator[pd.DataFrame], buckets: Buckets, tables: int) -> Iterator[pd.DataFrame]:
    """Adds the bucket of every table, as one array per vector."""
    for rows in batches:
        out = []
        for vector in rows["vector"]:
            x = np.asarray(vector, np.float64)
            rng = _directions(len(x), buckets, tables)
            cells = np.floor((x / np.linalg.norm(x) @ rng[0] + rng[1]) / buckets.width).astype(np.int64)
            out.append((cells.reshape(tables, buckets.hashes) * rng[2]).sum(axis=1))
        yield rows.assign(buckets=out)


_DRAWN: dict = {}


def _directions(dims: int, buckets: Buckets, tables: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Directions, shifts and mixing factors, equal in every task."""
    key = (dims, buckets, tables)
    if key not in _DRAWN:
        rng = np.random.default_rng(buckets.seed)
        n = tables * buckets.hashes
        _DRAWN[key] = (
            rng.standard_normal((dims, n)),
            rng.uniform(0, buckets.width, n),
            rng.integers(-(2**62), 2**62, buckets.hashes) | 1,
        )
    return _DRAWN[key]


def _compare(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links within the tiles of sorted, whole tiles of rows. Returns per
    vector its number of linked rows and one link that keeps its local group
    connected.

    A pair counts only in the first table where it shares a bucket, so that
    sums over all tables count every pair once."""
    tile = rows[_TILE].to_numpy()
    starts = np.flatnonzero(np.r_[True, (tile[1:] != tile[:-1]).any(axis=1)])
    ends = np.repeat(np.r_[starts[1:], len(rows)], np.diff(np.r_[starts, len(rows)]))
    node, copies, part, at = (rows[c].to_numpy() for c in ("node", "copies", "part", "at"))
    across = rows["tile_low"].to_numpy() != rows["tile_high"].to_numpy()
    buckets = np.stack(rows["buckets"].to_numpy())
    column = np.arange(buckets.shape[1])
    lengths = rows["vector"].map(len).to_numpy()
    x = np.zeros((len(rows), lengths.max()))
    x[np.arange(x.shape[1]) < lengths[:, None]] = np.concatenate(rows["vector"].to_numpy())
    x /= np.linalg.norm(x, axis=1)[:, None]
    everyone = np.arange(len(rows))
    links, root = np.zeros(len(rows), np.int64), everyone
    i, apart = everyone, 0
    while len(i):
        # Each row with the one that many places further in its tile.
        apart += 1
        i = i[i + apart < ends[i]]
        near = i[~across[i] | (part[i] != part[i + apart])]
        near = near[np.einsum("ij,ij->i", x[near], x[near + apart]) >= cosine]
        if not len(near):
            continue
        other = near + apart
        root = local_roots(len(rows), np.r_[near, everyone], np.r_[other, root])
        met = ((buckets[near] == buckets[other]) & (column < at[near][:, None])).any(axis=1)
        np.add.at(links, near[~met], copies[other[~met]])
        np.add.at(links, other[~met], copies[near[~met]])
    found = (links > 0) | (root != everyone)
    return pd.DataFrame({"node": node[found], "other": node[root[found]], "links": links[found]})


def _compare_sorted(batches: Iterator[pd.DataFrame], cosine: float) -> Iterator[pd.DataFrame]:
    """Compares the whole tiles of each batch of a sorted partition and keeps
    the last, open one for the next batch."""
    left = None
    for rows in batches:
        if left is not None:
            rows = pd.concat([left, rows], ignore_index=True)
        last = (rows[_TILE].to_numpy() == rows[_TILE].iloc[-1].to_numpy()).all(axis=1).argmax()
        if last:
            yield _compare(rows.iloc[:last], cosine)
        left = rows.iloc[last:]
    if left is not None:
        yield _compare(left, cosine)


def usable(vector: Column) -> Column:
    """True for vectors with a direction: not null, not all zero, and without
    null or non-finite components."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.9, buckets: Buckets | None = None, limit: int = 4096
) -> DataFrame:
    """Links vectors (vec_id, embedding) with a cosine of at least ``cosine``.

    Returns per row vec_id, n_links (other rows linked directly), component_id
    (the smallest vec_id reachable over links) and kept (true for the row that
    stands for its component). Equal vectors are compared once and counted as
    often as they occur. Rows with an unusable vector (see ``usable``) or a
    null vec_id link with nothing; the latter have a null component. Vectors of
    different lengths never link. Buckets of more than ``limit`` different
    vectors are split over tasks. By default the number of rows sets the hashes."""
    buckets = buckets or Buckets().for_rows(vectors.count(), cosine)
    tables = buckets.tables(cosine)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    valid = rows.where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
    distinct = valid.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    hashed = stored(
        distinct.mapInPandas(
            lambda b: _bucket_ids(b, buckets, tables),
            "vector array<double>, node long, copies long, buckets array<long>",
        ),
        "vector-buckets",
    )
    entries = hashed.select(
        "node", F.posexplode("buckets").alias("at", "value"), F.size("vector").alias("dims")
    ).select("node", "at", F.xxhash64("value", "dims").alias("bucket"))
    shared = entries.groupBy("at", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    meeting = tiled(entries.join(shared, ["at", "bucket"]), ["at", "bucket"], "node", limit)
    pairs = (
        meeting.join(hashed, "node")
        .repartition(*_TILE)
        .sortWithinPartitions(*_TILE)
        .select("node", "vector", "copies", "buckets", "part", *_TILE)
        .mapInPandas(lambda b: _compare_sorted(b, cosine), "node long, other long, links long")
    )
    found = stored(pairs, "vector-links")
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    by_vector = (
        hashed.select("vector", "node", "copies")
        .join(links, "node", "left")
        .join(roots, "node", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "node").alias("component_id"),
        )
    )
    linked = valid.join(by_vector, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable(F.col("vector")) | F.col("vec_id").isNull()).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def linked_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate links of every embedding: vec_id, n_links, component_id,
    kept."""
    return near_duplicate_vectors(table(spark, base, "embeddings"))
