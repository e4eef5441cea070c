"""Join strategies chosen by the caller, with the same rows whichever is used.

Broadcasting copies one side to every task, so it is only safe for a side of
bounded size: ``hinted_join`` counts the candidate side first and falls back
to a sort-merge join when it is over the bound. Bucketed joins store both
sides hashed into the same number of buckets on the join key, so later joins
read matching buckets without a shuffle.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

STRATEGIES = ("auto", "broadcast", "merge", "shuffle_hash")
# Rows up to which the right side of a broadcast join is copied to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; stops counting past
    the bound."""
    return df.limit(max_rows + 1).count() <= max_rows


def hinted_join(
    a: DataFrame,
    b: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    strategy: str = "auto",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """``a`` joined to ``b`` with the physical strategy named by ``strategy``:
    ``broadcast`` (``b`` copied to every task, after a size check; over the
    bound a sort-merge join is used instead), ``merge`` (sort-merge),
    ``shuffle_hash`` or ``auto`` (the optimizer's choice)."""
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}, got {strategy!r}")
    if strategy == "broadcast":
        if fits_broadcast(b, max_broadcast_rows):
            return a.join(F.broadcast(b), on, how)
        log.warning("broadcast side exceeds %d rows; using a sort-merge join", max_broadcast_rows)
        return a.join(b.hint("merge"), on, how)
    if strategy == "merge":
        return a.join(b.hint("merge"), on, how)
    if strategy == "shuffle_hash":
        return a.join(b.hint("shuffle_hash"), on, how)
    return a.join(b, on, how)


def bucket_count(df: DataFrame, rows_each: int = 2_000_000, least: int = 16) -> int:
    """The power of two, at least ``least``, that leaves buckets of ``df`` with
    at most ``rows_each`` rows on average."""
    return max(least, 1 << max(0, -(-df.count() // rows_each) - 1).bit_length())


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int, table: str) -> DataFrame:
    """Stores ``df`` at ``path`` as the catalog table ``table``, hashed into
    ``buckets`` buckets on ``key`` and sorted by it within each bucket, and
    returns the stored table."""
    if buckets <= 0 or buckets & (buckets - 1):
        raise ValueError(f"bucket count must be a power of two, got {buckets}")
    (
        df.write.mode("overwrite")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(table)
    )
    return df.sparkSession.table(table)


def bucketed_join(
    spark: SparkSession,
    a: DataFrame,
    b: DataFrame,
    key: str,
    buckets: int,
    root: str,
    how: str = "inner",
) -> DataFrame:
    """Stores both sides bucketed on ``key`` into the same number of buckets
    under ``root`` and joins the stored tables; the plan reads matching
    buckets and has no exchange below the join. The join is kept a
    sort-merge join: a broadcast would ignore the bucketing."""
    tag = uuid.uuid4().hex[:12]
    left = write_bucketed(a, f"{root}/left", key, buckets, f"bucketed_left_{tag}")
    right = write_bucketed(b, f"{root}/right", key, buckets, f"bucketed_right_{tag}")
    return left.join(right.hint("merge"), key, how)
