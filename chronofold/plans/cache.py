"""Sharing one computed result between several queries."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

LEVELS = {
    "memory": StorageLevel.MEMORY_ONLY,
    "memory_and_disk": StorageLevel.MEMORY_AND_DISK,
    "disk": StorageLevel.DISK_ONLY,
}


def cached_view(df: DataFrame, name: str, level: str = "memory_and_disk") -> DataFrame:
    """Persists ``df`` at ``level`` (``memory``, ``memory_and_disk`` or
    ``disk``) and registers it as the temporary view ``name``, so several SQL
    queries read one computation. Blocks lost with an executor are
    recomputed from the lineage; call ``unpersist`` when done."""
    if level not in LEVELS:
        raise ValueError(f"level must be one of {sorted(LEVELS)}, got {level!r}")
    persisted = df.persist(LEVELS[level])
    persisted.createOrReplaceTempView(name)
    return persisted
