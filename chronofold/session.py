"""Session-level helpers: where jobs keep their stored tables and checkpoints.

Jobs that store state (partitioned snapshots, staged upserts, stream
checkpoints) write under the folder named by the session's checkpoint
directory (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
On a cluster that is a shared file system, so tables survive the loss of
any executor. The library never invents a local folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    A cluster session must name one (``spark.checkpoint.dir``). Only a
    single-machine ``local`` session without one gets a fresh scratch folder,
    since there every task already shares the machine's disk."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No checkpoint directory is set: configure spark.checkpoint.dir "
                "(a folder every executor can reach) before running stateful jobs."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="chronofold-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name``, under the storage root."""
    return f"{storage_root(spark)}/chronofold/{name}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` saved in the shared checkpoint folder, with its lineage cut."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(storage_root(df.sparkSession))
    return df.checkpoint()
