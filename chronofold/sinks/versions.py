"""Partitioned tables whose earlier versions stay readable.

Data files are never changed. A write puts the new content of the partitions it
touches into folders of its own, beside the old ones. A small version file then
lists the folder that each partition has from now on. The version file with the
highest number is current, and it appears under its name all at once, so a write
that breaks off anywhere leaves the table as it was, and nothing it left behind
is ever read.

Layout of the table at ``path``::

    path/data/<partition>=<value>/.../_write=<id>/part-*.parquet
    path/versions/<number>.json

One writer at a time is assumed; of two, the later one fails. Old data stays until
someone deletes it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronofold.sinks.tables import merge_updates, require_unique_updates

_WRITE = "_write"


@dataclass(frozen=True)
class Version:
    """One version of a table: its number from 0, a label the writer chose, the
    row type, and per partition the folder that holds it."""

    number: int
    label: str | None
    schema: T.StructType
    folders: dict[str, str]


class _Files:
    """The file system that holds a table, through Spark's own configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._files = self.path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(name)

    def names(self, pattern: str) -> list[str]:
        found = self._files.globStatus(self.path(pattern))
        return [status.getPath().toString() for status in found or ()]

    def read(self, name: str) -> str:
        source = self._files.open(self.path(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        finally:
            source.close()

    def create(self, name: str, text: str) -> None:
        """Writes a file that must not exist yet and appears whole or not at all."""
        draft = self.path(f"{name}.{uuid.uuid4().hex}.draft")
        target = self._files.create(draft, False)
        target.write(text.encode())
        target.close()
        if self._files.exists(self.path(name)) or not self._files.rename(draft, self.path(name)):
            raise RuntimeError(f"{name} exists: another run wrote this version of the table")


def _version_file(path: str, number: int) -> str:
    return f"{path}/versions/{number:010d}.json"


def _load(files: _Files, name: str) -> Version:
    content = json.loads(files.read(name))
    number = int(name.rsplit("/", 1)[1].removesuffix(".json"))
    return Version(number, content["label"], T.StructType.fromJson(content["schema"]), content["folders"])


def table_versions(spark: SparkSession, path: str) -> list[Version]:
    """All versions of the table at ``path``, oldest first."""
    files = _Files(spark, path)
    return [_load(files, name) for name in sorted(files.names(f"{path}/versions/*.json"))]


def current_version(spark: SparkSession, path: str) -> Version | None:
    """The version that readers see; None where there is no table yet."""
    files = _Files(spark, path)
    names = files.names(f"{path}/versions/*.json")
    return _load(files, max(names)) if names else None


def _commit(spark: SparkSession, path: str, version: Version) -> Version:
    content = {"label": version.label, "schema": version.schema.jsonValue(), "folders": version.folders}
    _Files(spark, path).create(_version_file(path, version.number), json.dumps(content))
    return version


def write_version(
    rows: DataFrame, path: str, partition_by: Sequence[str], label: str | None = None, keep_others: bool = True
) -> Version:
    """Makes a new version in which ``rows`` are the whole content of every
    partition they touch. The other partitions stay as they are in the current
    version, or go if ``keep_others`` is false. ``rows`` may be computed from the
    table itself."""
    spark = rows.sparkSession
    before = current_version(spark, path)
    write = uuid.uuid4().hex
    rows.withColumn(_WRITE, F.lit(write)).write.mode("append").partitionBy(*partition_by, _WRITE).parquet(f"{path}/data")
    files = _Files(spark, path)
    pattern = "/".join(["*"] * len(partition_by) + [f"{_WRITE}={write}"])
    written = {}
    for name in files.names(f"{path}/data/{pattern}"):
        folder = "/".join(name.split("/")[-len(partition_by) - 1 :])
        written[folder.rpartition("/")[0]] = folder
    kept = before.folders if before and keep_others else {}
    number = before.number + 1 if before else 0
    return _commit(spark, path, Version(number, label, rows.schema, kept | written))


def restore_version(spark: SparkSession, path: str, number: int) -> Version:
    """Makes the content of version ``number`` current again, as a new version
    with the old label. Undoes every later write; all versions stay readable."""
    versions = table_versions(spark, path)
    return _commit(spark, path, replace(versions[number], number=versions[-1].number + 1))


def relabel_version(spark: SparkSession, path: str, label: str) -> Version:
    """A new version with the current content: for a load that had nothing to
    change."""
    now = current_version(spark, path)
    return _commit(spark, path, replace(now, number=now.number + 1, label=label))


def _read(spark: SparkSession, path: str, schema: T.StructType, folders: Sequence[str]) -> DataFrame:
    """The rows of data folders, with the id of the write they come from."""
    full = T.StructType([*schema.fields, T.StructField(_WRITE, T.StringType())])
    if not folders:
        return spark.createDataFrame([], full)
    reader = spark.read.schema(full).option("basePath", f"{path}/data")
    return reader.parquet(*[f"{path}/data/{folder}" for folder in folders])


def read_version(spark: SparkSession, path: str, version: Version | None = None) -> DataFrame | None:
    """The rows of a version, by default the current one. None where there is no
    table yet. Filters on partition columns skip whole folders."""
    version = version or current_version(spark, path)
    if version is None:
        return None
    return _read(spark, path, version.schema, sorted(version.folders.values())).select(*version.schema.names)


def read_all_versions(spark: SparkSession, path: str) -> DataFrame:
    """Every version's rows in one scan, with ``version`` and ``label``. Folders
    that several versions share are read once."""
    versions = table_versions(spark, path)
    schema = versions[-1].schema
    members = [(v.number, v.label, folder) for v in versions for folder in v.folders.values()]
    rows = _read(spark, path, schema, sorted({folder for _, _, folder in members}))
    # A folder is told apart by its partition and its write, both part of its path.
    folder = F.regexp_extract(F.url_decode(F.col("_metadata.file_path")), "/data/(.*)/[^/]*$", 1) if members else F.lit("")
    listed = spark.createDataFrame(members, "version long, label string, _folder string")
    # Decoding turns a plus sign into a space.
    listed = listed.withColumn("_folder", F.translate("_folder", "+", " "))
    return rows.withColumn("_folder", folder).join(F.broadcast(listed), "_folder").select("version", "label", *schema.names)


def upsert_version(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: Sequence[str],
    partition_by: Sequence[str],
    update_cols: Sequence[str] | None = None,
    check_keys: bool = True,
    label: str | None = None,
) -> Version:
    """Upserts ``updates`` into the table at ``path`` on ``keys``, as a new
    version.

    Repeated keys within the updates are an error and nothing is written. Only
    partitions that receive an update are read and written anew. The partition
    columns must be part of the key. ``check_keys=False`` skips the probe for
    updates whose keys are unique by construction."""
    keys = list(keys)
    missing = [p for p in partition_by if p not in keys]
    if missing:
        raise ValueError(f"partition columns {missing} must be part of the key {keys}")
    if check_keys:
        require_unique_updates(updates, keys)
    return merge_version(
        spark, path, updates, partition_by, lambda old: merge_updates(old, updates, keys, update_cols), label
    )


def merge_version(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    partition_by: Sequence[str],
    combine: Callable[[DataFrame | None], DataFrame],
    label: str | None = None,
) -> Version:
    """A new version in which the partitions that ``updates`` touch hold
    ``combine(their current rows)``; None stands for no table yet."""
    current = read_version(spark, path)
    if current is not None:
        # One row per partition, so small enough to send everywhere: prunes the scan.
        touched = updates.select(*partition_by).distinct()
        current = current.join(F.broadcast(touched), list(partition_by), "left_semi")
    return write_version(combine(current), path, partition_by, label)
