"""Landing raw feeds: typed reads, quarantine of unusable rows and
deduplicated, partitioned tables.

``ingest`` reads flat files, landed API responses and database tables in
parallel with a declared schema. The landing functions split a feed into the
rows to keep and the rows to quarantine (with a reason) so that both can be
stored and nothing is silently dropped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronofold.sources.tables import with_event_time

FORMATS = ("parquet", "csv", "json", "jdbc")


def ingest(
    spark: SparkSession,
    fmt: str,
    location: str,
    schema: T.StructType | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Reads ``location`` in format ``fmt`` with a declared schema. For
    ``jdbc``, ``location`` is the URL and ``options`` must name ``dbtable``;
    give ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions`` to read in parallel ranges."""
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, got {fmt!r}")
    reader = spark.read.options(**(options or {}))
    if fmt == "jdbc":
        return reader.format("jdbc").option("url", location).load()
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        return reader.option("header", "true").option("mode", "PERMISSIVE").csv(location)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(location)
    return reader.parquet(location)


# ---------------------------------------------------------------- web log

LANDED_EVENT_COLUMNS = ("url", "referrer", "user_id", "device_id", "host", "event_ts", "event_date")


def land_web_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(landed, quarantined). Landed: rows whose time reads, exact repeats
    once, with ``event_ts`` and ``event_date``. Quarantined: the raw rows
    whose time is NULL or does not read, with a ``reason``."""
    typed = with_event_time(raw)
    quarantined = typed.where(F.col("event_ts").isNull()).select(
        *raw.columns,
        F.when(F.col("event_time").isNull(), F.lit("null_time")).otherwise(F.lit("unreadable_time")).alias("reason"),
    )
    landed = typed.where(F.col("event_ts").isNotNull()).select(*LANDED_EVENT_COLUMNS).distinct()
    return landed, quarantined


# ---------------------------------------------------------------- season stats


def land_versions(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """(landed, quarantined) for a feed keyed by ``keys``: exact repeats are
    kept once; a key delivered with two or more differing rows is
    quarantined with all its versions. Versions are counted by an aggregate
    (combined map-side) joined back on the key, NULL parts matching."""
    distinct = df.distinct()
    renamed = [f"_key{i}" for i in range(len(keys))]
    versions = distinct.groupBy(*[F.col(k).alias(r) for k, r in zip(keys, renamed)]).agg(
        F.count(F.lit(1)).alias("_versions")
    )
    on = [distinct[k].eqNullSafe(versions[r]) for k, r in zip(keys, renamed)]
    counted = distinct.join(versions, on).drop(*renamed)
    landed = counted.where(F.col("_versions") == 1).drop("_versions")
    quarantined = counted.where(F.col("_versions") > 1).withColumn(
        "reason", F.lit("conflicting_versions")
    ).drop("_versions")
    return landed, quarantined


# ---------------------------------------------------------------- API responses

BOXSCORE_LINE = T.StructType(
    [
        T.StructField("playerId", T.LongType()),
        T.StructField("playerName", T.StringType()),
        T.StructField("teamId", T.LongType()),
        T.StructField("side", T.StringType()),
        T.StructField("minutes", T.StringType()),
        T.StructField("points", T.IntegerType()),
        T.StructField("rebounds", T.IntegerType()),
        T.StructField("assists", T.IntegerType()),
        T.StructField("note", T.StringType()),
    ]
)
BOXSCORE_PAYLOAD = T.StructType(
    [
        T.StructField("gameId", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("lines", T.ArrayType(BOXSCORE_LINE)),
    ]
)


def _lines_ok(lines: Column) -> Column:
    return F.forall(
        lines,
        lambda x: x.isNotNull() & x["playerId"].isNotNull() & x["teamId"].isNotNull() & x["points"].isNotNull(),
    )


def parse_boxscores(fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, quarantined) fetches. The payload is parsed against the
    declared schema; a value of the wrong type (a broken number) parses to
    NULL, a cut-off document to NULL as a whole. A fetch is good when its
    status is 200, every line has numeric player, team and points, and no
    player is named twice.
    Quarantined fetches carry a ``reason``."""
    parsed = fetches.withColumn("_doc", F.from_json("payload", BOXSCORE_PAYLOAD))
    reason = (
        F.when(F.col("status_code") != 200, F.concat(F.lit("status_"), F.col("status_code").cast("string")))
        .when(F.col("payload").isNull(), F.lit("no_payload"))
        .when(F.col("_doc").isNull() | F.col("_doc.lines").isNull(), F.lit("malformed_payload"))
        .when(~_lines_ok(F.col("_doc.lines")), F.lit("bad_line"))
        .when(F.size(F.array_distinct("_doc.lines.playerId")) < F.size("_doc.lines"), F.lit("repeated_player"))
    )
    tagged = parsed.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull()).select(*fetches.columns, "reason")
    return good, quarantined


BOXSCORE_LINE_COLUMNS = (
    "game_id", "player_id", "team_id", "player_name", "side", "minutes", "points", "rebounds", "assists", "note",
    "fetch_id", "fetched_at",
)


def boxscore_lines(good: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per line of each good fetch. With ``keep_empty``, a fetch without
    lines gives one row without a player."""
    each = (F.explode_outer if keep_empty else F.explode)("_doc.lines")
    return good.select("game_id", "fetch_id", "fetched_at", each.alias("l")).select(
        "game_id",
        F.col("l.playerId").alias("player_id"),
        F.col("l.teamId").alias("team_id"),
        F.col("l.playerName").alias("player_name"),
        F.col("l.side").alias("side"),
        F.col("l.minutes").alias("minutes"),
        F.col("l.points").alias("points"),
        F.col("l.rebounds").alias("rebounds"),
        F.col("l.assists").alias("assists"),
        F.col("l.note").alias("note"),
        "fetch_id",
        "fetched_at",
    )


def latest_fetches(good: DataFrame) -> DataFrame:
    """The latest good fetch per game, by fetched_at, then fetch_id, once.
    Found by an aggregate that combines per task and is joined back, so a game
    fetched very often isn't gathered into one task."""
    version = F.struct("fetched_at", "fetch_id")
    latest = good.groupBy("game_id").agg(F.max(version).alias("_latest"))
    found = good.join(latest, "game_id").where(version == F.col("_latest")).drop("_latest")
    return found.dropDuplicates(["game_id"]).select(*good.columns)
