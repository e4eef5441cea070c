"""Structured Streaming maintenance of the activity tables from the web log.

Each stream reads the web log's files as they land, with a declared schema,
and keeps a stored table current after every micro-batch (``foreachBatch``).
Progress and aggregation state live in the checkpoint, so a stopped stream
restarts where it left off. Every sink write is idempotent — a replayed
batch rewrites the same values — so a batch retried after a failure never
counts twice:

* date lists merge by set union, which also places late rows on their day;
* daily counts come from a stateful aggregation in update mode, which emits
  a key's absolute count, and the latest batch's count holds;
* visits merge from the parts that each batch holds, so a late row can join two;
* metric arrays write those absolute counts at their day-of-month position.

Date lists, counts and visits are kept as change files (``chronofold.sinks.changes``): a batch
writes as much as it brings, even if it touches users all over the table.

No watermark is used: late rows must still count on their own day, so the
count state holds every (user, day) key, as many as the stored table has.
For large state use the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronofold.operators.metrics import ARRAY_KEY
from chronofold.operators.visits import event_visits, merge_visits
from chronofold.sinks.changes import append_changes, compact, read_merged
from chronofold.sinks.versions import read_version, write_version
from chronofold.sources.tables import WEB_EVENTS_SCHEMA, signed_in_events


def event_stream(spark: SparkSession, source: str, files_per_trigger: int = 64) -> DataFrame:
    """Signed-in, readable events of the web log at ``source``, a single
    Parquet file or a folder in which files land."""
    # A pattern that matches just this path: streams accept a single file only
    # where the path is a pattern.
    path = source.rstrip("/")
    pattern = f"{path[:-1]}[{path[-1]}]"
    raw = (
        spark.readStream.schema(WEB_EVENTS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(pattern)
    )
    return signed_in_events(raw)


def _run(stream, apply, checkpoint: str) -> None:
    """Hands every micro-batch that has rows to ``apply``, computed once
    however often it is read, until the landed files are consumed."""

    def once(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if not batch.isEmpty():
                apply(batch, batch_id)
        finally:
            batch.unpersist()

    q = stream.foreachBatch(once).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


DATELIST_SCHEMA = T.StructType(
    [T.StructField("user_id", T.StringType()), T.StructField("dates_active", T.ArrayType(T.DateType()))]
)


def merge_datelists(rows: DataFrame) -> DataFrame:
    """One list per user with the distinct days of all its lists, newest first."""
    days = F.array_distinct(F.flatten(F.collect_list("dates_active")))
    return rows.groupBy("user_id").agg(F.sort_array(days, asc=False).alias("dates_active"))


def latest_datelists(spark: SparkSession, table: str) -> DataFrame:
    """The streamed date lists with ``date``, the latest event day of all."""
    lists = read_merged(spark, table, DATELIST_SCHEMA, merge_datelists)
    latest = lists.agg(F.max(F.get("dates_active", F.lit(0)))).first()[0]
    return lists.select("user_id", "dates_active", F.lit(latest).cast("date").alias("date"))


def compact_datelists(spark: SparkSession, table: str) -> None:
    """Merges the batches that arrived since the last time into the lists."""
    compact(spark, table, DATELIST_SCHEMA, merge_datelists)


def stream_datelist(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_trigger: int = 64
) -> None:
    """Runs the date-list stream until the landed files are consumed; the
    table at ``table`` holds the latest date list of every user (read it with
    ``latest_datelists``). A batch appends one list per user it holds."""
    events = event_stream(spark, source, files_per_trigger)
    days = events.select(F.col("user_id").cast("string").alias("user_id"), F.col("event_date").alias("day"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        lists = batch.groupBy("user_id").agg(F.collect_set("day").alias("dates_active"))
        append_changes(lists, table, batch_id)

    _run(days.writeStream, apply, checkpoint)


def daily_counts(events: DataFrame) -> DataFrame:
    """Running site_hits per (user_id, date): the stateful aggregation."""
    return events.groupBy("user_id", F.col("event_date").alias("date")).agg(F.count(F.lit(1)).alias("site_hits"))


def _counts_schema(spark: SparkSession) -> T.StructType:
    return spark.createDataFrame([], "user_id decimal(38,0), date date, site_hits long").schema


def merge_counts(rows: DataFrame) -> DataFrame:
    """The count of the latest batch per user and day."""
    return rows.groupBy("user_id", "date").agg(F.max_by("site_hits", "batch").alias("site_hits"))


def latest_counts(spark: SparkSession, table: str) -> DataFrame:
    """The streamed (user_id, date, site_hits)."""
    return read_merged(spark, table, _counts_schema(spark), merge_counts)


def compact_counts(spark: SparkSession, table: str) -> None:
    """Merges the batches that arrived since the last time into the counts."""
    compact(spark, table, _counts_schema(spark), merge_counts, ["date"])


def stream_daily_counts(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_trigger: int = 64
) -> None:
    """Keeps the daily counts at ``table`` current (read them with
    ``latest_counts``); each batch appends the counts that it changed."""
    counts = daily_counts(event_stream(spark, source, files_per_trigger))
    _run(counts.writeStream.outputMode("update"), lambda batch, batch_id: append_changes(batch, table, batch_id), checkpoint)


def merge_metric_arrays(stored: DataFrame | None, changed: DataFrame) -> DataFrame:
    """Arrays of the months touched by ``changed`` (user_id, date,
    site_hits as absolute counts): each changed count written at its
    day-of-month position, every array of the month extended to the month's
    latest day, untouched positions kept."""
    upd = changed.select(
        "user_id",
        F.trunc("date", "month").alias("month_start"),
        F.lit("site_hits").alias("metric_name"),
        F.struct(F.dayofmonth("date").alias("d"), F.col("site_hits").cast("double").alias("v")).alias("e"),
    )
    per_key = upd.groupBy(*ARRAY_KEY).agg(F.map_from_entries(F.collect_list("e")).alias("_upd"))
    touched = upd.groupBy("month_start").agg(F.max(F.col("e.d")).alias("_batch_len"))
    if stored is None:
        base = per_key.withColumn("_old", F.lit(None).cast("array<double>"))
    else:
        old = stored.join(touched.select("month_start"), "month_start", "left_semi").select(
            *ARRAY_KEY, F.col("metric_array").alias("_old")
        )
        base = old.join(per_key, list(ARRAY_KEY), "full")
    lengths = base.groupBy("month_start").agg(F.max(F.size(F.coalesce("_old", F.array().cast("array<double>")))).alias("_old_len"))
    month_len = lengths.join(touched, "month_start", "full").select(
        "month_start", F.greatest(F.coalesce("_old_len", F.lit(0)), F.coalesce("_batch_len", F.lit(0))).alias("_len")
    )
    with_len = base.join(F.broadcast(month_len), "month_start")
    arr = F.transform(
        F.sequence(F.lit(1), F.col("_len")),
        lambda i: F.coalesce(
            F.try_element_at(F.col("_upd"), i), F.try_element_at(F.col("_old"), i), F.lit(0.0)
        ).cast("double"),
    )
    return with_len.select(*ARRAY_KEY, arr.alias("metric_array"))


def stream_metric_arrays(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_trigger: int = 64
) -> None:
    """Keeps the monthly site_hits arrays at ``table`` current: each batch's
    changed daily counts are written into their months' arrays, and only
    the touched month partitions are rewritten."""
    counts = daily_counts(event_stream(spark, source, files_per_trigger))

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The merged months are whole, so they replace the stored ones.
        write_version(merge_metric_arrays(read_version(spark, table), batch), table, ["month_start", "metric_name"])

    _run(counts.writeStream.outputMode("update"), apply, checkpoint)


def _visits_schema(spark: SparkSession) -> T.StructType:
    columns = "user_id decimal(38,0), session_start timestamp_ntz, session_end timestamp_ntz, num_events long, landing_url string"
    return spark.createDataFrame([], columns).schema


def latest_visits(spark: SparkSession, table: str) -> DataFrame:
    """The streamed visits (user_id, session_start, session_end, num_events, landing_url)."""
    return read_merged(spark, table, _visits_schema(spark), merge_visits)


def compact_visits(spark: SparkSession, table: str) -> None:
    """Joins the parts of visits that arrived since the last time with the rest."""
    compact(spark, table, _visits_schema(spark), merge_visits)


def stream_visits(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_trigger: int = 64
) -> None:
    """Keeps the visits at ``table`` current (read them with ``latest_visits``). A
    batch appends the visits among its own events, whatever their time; no state is
    held between batches."""
    events = event_stream(spark, source, files_per_trigger).select("user_id", "event_ts", "url")
    _run(events.writeStream, lambda batch, batch_id: append_changes(event_visits(batch), table, batch_id), checkpoint)
