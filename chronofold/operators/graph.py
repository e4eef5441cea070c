"""Property graphs: typed vertices and directed, typed edges, each with a
JSON bag of properties.

Vertices are keyed by (identifier, type) and edges by (subject, subject
type, object, object type, edge type); identifiers are text so one table
holds entities of every type.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronofold.operators.facts import first_per_key
from chronofold.plans.tasks import dealt_by

VERTEX_COLUMNS = ("identifier", "type", "properties")
EDGE_KEY = ("subject_identifier", "subject_type", "object_identifier", "object_type", "edge_type")
EDGE_COLUMNS = EDGE_KEY + ("properties",)


def json_props(cols: Mapping[str, Column | str]) -> Column:
    """A JSON object of the named values, NULLs kept as JSON null."""
    fields = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in cols.items()]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def row_vertices(df: DataFrame, id_col: str | Column, vtype: str, props: Mapping[str, Column | str]) -> DataFrame:
    """One vertex per input row: identifier as text, the type, the property
    values as columns and as a JSON ``properties`` bag."""
    ident = F.col(id_col) if isinstance(id_col, str) else id_col
    cols = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in props.items()]
    return df.select(
        ident.cast("string").alias("identifier"), F.lit(vtype).alias("type"), *cols
    ).withColumn("properties", json_props({k: k for k in props}))


def aggregate_vertices(df: DataFrame, id_col: str, vtype: str, aggs: Mapping[str, Column]) -> DataFrame:
    """One vertex per distinct ``id_col``, its properties aggregated over the
    id's rows (partial aggregation before the shuffle)."""
    grouped = df.groupBy(id_col).agg(*[c.alias(k) for k, c in aggs.items()])
    return row_vertices(grouped, id_col, vtype, {k: k for k in aggs})


def deduped_vertices(
    df: DataFrame, id_col: str, vtype: str, props: Mapping[str, Column | str], order_by: Sequence[Column | str] | None = None
) -> DataFrame:
    """One vertex per id from a feed that repeats ids; the first row in
    ``order_by`` (all columns by default) is kept."""
    return row_vertices(first_per_key(df, [id_col], order_by), id_col, vtype, props)


def _dealt(rows: DataFrame, entity: str, context: str, parts: Mapping) -> DataFrame:
    """Copies each row of a heavy context into the groups (``_low``, ``_high``) in which
    its part meets each part of the context. Other contexts are one part."""
    listed = rows.sparkSession.createDataFrame(
        [(value, int(n)) for value, n in parts.items()], T.StructType([rows.schema[context], T.StructField("_parts", T.IntegerType())])
    )
    n = F.coalesce("_parts", F.lit(1))
    dealt = rows.join(F.broadcast(listed), context, "left").withColumn("_part", F.pmod(F.xxhash64(entity), n).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), n - 1)))
    return dealt.withColumn("_low", F.least("_part", "_other")).withColumn("_high", F.greatest("_part", "_other")).drop("_parts", "_other")


def cooccurrence_edges(
    df: DataFrame,
    entity: str,
    context: str,
    side: str,
    measure: str,
    same_type: str = "shares_team",
    other_type: str = "plays_against",
    entity_type: str = "player",
    order_by: Sequence[Column | str] | None = None,
    hot_contexts: Mapping | Sequence | None = None,
    splits: int = 8,
    tasks: int | None = None,
) -> DataFrame:
    """Edges between entities that share a context (players in a game).

    Rows are first reduced to one per (entity, context), the first in
    ``order_by`` (all columns by default). Each pair within a context gives
    the greater id as subject; the pair is typed ``same_type`` when both
    rows have the same ``side`` and ``other_type`` otherwise. One edge per
    (subject, object, type) over all contexts: ``num_games`` and the sums of
    each side's ``measure`` (NULL when all are NULL).

    The dedupe is partitioned on (entity, context), so a context with a
    large share of the rows is spread over many tasks; both sides of the
    self-join read the same deduplicated rows (one computation, its exchange
    reused). The pairing is an equi-join on the context with a ``>``
    residual, so the work is proportional to the pairs themselves; adaptive
    execution splits a skewed context's join partition across tasks. The
    pair rows are aggregated map-side before the shuffle by pair key.

    ``hot_contexts`` names contexts known to be heavy, with the number of parts to
    split each into (``splits`` if only named). Entities are dealt into parts by a hash,
    and each two parts of a context meet in one group, so a task holds two parts of a
    context at most and every pair is still formed exactly once. The result is the same
    with or without splitting.

    ``tasks`` deals rows, contexts and pairs out to that many tasks each. Pairs outnumber
    the rows they come from, so without it a task's memory depends on how well its rows
    compress. Pairs are then combined behind the shuffle only."""
    dealt = (lambda rows, *keys: rows.repartition(tasks, *keys)) if tasks else (lambda rows, *keys: rows)
    one = first_per_key(dealt(df, entity, context), [entity, context], order_by).select(entity, context, side, measure)
    on = [context]
    if hot_contexts:
        parts = dict(hot_contexts) if isinstance(hot_contexts, Mapping) else dict.fromkeys(hot_contexts, splits)
        one, on = _dealt(one, entity, context, parts), [context, "_low", "_high"]
    one = dealt(one, *on)
    a, b = (
        one.select(*on, *(["_part"] if hot_contexts else []), F.col(entity).alias(p), F.col(side).alias(f"{p}_side"), F.col(measure).alias(f"{p}_m"))
        for p in ("_s", "_o")
    )
    if hot_contexts:
        a, b = a.withColumnRenamed("_part", "_s_part"), b.withColumnRenamed("_part", "_o_part")
    pairs = a.join(b, on).where(F.col("_s") > F.col("_o"))
    if hot_contexts:
        # Two rows of one part meet only in the group of that part with itself.
        pairs = pairs.where((F.col("_low") == F.col("_high")) | (F.col("_s_part") != F.col("_o_part")))
    typed = pairs.withColumn(
        "edge_type", F.when(F.col("_s_side") == F.col("_o_side"), F.lit(same_type)).otherwise(F.lit(other_type))
    )
    agg = dealt(typed, "_s", "_o").groupBy("_s", "_o", "edge_type").agg(
        F.count(F.lit(1)).alias("num_games"),
        F.sum("_s_m").cast("bigint").alias("subject_points"),
        F.sum("_o_m").cast("bigint").alias("object_points"),
    )
    return agg.select(
        F.col("_s").cast("string").alias("subject_identifier"),
        F.lit(entity_type).alias("subject_type"),
        F.col("_o").cast("string").alias("object_identifier"),
        F.lit(entity_type).alias("object_type"),
        "edge_type",
        "num_games",
        "subject_points",
        "object_points",
        json_props({"num_games": "num_games", "subject_points": "subject_points", "object_points": "object_points"}).alias(
            "properties"
        ),
    )


def collapse_edges(edges: DataFrame) -> DataFrame:
    """One edge per (subject, type): the numerically greatest partner and
    the sums of the counts and points over the subject's edges of that type."""
    return edges.groupBy("subject_identifier", "subject_type", "edge_type").agg(
        F.max(F.col("object_identifier").cast("decimal(38,0)")).cast("string").alias("object_identifier"),
        F.max("object_type").alias("object_type"),
        F.sum("num_games").cast("bigint").alias("num_games"),
        F.sum("subject_points").cast("bigint").alias("subject_points"),
        F.sum("object_points").cast("bigint").alias("object_points"),
    )


def membership_edges(
    df: DataFrame, subject: str, subject_type: str, obj: str, object_type: str, edge_type: str, tasks: int | None = None
) -> DataFrame:
    """One edge per distinct (subject, object) pair, empty properties. ``tasks`` deals
    the pairs out to that many tasks first, which pays where few of them repeat."""
    pairs = df.select(subject, obj)
    return (
        (pairs.repartition(tasks, subject, obj) if tasks else pairs)
        .distinct()
        .select(
            F.col(subject).cast("string").alias("subject_identifier"),
            F.lit(subject_type).alias("subject_type"),
            F.col(obj).cast("string").alias("object_identifier"),
            F.lit(object_type).alias("object_type"),
            F.lit(edge_type).alias("edge_type"),
            F.lit("{}").alias("properties"),
        )
    )


def neighbor_report(
    vertices: DataFrame,
    edges: DataFrame,
    object_type: str,
    vertex_props: Sequence[str],
    edge_props: Sequence[str],
) -> DataFrame:
    """One hop along outgoing edges to ``object_type``: each edge joined to
    its subject vertex on (identifier, type), with the named vertex and edge
    properties read out of their JSON bags as text."""
    v = vertices.select(
        F.col("identifier").alias("subject_identifier"),
        F.col("type").alias("subject_type"),
        *[F.get_json_object("properties", f"$.{p}").alias(f"v_{p}") for p in vertex_props],
    )
    e = edges.where(F.col("object_type") == F.lit(object_type)).select(
        "subject_identifier",
        "subject_type",
        "object_identifier",
        "edge_type",
        *[F.get_json_object("properties", f"$.{p}").alias(f"e_{p}") for p in edge_props],
    )
    return e.join(v, ["subject_identifier", "subject_type"])


def integrity_issues(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Edge ends without a vertex of the same (identifier, type), and
    repeated vertex or edge keys: (issue, identifier, type, edge_type).

    Edges are counted per end before the vertices are looked up, so a vertex with very
    many edges is one row there. Both tables are read several times, so store them first."""
    vkeys = vertices.select("identifier", "type").distinct()

    def dangling(end: str) -> DataFrame:
        ends = edges.groupBy(F.col(f"{end}_identifier").alias("identifier"), F.col(f"{end}_type").alias("type"), "edge_type")
        lost = ends.agg(F.count(F.lit(1)).alias("_n")).join(vkeys, ["identifier", "type"], "left_anti")
        # One row per edge.
        return lost.withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int")))).withColumn("issue", F.lit(f"dangling_{end}"))

    subj, obj = dangling("subject"), dangling("object")
    dup_v = (
        vertices.groupBy("identifier", "type")
        .count()
        .where(F.col("count") > 1)
        .select("identifier", "type", F.lit(None).cast("string").alias("edge_type"), F.lit("duplicate_vertex").alias("issue"))
    )
    dup_e = (
        dealt_by(edges.select(*EDGE_KEY), ["subject_identifier", "object_identifier"])
        .groupBy(*EDGE_KEY)
        .count()
        .where(F.col("count") > 1)
        .select(
            F.col("subject_identifier").alias("identifier"),
            F.col("subject_type").alias("type"),
            "edge_type",
            F.lit("duplicate_edge").alias("issue"),
        )
    )
    cols = ["issue", "identifier", "type", "edge_type"]
    return subj.select(*cols).unionByName(obj.select(*cols)).unionByName(dup_v.select(*cols)).unionByName(dup_e.select(*cols))
