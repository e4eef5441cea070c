"""Web-log jobs on who visits and how far they get: the sign-up funnel, and accounts
and devices put together to visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofold.jobs.activity import READABLE_EVENTS_CTE
from chronofold.jobs.common import user_events, web_events
from chronofold.operators.components import connected_components
from chronofold.operators.visits import funnel
from chronofold.session import workspace

FUNNEL_PAGES = ("/pricing", "/signup", "/login")

SIGNUP_FUNNEL_SQL = (
    "WITH"
    + READABLE_EVENTS_CTE
    + """,
pages AS (
    SELECT user_id, ts, split_part(url, '?', 1) AS page FROM readable WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
s1 AS (SELECT user_id, min(ts) AS t1 FROM pages WHERE page = '/pricing' GROUP BY user_id),
s2 AS (SELECT user_id, t1, (SELECT min(ts) FROM pages p WHERE p.user_id = s1.user_id AND page = '/signup' AND ts > t1) AS t2 FROM s1),
s3 AS (SELECT user_id, t1, t2, (SELECT min(ts) FROM pages p WHERE p.user_id = s2.user_id AND page = '/login' AND ts > t2) AS t3 FROM s2)
SELECT CAST(t1 AS DATE) AS date, count(*) AS pricing_users, count(t2) AS signup_users, count(t3) AS login_users
FROM s3 GROUP BY 1
"""
)


def signup_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per day, the users who saw the pricing page for the first time, and how many
    of them later reached sign-up and then login, on whatever day."""
    events = user_events(spark, base).select("user_id", "event_ts", F.substring_index("url", "?", 1).alias("page"))
    reached = funnel(events, "user_id", "event_ts", [F.col("page") == page for page in FUNNEL_PAGES])
    return reached.groupBy(F.to_date("step_1").alias("date")).agg(
        F.count("step_1").alias("pricing_users"), F.count("step_2").alias("signup_users"), F.count("step_3").alias("login_users")
    )


def link_visitors(log: DataFrame, path: str) -> DataFrame:
    """Stores at ``path`` which visitor each account and device of ``log`` belongs to
    (node, user_id or device_id, visitor_id) and returns one row per visitor.

    Accounts and devices that a request names together belong to one visitor, over
    any number of steps. Requests are first counted per pair of ids, so a busy
    account costs one row per device."""
    spark = log.sparkSession
    pairs = log.where("user_id IS NOT NULL OR device_id IS NOT NULL").groupBy("user_id", "device_id").agg(F.count(F.lit(1)).alias("n"))
    pairs.write.parquet(f"{path}/pairs")
    pairs = spark.read.schema(pairs.schema).parquet(f"{path}/pairs").select(
        "*",
        F.concat(F.lit("account-"), F.col("user_id").cast("string")).alias("account"),
        F.concat(F.lit("device-"), F.col("device_id").cast("string")).alias("device"),
    )
    nodes = pairs.where("account IS NOT NULL").select(F.col("account").alias("node"), "user_id", F.lit(None).cast("long").alias("device_id")).union(
        pairs.where("device IS NOT NULL").select("device", F.lit(None).cast("decimal(38,0)"), "device_id")
    ).distinct()
    roots = connected_components(pairs.where("account IS NOT NULL AND device IS NOT NULL").select(F.col("account").alias("a"), F.col("device").alias("b")))
    members = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    visitors = members.groupBy("root").agg(
        F.coalesce(F.min("user_id").cast("string"), F.concat(F.lit("device-"), F.min("device_id").cast("string"))).alias("visitor_id"),
        F.count("user_id").alias("num_accounts"), F.count("device_id").alias("num_devices"),
    )
    members.join(visitors, "root").select("node", "user_id", "device_id", "visitor_id", "num_accounts", "num_devices").write.parquet(f"{path}/members")
    stored = spark.read.parquet(f"{path}/members")
    requests = pairs.groupBy(F.coalesce("account", "device").alias("node")).agg(
        F.sum("n").alias("num_events"), F.sum(F.when(F.col("user_id").isNull(), F.col("n")).otherwise(0)).alias("anonymous_events")
    )
    # A device that is only ever seen with an account has no requests of its own here.
    return stored.join(requests, "node", "left").groupBy("visitor_id").agg(
        F.first("num_accounts").alias("num_accounts"), F.first("num_devices").alias("num_devices"),
        F.coalesce(F.sum("num_events"), F.lit(0)).alias("num_events"),
        F.coalesce(F.sum("anonymous_events"), F.lit(0)).alias("anonymous_events"),
    )


def visitor_identity(spark: SparkSession, base: str) -> DataFrame:
    """Visitors of the web site with their accounts, devices and requests, the
    anonymous ones of their devices included."""
    log = web_events(spark, base).select("user_id", "device_id")
    return link_visitors(log, workspace(spark, "visitor_identity"))
