"""Secrets in versioned content, scanned once per distinct content.

Every version of every path is addressed by the SHA-256 of its content (its
blob). A ledger records which blobs were scanned under which version of the
rules, with their findings. A run scans only the pairs of blob and rules
version that the ledger lacks, and joins the findings back to all paths.
Built-in SQL functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofold.llm.common import table
from chronofold.llm.spans import SPAN, count_of, find_spans, in_order, listed, of_kinds

RULES_VERSION = 2
BASE_KINDS = ("assign", "access", "hex")
ASSIGN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
# A run that is too short can't hold a longer one further on, so the least
# length may stand in the pattern.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# Formats of well-known issuers: repository tokens, chat tokens, signed web
# tokens, private keys and credentials within addresses, where the user may be
# missing. Possessive repeats take linear time on runs of any length.
ISSUED = {
    "repo_token": r"\bgh[pousr]_[A-Za-z0-9]{36,}",
    "chat_token": r"\bxox[abprs]-[A-Za-z0-9-]{10,}",
    "web_token": r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}",
    "private_key": r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----",
    "url_password": r"://[^\s:/@]*+:[^\s:/@]++@",
}
_HINTS = {"repo_token": "gh", "chat_token": "xox", "web_token": "eyJ", "private_key": "PRIVATE KEY-----", "url_password": "://"}


def secret_spans(text: Column) -> Column:
    """The secrets of a text as spans by start, then in the order assign,
    access, hex, then the issued formats. Spans of different kinds may
    overlap."""
    always = lambda hit, before, after: F.lit(1.0)
    long_value = lambda hit, before, after: F.when(F.length(F.regexp_extract(hit, ASSIGN, 1)) >= 6, 1.0)
    return in_order(
        [
            find_spans(text, ASSIGN, "assign", 0, long_value),
            find_spans(text, ACCESS, "access", 1, always, text.contains("AKIA")),
            find_spans(text, HEX, "hex", 2, always),
            *[
                find_spans(text, pattern, kind, 3 + i, always, text.contains(_HINTS[kind]))
                for i, (kind, pattern) in enumerate(ISSUED.items())
            ],
        ]
    )


def blob_id(content: Column) -> Column:
    """Address of a content: the 32 bytes of its SHA-256. Null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(content, F.lit("")), 256))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules_version: int = RULES_VERSION) -> DataFrame:
    """New ledger rows (blob, rules_version, found) for the contents in
    ``versions`` (column text) that ``ledger`` lacks under this version of the
    rules. Append them to the ledger. Each distinct content is scanned once,
    whatever the number of paths and versions that hold it."""
    blobs = versions.select(blob_id(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rules_version") == rules_version), "blob", "left_anti")
    return (
        blobs.groupBy("blob")
        .agg(F.first("text").alias("text"))
        .select("blob", F.lit(rules_version).alias("rules_version"), secret_spans(F.col("text")).alias("found"))
    )


def findings_by_path(versions: DataFrame, ledger: DataFrame, rules_version: int = RULES_VERSION) -> DataFrame:
    """The rows of ``versions`` without their text, each with ``found``, the
    secrets of its content. Blobs without findings aren't joined."""
    hits = ledger.where((F.col("rules_version") == rules_version) & (F.size("found") > 0)).select(
        F.col("blob").alias("_blob"), F.col("found").alias("_found")
    )
    paths = versions.withColumn("_key", blob_id(F.col("text"))).drop("text")
    return paths.join(hits, F.col("_key") == F.col("_blob"), "left").select(
        *[F.col(c) for c in versions.columns if c not in ("text", "found")],
        F.coalesce("_found", F.array().cast(SPAN)).alias("found"),
    )


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document, starting from an empty ledger: doc_id, the
    number of spans of the base kinds, a digest of those, and all spans."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    found = findings_by_path(docs, scan_unseen(docs))
    return found.select(
        "doc_id",
        *[count_of(F.col("found"), kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(of_kinds(F.col("found"), BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
