"""Document fingerprints by I-Match over random lexicon subsets.

The lexicon holds the terms whose inverse document frequency lies in a band:
neither so common that every text has them nor so rare that one edit changes
them. It is cut at random into subsets, some eight times as large as others.
Per subset, a document's distinct terms are sorted and hashed. Texts that
differ in a few terms still agree on most subsets. Built-in SQL functions only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronofold.llm.common import table

# Slots of the lexicon's lookup table.
SLOTS = 1 << 13


def terms_of(text: Column) -> Column:
    """The lower-case runs of letters and digits of a text, in its order. The
    first and the last may be empty."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")


def _slot(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(SLOTS)).cast("int")


def band_lexicon(docs: DataFrame, idf_low: float = 2.0, idf_high: float = 5.3) -> str:
    """Terms whose ln(documents / documents with the term) lies in the band,
    as a lookup table for ``signature``: one line per slot with the terms that
    hash to it, each between spaces.

    Its size is bounded whatever the number of documents: terms that occur in
    at least one of exp(idf_high) documents can't be more than exp(idf_high)
    times the distinct terms of an average document."""
    total = docs.count()
    terms = docs.select(F.explode(F.array_distinct(terms_of(F.col("text")))).alias("term")).where("term <> ''")
    low, high = total * math.exp(-idf_high), total * math.exp(-idf_low)
    band = terms.groupBy("term").count().where(F.col("count").between(low, high))
    slots = [""] * SLOTS
    for row in band.select("term", _slot(F.col("term")).alias("slot")).collect():
        slots[row.slot] = f"{slots[row.slot] or ' '}{row.term} "
    return "\n".join(slots)


def signature(text: Column, lexicon: str) -> Column:
    """The fingerprint as an array of one number per subset that has terms of
    the text: the subset and 24 bits of the hash of its terms. A text without
    a term of the lexicon uses all its terms; one without terms has an empty
    fingerprint."""
    slots = F.split(F.lit(lexicon), "\n", -1)

    def hashes(terms: Column) -> Column:
        known = F.filter(terms, lambda t: F.contains(F.get(slots, _slot(t)), F.concat(F.lit(" "), t, F.lit(" "))))
        used = _let(known, lambda k: F.when(F.size(k) > 0, k).otherwise(F.array_remove(terms, "")))
        return F.array_sort(F.array_distinct(F.transform(used, lambda t: F.xxhash64(t))))

    def subset(term: Column) -> Column:
        """0 to 255. The highest seven bits choose one of 128 pairs of
        subsets, the next three the small or the large one of the pair, so
        that sorted hashes have the terms of a subset side by side."""
        large = (term.bitwiseAND(F.lit(7 << 54)) != 0).cast("int")
        return F.shiftrightunsigned(term, 57) * 2 + large

    def entries(terms: Column) -> Column:
        return _let(F.transform(terms, subset), lambda owner: _let(first_places(owner), lambda at: hashed(terms, owner, at)))

    def first_places(owner: Column) -> Column:
        """Where each subset starts; ``owner`` has the subset of each term."""
        marked = F.transform(owner, lambda s, i: F.when(F.get(owner, i - 1) == s, F.lit(None)).otherwise(i))
        return F.array_compact(marked)

    def hashed(terms: Column, owner: Column, at: Column) -> Column:
        def entry(start: Column, j: Column) -> Column:
            same = F.slice(terms, start + 1, F.coalesce(F.get(at, j + 1), F.size(terms)) - start)
            return F.shiftleft(F.get(owner, start), 24) + F.xxhash64(same).bitwiseAND(F.lit((1 << 24) - 1))

        return F.transform(at, entry)

    return _let(_let(terms_of(text), hashes), entries)


def as_text(signature: Column) -> Column:
    """The fingerprint as text, eight hex digits per subset."""
    return F.concat_ws("", F.transform(signature, lambda e: F.lpad(F.hex(e), 8, "0")))


def _let(value: Column, use) -> Column:
    """use(value), with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal entries in two fingerprints, 0 to 1; 1 if both are empty."""
    common = F.size(F.array_intersect(a, b))
    return F.when(a == b, 1.0).otherwise(common / (F.size(a) + F.size(b) - common))


def with_next(rows: DataFrame, columns: Sequence[str], buckets: int = 10_000) -> DataFrame:
    """Adds ``next_<column>`` from the row that follows by descending doc_id;
    the first row follows the last. Null ids come last; rows with equal ids
    are ordered by a hash of their text.

    The ids are cut into ranges that are ordered on their own. Each range also
    gets a copy of the first row of the next one, of which there are at most
    ``buckets``."""
    span = rows.agg(F.min("doc_id"), F.max("doc_id"), F.count(F.lit(1))).first()
    low, high = span[0] or 0, span[1] or 0
    width = max(1, math.ceil((high - low + 1) / max(1, min(buckets, span[2] // 500))))
    keyed = rows.withColumn(
        "_range", F.floor((F.lit(high) - F.coalesce("doc_id", F.lit(low))) / width).cast("long")
    ).withColumn("_tie", F.xxhash64("text"))
    heads = (
        keyed.groupBy("_range")
        .agg(F.max(F.struct("doc_id", "_tie")).alias("_head"))
        .withColumn("_before", F.lag("_range").over(Window.orderBy("_range")))
        .withColumn("_before", F.coalesce("_before", F.max("_range").over(Window.partitionBy())))
        .select("_before", F.col("_head.doc_id").alias("_id"), F.col("_head._tie").alias("_head_tie"))
    )
    copies = (
        keyed.join(F.broadcast(heads), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_tie") == F.col("_head_tie")))
        .withColumn("_range", F.col("_before"))
        .dropDuplicates(["_range"])
        .select(*keyed.columns, F.lit(1).alias("_copy"))
    )
    order = Window.partitionBy("_range").orderBy("_copy", F.col("doc_id").desc_nulls_last(), F.col("_tie").desc())
    return (
        keyed.withColumn("_copy", F.lit(0))
        .union(copies)
        .select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
        .where("_copy = 0")
        .drop("_range", "_tie", "_copy")
    )


def fingerprinted_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint beside that of an edited copy, whose second
    half is replaced by the beginning of the next document by descending
    doc_id: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited copy and to the next
    document)."""
    docs = table(spark, base, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = band_lexicon(docs)
    signed = docs.withColumn("signature", signature(F.col("text"), lexicon))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = (
        with_next(signed, ["text", "signature"])
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumn(
            "edited",
            F.concat(F.left("text", (F.col("n_chars") - half).cast("int")), F.left("next_text", half)),
        )
        .withColumn("edited_signature", signature(F.col("edited"), lexicon))
    )
    return edited.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("signature")).alias("fingerprint"),
        as_text(F.col("edited_signature")).alias("edited_fingerprint"),
        likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        likeness(F.col("signature"), F.col("next_signature")).alias("near_next"),
    )
