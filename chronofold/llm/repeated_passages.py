"""Removes passages that an earlier document already has.

A window is a run of consecutive words of one document, 50 by default. Words that
lie in a window which also starts in a document with a smaller id are removed,
so every passage stays where it occurs first.

Two passes over the texts keep the exchanged data small:

1. Every task counts its windows in a count-min sketch, and the sketches are
   merged. Only "more than once" matters, so counters stop at two. Windows are
   counted by their anchor, the word run of half a window with the smallest hash
   inside it. Equal windows have equal anchors, so the sketch never
   underestimates how often a window occurs.
2. Windows that the sketch holds for repeated are grouped exactly, by 128 bits of
   hash. Before the shuffle, a batch of documents keeps one row per window: the
   one of its first document. A passage that a third of all documents share thus
   takes one row a batch.

The sketch grows with the texts up to a bound. Texts beyond that make it let more
windows through to the exact grouping, never fewer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chronofold.llm.common import table

WINDOW = 50
# Bytes of text hashed at a time: the arrays of one step then fit the CPU's cache.
_STEP = 1 << 18
# Cells of the sketch that one merged row covers.
_SLICE = 1 << 20
_SEPARATORS = np.zeros(256, bool)
_SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True
_SEEDS = np.random.default_rng(50).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTERS = np.random.default_rng(51).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    """``x`` with every bit spread over all others, in place."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class _Powers:
    """Powers of the hash base and of its inverse, kept as far as needed."""

    up = down = np.ones(0, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * _STEP)
            cls.up = np.cumprod(np.full(size, _BASE, np.uint64))
            cls.down = np.cumprod(np.full(size, pow(_BASE, -1, 1 << 64), np.uint64))
        return cls.up[:n], cls.down[:n]


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For texts laid end to end in the bytes ``data``, each ending before its
    place in ``ends``: a hash of every word, and how many words each text has."""
    inside = ~_SEPARATORS[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    border = ends[(ends > 0) & (ends < len(data))]
    begins[border] = inside[border]
    stops[border - 1] = inside[border - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(stops)
    up, down = _Powers.upto(len(data))
    sums = np.cumsum(_LETTERS[data] * up)
    hashes = (sums[last] - sums[first] + _LETTERS[data[first]] * up[first]) * down[first]
    hashes += (last - first).astype(np.uint64)
    return _mixed(hashes), np.diff(np.searchsorted(first, ends), prepend=0)


def _joined(left: np.ndarray, right: np.ndarray, seed: int) -> np.ndarray:
    """Hashes of two neighbouring word runs as one hash of both."""
    return _mixed(left * _SEEDS[seed] + (right ^ _SEEDS[seed + 1]) * _SEEDS[seed + 2])


def run_hashes(words: np.ndarray, length: int, seed: int) -> np.ndarray:
    """A hash of each run of ``length`` words, built from runs of 1, 2, 4, ...
    words."""
    total = len(words) - length + 1
    if total <= 0:
        return np.zeros(0, np.uint64)
    power, size, out, done = words, 1, None, 0
    while True:
        if length & size:
            part = power[done : done + total]
            out = part.copy() if out is None else _joined(out, part, seed + 3)
            done += size
        if done == length:
            return out
        power = _joined(power[:-size], power[size:], seed)
        size *= 2


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _steps(texts: pa.BinaryArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of neighbouring texts of about ``_STEP`` bytes: the first one's
    place, the bytes, and where each text ends in them."""
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + _STEP, "right")) - 1)
        yield low, data[offsets[low] : offsets[high]], offsets[low + 1 : high + 1] - offsets[low]
        low = high


def _windows(texts: pa.BinaryArray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per step: word hashes, each window's text and first word in that text,
    and its anchor. Windows are numbered by their first word in the step."""
    half = (length + 1) // 2
    for low, data, ends in _steps(texts):
        if not len(data):
            continue
        words, counts = word_hashes(data, ends)
        if len(words) < length:
            continue
        total = len(words) - length + 1
        text = np.repeat(np.arange(len(counts)), counts)
        whole = np.flatnonzero(text[:total] == text[length - 1 :])
        first = np.cumsum(counts) - counts
        anchors = _least(run_hashes(words, half, 0), length - half + 1)
        yield words, whole, np.stack([text[whole] + low, whole - first[text[whole]]]), anchors[whole]


def _cells(anchors: np.ndarray, bits: int) -> np.ndarray:
    """The two sketch cells of each anchor, one in either row of the sketch."""
    low = anchors & np.uint64((1 << bits) - 1)
    high = (anchors * _SEEDS[60]) >> np.uint64(64 - bits)
    return np.stack([low, high + np.uint64(1 << bits)])


def _sketch(batches: Iterator[pa.RecordBatch], length: int, bits: int) -> Iterator[pa.RecordBatch]:
    """One task's sketch: per slice of cells, those counted once and, listed
    twice, those counted more often."""
    found = [np.zeros(0, np.uint32)]
    for batch in batches:
        for _, whole, _, anchors in _windows(batch.column(0), length):
            # A run of windows with one anchor counts it once.
            new = np.ones(len(whole), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (whole[1:] != whole[:-1] + 1)
            found.append(_cells(anchors[new], bits).ravel().astype(np.uint32))
    cells, times = np.unique(np.concatenate(found), return_counts=True)
    cells = np.repeat(cells, np.minimum(times, 2))
    slices, starts = np.unique(cells // _SLICE, return_index=True)
    lists = [part.astype("<u4").tobytes() for part in np.split(cells % _SLICE, starts[1:])] if len(cells) else []
    yield pa.RecordBatch.from_pydict({"slice": pa.array(slices, pa.int32()), "cells": pa.array(lists, pa.binary())})


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the sketches of all tasks, slice after slice. Returns a bit per
    cell: whether it was counted more than once."""
    current, counts = None, None

    def bits() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {"slice": pa.array([current], pa.int32()), "cells": pa.array([np.packbits(counts > 1).tobytes()], pa.binary())}
        )

    for batch in batches:
        for number, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if number != current:
                if current is not None:
                    yield bits()
                current, counts = number, np.zeros(_SLICE, np.uint8)
            counts = np.minimum(counts + np.bincount(np.frombuffer(cells, "<u4"), minlength=_SLICE), 2).astype(np.uint8)
    if current is not None:
        yield bits()


def repeated_sketch(texts: DataFrame, length: int, max_bits: int) -> tuple[np.ndarray, int]:
    """The merged sketch over the column ``body`` of ``texts``, as one bit per
    cell, and the exponent of its width. It has about four cells in each of its
    two rows for every anchor, up to 2**``max_bits`` a row."""
    size = texts.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    bits = min(max(20, (size // 20).bit_length()), max_bits)
    parts = texts.select("body").mapInArrow(lambda it: _sketch(it, length, bits), "slice int, cells binary")
    merged = (
        parts.repartition("slice").sortWithinPartitions("slice").mapInArrow(_merge, "slice int, cells binary").collect()
    )
    out = np.zeros((2 << bits) // 8, np.uint8)
    for row in merged:
        start = row["slice"] * (_SLICE // 8)
        out[start : start + _SLICE // 8] = np.frombuffer(row["cells"], np.uint8)
    return out, bits


_FOUND = "id long, mark long, key long, check long, at binary, spans binary"


def _candidates(
    batches: Iterator[pa.RecordBatch], length: int, sketch: Broadcast, bits: int
) -> Iterator[pa.RecordBatch]:
    """Windows that the sketch holds for repeated.

    Rows with a ``key`` are open: the first document of the batch with that
    window, and where the window starts in it. The others list windows known to
    be repeated, as an earlier document of the batch has them: ``spans`` holds
    the first and last start of each run."""
    for batch in batches:
        ids, marks = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False)
        keys, checks, places = [], [], []
        for words, whole, place, anchors in _windows(batch.column(2), length):
            cells = _cells(anchors, bits)
            seen = (sketch.value[cells >> np.uint64(3)] >> (np.uint64(7) - (cells & np.uint64(7))).astype(np.uint8)) & 1
            likely = (seen[0] & seen[1]).astype(bool)
            if likely.any():
                keys.append(run_hashes(words, length, 10)[whole[likely]])
                checks.append(run_hashes(words, length, 20)[whole[likely]])
                places.append(place[:, likely])
        if not keys:
            continue
        key, check = np.concatenate(keys).view(np.int64), np.concatenate(checks).view(np.int64)
        text, at = np.concatenate(places, axis=1)
        order = np.lexsort((at, text, ids[text], check, key))
        key, check, text, at = key[order], check[order], text[order], at[order].astype("<i4")
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (check[1:] != check[:-1])
        least = ids[text[np.flatnonzero(new)]][np.cumsum(new) - 1]
        first = ids[text] == least
        yield from _open_rows(ids, marks, key[first], check[first], text[first], at[first])
        yield from _known_rows(ids, marks, text[~first], at[~first])


def _blobs(values: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """``values`` cut before each of ``starts``, every piece as bytes."""
    offsets = (np.r_[starts, len(values)] * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _open_rows(ids, marks, key, check, text, at) -> Iterator[pa.RecordBatch]:
    if not len(key):
        return
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (check[1:] != check[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(new)
    columns = [ids[text[starts]], marks[text[starts]], key[starts], check[starts]]
    yield pa.RecordBatch.from_arrays(
        [*map(pa.array, columns), _blobs(np.ascontiguousarray(at), starts), pa.nulls(len(starts), pa.binary())],
        ["id", "mark", "key", "check", "at", "spans"],
    )


def _known_rows(ids, marks, text, at) -> Iterator[pa.RecordBatch]:
    if not len(text):
        return
    order = np.lexsort((at, text))
    text, at = text[order], at[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (at[1:] > at[:-1] + 1)
    run = np.flatnonzero(new)
    spans = np.stack([at[run], at[np.r_[run[1:], len(at)] - 1]], axis=1)
    owner = text[run]
    starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    nothing = pa.nulls(len(starts), pa.int64())
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(ids[owner[starts]]), pa.array(marks[owner[starts]]), nothing, nothing,
            pa.nulls(len(starts), pa.binary()), _blobs(np.ascontiguousarray(spans).ravel(), 2 * starts),
        ],
        ["id", "mark", "key", "check", "at", "spans"],
    )


def _kept(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Every text without the words of its repeated windows."""
    for batch in batches:
        rows = []
        for text, at, spans in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
            words = text.split()  # of bytes: at space, tab, newline, vertical tab, form feed and carriage return
            edge = np.zeros(len(words) + 1, np.int64)
            if at:
                starts = np.frombuffer(b"".join(at), "<i4")
                np.add.at(edge, starts, 1)
                np.add.at(edge, starts + length, -1)
            if spans:
                runs = np.frombuffer(b"".join(spans), "<i4").reshape(-1, 2)
                np.add.at(edge, runs[:, 0], 1)
                np.add.at(edge, runs[:, 1] + length, -1)
            kept = words
            if at or spans:
                kept = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        n_words, n_removed, texts = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(texts, pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeated_passages(docs: DataFrame, length: int = WINDOW, max_sketch_bits: int = 30) -> DataFrame:
    """Per document of ``docs`` (doc_id long, text string): ``n_words``,
    ``n_removed`` and ``kept_text``, the words left, joined by one space.

    Words are runs of anything but space, tab, newline, vertical tab, form feed and
    carriage return, compared exactly. A null text has no words. A text shorter
    than ``length`` words keeps all of them. Documents with the same id don't
    remove each other's words; repeated rows give repeated, equal results. A
    document without an id comes neither before nor after another: it keeps its
    words and removes none. Other columns of ``docs`` are ignored.

    The sketch takes at most 2**(``max_sketch_bits`` - 2) bytes; it is the only
    data sent to every task."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    texts = texts.withColumn("mark", F.xxhash64("body"))
    with_id = texts.where(F.col("doc_id").isNotNull())
    sketch, bits = repeated_sketch(with_id, length, max_sketch_bits)
    shared = spark.sparkContext.broadcast(sketch)
    found = with_id.select("doc_id", "mark", "body").mapInArrow(
        lambda it: _candidates(it, length, shared, bits), _FOUND
    )
    # Known runs go straight through: their keys are null, and each document has
    # its own group, so that none grows large.
    group = Window.partitionBy("key", "check", F.when(F.col("key").isNull(), F.xxhash64("id", "mark")))
    repeated = found.withColumn("least", F.min("id").over(group)).where("key is null or id > least")
    removed = repeated.groupBy("id", "mark").agg(F.collect_list("at").alias("at"), F.collect_list("spans").alias("spans"))
    joined = texts.join(removed.withColumnRenamed("id", "doc_id"), ["doc_id", "mark"], "left")
    return joined.select("doc_id", "body", "at", "spans").mapInArrow(
        lambda it: _kept(it, length), "doc_id long, n_words long, n_removed long, kept_text string"
    )


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document an earlier one already has in a passage of
    50 words or more, with a digest of the words left."""
    kept = remove_repeated_passages(table(spark, base, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
