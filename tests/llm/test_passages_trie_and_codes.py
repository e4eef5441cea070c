"""Repeated passages, the conversation trie and vector codes against plain Python
versions, on small made-up rows."""

import hashlib
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronofold.llm import common, prefix_trie, repeated_passages, vector_codes

# ---------------------------------------------------------------- passages


def plain_passages(rows, length):
    """(doc_id, words, removed words, kept text) of each row."""
    first = {}
    for doc_id, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = (text or "").encode().split()
        for at in range(len(words) - length + 1):
            first.setdefault(tuple(words[at : at + length]), doc_id)
    out = []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = bytearray(len(words))
        for at in range(len(words) - length + 1):
            if doc_id is not None and first[tuple(words[at : at + length])] < doc_id:
                gone[at : at + length] = b"\1" * length
        out.append((doc_id, len(words), sum(gone), b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode()))
    return sorted(out, key=repr)


def passage_texts():
    rng = np.random.default_rng(5)
    shared = " ".join(f"p{i}" for i in range(60))
    texts = [None, "", " \t\n", "one", shared, f"x {shared}", f"{shared}\n{shared}", shared.replace(" ", "\t"), shared.upper(), "la " * 3000]
    for _ in range(60):
        # Pieces of a few passages between words of the text's own.
        parts = [shared[: int(rng.integers(5, 230))], " ".join(rng.choice(["ü", "漢", "b c", "d"], 30)), "la la " * int(rng.integers(0, 40))]
        texts.append("  ".join(rng.permutation(parts)))
    return texts


@pytest.mark.parametrize("length", [1, 7, 50])
def test_repeated_passages(spark, length):
    rows = [(i, t) for i, t in enumerate(passage_texts())]
    # Repeated rows, one id with two texts, no id, a negative and a very large id.
    rows += [rows[4], (5, "y " + rows[6][1]), (None, rows[4][1]), (None, rows[5][1]), (-3, rows[20][1]), (2**60 + 1, rows[4][1])]
    docs = spark.createDataFrame([(*r, 1, "k") for r in rows], "doc_id long, text string, mark int, key string").repartition(5)
    got = repeated_passages.remove_repeated_passages(docs, length)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == plain_passages(rows, length)


def test_repeated_passages_of_no_documents(spark):
    assert repeated_passages.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_full_sketch_loses_nothing(spark, monkeypatch):
    """With a sketch far too small, all windows go to the exact grouping."""
    sizes = []
    whole = repeated_passages.repeated_sketch
    monkeypatch.setattr(repeated_passages, "repeated_sketch", lambda *a: sizes.append(whole(*a)) or (np.full_like(sizes[-1][0], 255), sizes[-1][1]))
    rows = [(i, t) for i, t in enumerate(passage_texts())]
    got = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 7)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == plain_passages(rows, 7)
    assert 0 < np.unpackbits(sizes[0][0]).mean() < 0.01


# ---------------------------------------------------------------- conversations


def plain_trie(rows):
    conversations = {}
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        conversations.setdefault(conv_id, []).append((role or "", text or ""))
    full = {}
    for c, own in conversations.items():
        head = zlib.crc32(str(c).encode()) % 4
        full[c] = conversations.get(c - c % 20, [])[:head] + own[head:]
    members, children = {}, {}
    for c, turns in full.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        words = len(re.findall(common.WORD, node[-1][1])) if node else 0
        leaves[node] = sum(leaves[n] for n in below) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[n] for n in below)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(full[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(members[node]), len(node), parent, len(members[node]), len(below), leaves[node], saved[node], digest))
    return sorted(out, key=repr)


def talk():
    """Made-up chat turns: shared openings, one very long conversation, missing
    values, gaps in the families."""
    rng = np.random.default_rng(6)
    rows = []
    for c in [*range(0, 130, 3), 1000, 1001]:
        for turn in range(int(rng.integers(1, 7))):
            said = rng.choice(["hello there", "", "what is new", "a b  c"])
            rows.append((c, turn, ("user", "bot")[turn % 2], str(said)))
    rows += [(7, t, "user", f"line {t % 3}") for t in range(2500)]
    return rows + [(61, None, None, "first"), (61, 0, "user", None), (62, -5, "a", "bc"), (64, 1, "ab", "c")]


def test_prefix_trie(spark):
    rows = talk()
    turns = spark.createDataFrame([(*r, 9, 9) for r in rows], "conv_id long, turn long, role string, text string, words int, place int")
    got = prefix_trie.prefix_trie(turns.repartition(6)).collect()
    assert sorted((tuple(r) for r in got), key=repr) == plain_trie(rows)


def test_prefix_trie_hashes_anew_when_fingerprints_meet(spark, monkeypatch):
    seeds, whole = [], prefix_trie.placed_turns

    def placed(conversations, seed):
        seeds.append(seed)
        turns = whole(conversations, seed)
        # The first attempt gives every turn the fingerprint of nothing.
        nothing = F.array(*[F.lit(0).cast("long")] * 3)
        return turns if seed else turns.withColumn("sums", nothing).withColumn("before", nothing)

    monkeypatch.setattr(prefix_trie, "placed_turns", placed)
    rows = [r for r in talk() if r[0] != 7]
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert seeds == [0, 1] and sorted((tuple(r) for r in got), key=repr) == plain_trie(rows)


def test_prefix_trie_of_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(empty).count() == 0


# ---------------------------------------------------------------- vectors


def plain_codes(rows, parts=4, entries=256, rounds=4):
    kept = [
        (i, [math.floor(1024 * float(np.float32(x))) for x in v], label)
        for i, v, label in rows
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    whole = np.array([v for _, v, _ in kept], np.int64).reshape(len(kept), parts, -1)
    order = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, kept[i][0] or 0, kept[i][1]))[:entries]
    books = whole[order].transpose(1, 0, 2).copy()

    def distances(part):
        return ((whole[:, part, None] - books[part][None]) ** 2).sum(axis=2)

    for _ in range(rounds):
        for part in range(parts):
            nearest = distances(part).argmin(axis=1)
            for entry in np.unique(nearest):
                own = whole[nearest == entry, part]
                books[part, entry] = own.sum(axis=0) // len(own)
    found = [distances(part) for part in range(parts)]
    codes = np.stack([f.argmin(axis=1) for f in found], axis=1)
    errors = sum(f.min(axis=1) for f in found)
    coded = [(i, label, "".join(f"{c:02x}" for c in code), int(e)) for (i, _, label), code, e in zip(kept, codes, errors, strict=True)]
    return sorted(coded, key=repr), books


def test_vector_codes(spark):
    rng = np.random.default_rng(7)
    rows = [(int(i), rng.normal(size=8).tolist(), int(i) % 3) for i in rng.permutation(700)]
    rows += [(900 + i, [0.25] * 8, None) for i in range(300)]
    rows += [(5000, None, 1), (5001, [math.nan] + [0.0] * 7, 1), (5002, [math.inf] * 8, 1), (5003, [None] + [1.0] * 7, 1), (3, [-9.0] * 8, 2), (None, [0.5] * 8, 2), rows[0]]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, label int, part string, entry int")
    coded, books = vector_codes.compress_vectors(vectors)
    expected, expected_books = plain_codes(rows)
    assert sorted((tuple(r) for r in coded.collect()), key=repr) == expected
    assert np.array_equal(books, expected_books)


def test_vector_codes_of_few_and_no_vectors(spark):
    kind = "vec_id long, embedding array<float>, label int"
    coded, books = vector_codes.compress_vectors(spark.createDataFrame([(1, [1.0] * 4, 0), (2, [1e30] * 4, 0), (3, [1.0] * 8, 0)], kind))
    assert {r.vec_id: r.code for r in coded.collect()} == {1: "00000000", 2: "01010101"} and books.shape == (4, 2, 1)
    assert vector_codes.compress_vectors(spark.createDataFrame([], kind))[0].count() == 0
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [1.0] * 5, 0)], kind))


def test_members_that_stay_are_not_shuffled(spark):
    rows = [(i % 4, i % 9, i % 2, i % 9 if i % 5 else 4) for i in range(400)]
    tagged = spark.createDataFrame(rows, "position int, entry int, salt int, nearest int").repartition(8, "position", "entry", "salt").persist()
    settled = vector_codes.resettled(tagged, 8).persist()
    assert settled.rdd.getNumPartitions() == 8
    plan = settled.groupBy("position", "entry", "salt").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("InMemoryTableScan")[0]
    assert sorted(tuple(r) for r in settled.select("position", "entry", "salt").collect()) == sorted((p, n, s) for p, _, s, n in rows)


# ---------------------------------------------------------------- helpers


def test_group_values_reach_rows_of_large_and_small_groups(spark):
    rows = spark.createDataFrame([(i, None if i % 3 == 0 else i % 2 or i) for i in range(3000)], "id int, g int")
    groups = rows.groupBy("g").agg(F.count("*").alias("n"), F.sum("id").alias("total"))
    got = common.with_group_values(rows, groups, ["g"], "n").collect()
    sums, counts = {}, {}
    for r in rows.collect():
        sums[r.g], counts[r.g] = sums.get(r.g, 0) + r.id, counts.get(r.g, 0) + 1
    assert len(got) == 3000 and all(r.total == sums[r.g] and r.n == counts[r.g] for r in got)
