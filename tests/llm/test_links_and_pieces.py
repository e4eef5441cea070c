"""Vector links, tool calls and the piece codec, on small made-up rows."""

import numpy as np
import sentencepiece
import os

import pytest

from chronofold.llm import piece_codec, tool_calls, vector_dedup
from chronofold.operators.components import connected_components


def test_vector_links(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((120, 16)).round(3)
    x[60:90] = x[:30] + 0.1 * rng.standard_normal((30, 16)).round(2)
    x[90:100] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(200, None), (201, [0.0] * 16), (202, [None, *[1.0] * 15]), (203, [float("nan")] * 16), (204, [1.0]), (None, x[0].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(table, limit=4).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    assert [got[i].n_links for i in range(120)] == (linked.sum(axis=1) - 1).tolist()
    assert got[95].component_id == 0 and not got[95].kept and got[0].kept
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(200, 205))
    assert len(got) == len(rows) + len(odd) and got[None].component_id is None
    assert vector_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 90), (7, 7), (5, None)], "a long, b long")
    assert {r.node: r.root for r in connected_components(links).collect()} == {**dict.fromkeys(range(41), 0), 90: 90, 91: 90}


TOOLS = """select 'find' as tool, map('query', 'string', 'limit', 'integer') as parameters, array('query') as required"""


def test_tool_calls(spark):
    calls = spark.createDataFrame(
        [
            ("a", None, "find", '{"query": "q", "limit": 2.0}'),
            ("b", "a", "find", '{ "limit" : 1 , "query" : "é" }'),
            ("c", "b", "find", '{"limit": "x", "other": null}'),
            ("d", "e", "find", "[1]"),
            ("e", "d", "none", "{"),
            ("a", None, "find", '{"query": "q", "limit": 2.0}'),
            (None, None, None, None),
        ],
        "call_id string, after string, tool string, arguments string",
    )
    results = spark.createDataFrame([("b", "done"), ("z", None), ("a", "1"), ("a", "2")], "call_id string, content string")
    linked = tool_calls.link_tool_calls(calls, results, spark.sql(TOOLS))
    got = {r.call_id: r for r in linked.collect()}
    assert [got[i].step for i in "abcde"] == [0, 1, 2, None, None]
    assert got["b"].problems == [] and got["b"].record == '{"arguments":{"limit":1,"query":"é"},"id":"b","result":"done","tool":"find"}'
    assert got["c"].problems == ["no result", "missing query", "unknown other", "wrong type limit"]
    assert "calls wait for each other" in got["d"].problems and "unknown tool" in got["e"].problems
    assert "result repeats" in got["a"].problems and got["z"].problems == ["no call"]
    assert linked.count() == 7
    assert tool_calls.link_tool_calls(calls.limit(0), results.limit(0), spark.sql(TOOLS)).count() == 0


# Made-up texts: several scripts, runs of spaces, control characters.
TEXTS = [None, "", " ", "a", "  a   b    ", "x" + " " * 40 + "\n", "Hello, wörld! 12345", "日本語 текст 😀\t\r\n", "ab" * 3000, "\0"]


def test_pieces_equal_the_installed_encoder(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "n_pieces long, text string").withColumnRenamed("n_pieces", "doc_id")
    encoded = piece_codec.encode_texts(docs)
    got = {r.doc_id: r for r in encoded.collect()}
    for i, text in enumerate(TEXTS):
        assert got[i].piece_ids == model.encode(text or "") and got[i].round_trip
    back = {r.doc_id: r.text for r in piece_codec.decode_pieces(encoded).collect()}
    assert back == {i: t or "" for i, t in enumerate(TEXTS)}


def test_vector_links_match_all_pairs(spark):
    """Made-up vectors: clusters around common centers, some close enough to link."""
    rng = np.random.default_rng(3)
    centers = rng.standard_normal((60, 32))
    x = centers[rng.integers(0, 60, 900)] + rng.standard_normal((900, 32)) * rng.uniform(0.05, 0.6, (900, 1))
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.9) & ~np.eye(900, dtype=bool)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in vector_dedup.near_duplicate_vectors(table).collect()}
    found = sum(got.values())
    assert all(got[i] <= near[i].sum() for i in got)
    assert found >= 0.98 * near.sum() > 0


def test_comparisons_grow_slowly_with_the_rows():
    """Unrelated vectors that a vector is compared with: a hundred times the rows give
    few times the comparisons."""
    unrelated = vector_dedup.collision_chance(2**0.5, 2.5)

    def compared(rows: int) -> float:
        buckets = vector_dedup.Buckets().for_rows(rows, 0.9)
        return buckets.tables(0.9) * rows * unrelated**buckets.hashes

    assert compared(100_000) < 6 * compared(1_000)
    assert compared(10**9) < 100 * compared(1_000)


def test_pieces_follow_the_normaliser_of_the_model(spark, tmp_path):
    """A small vocabulary, learnt from made-up lines, that unifies letter forms and
    drops extra spaces."""
    lines = iter(["the first line of the file", "fine lines find their file", "the end of the first file"] * 20)
    file = str(tmp_path / "small.model")
    with open(file, "wb") as writer:
        sentencepiece.SentencePieceTrainer.train(
            sentence_iterator=lines, model_writer=writer, model_type="bpe", vocab_size=300, byte_fallback=True,
            normalization_rule_name="nmt_nfkc", hard_vocab_limit=False, minloglevel=2,
        )
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    texts = ["the ﬁrst  ﬁle ", "ｆｉｎｄ\tthe end", "the file", "", "é▁"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in piece_codec.encode_texts(docs, file).collect()}
    assert [got[i].piece_ids for i in range(5)] == [model.encode(text) for text in texts]
    assert [got[i].round_trip for i in range(5)] == [False, False, True, True, False]


def given_vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def all_paths(codec, word):
    """Every way to write ``word`` in pieces."""
    if not word:
        return [[]]
    starts = [word[:i] for i in range(1, len(word) + 1) if word[:i] in codec.ids]
    return [[piece, *rest] for piece in starts for rest in all_paths(codec, word[len(piece) :])]


def test_one_path_through_a_word_has_a_finite_weight():
    codec = piece_codec.PieceCodec(given_vocabulary())
    for word in ["▁", "▁▁▁▁▁", "▁thanan", "▁unstable", "▁engeente", "▁12,345", "reheon.", "▁été"]:
        finite = [path for path in all_paths(codec, word) if all(map(codec.may_follow, path, path[1:]))]
        assert finite == [codec.shortest_path(word)]


def test_weights_add_along_a_path():
    class Fewest(piece_codec.PieceCodec):
        """Each piece weighs one, so that the path of fewest pieces is the shortest."""

        def _weight(self, left, piece):
            return 1.0

    codec = Fewest(given_vocabulary())
    for word in ["▁unstable", "▁Aneath", "▁Blean", "▁Enchte", "▁Eratin", "▁Hently", "▁Eshare"]:
        assert len(codec.shortest_path(word)) == min(map(len, all_paths(codec, word)))
