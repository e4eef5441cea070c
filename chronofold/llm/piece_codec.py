"""Encoding text to vocabulary pieces and back, as a weighted transducer.

Three machines come from the model file, and every input is composed with them in turn:

1. The model's own normaliser rewrites the text. Among other things it writes spaces as
   the model's space mark and puts one in front.
2. The pieces accept every stretch of that text which the vocabulary knows; a
   character without a piece is spelt in its UTF-8 bytes.
3. A machine whose state is the last piece weighs each step from piece to piece: zero if
   the vocabulary's merges can leave the two side by side, infinite otherwise.

The encoding is the shortest path through the composed machine in the tropical semiring:
weights add along a path, and the least path wins. States are composed when the search
reaches them. The inverse machine turns numbers back into text, and every encoded text
goes through it to see whether it comes back.

The vocabulary ranks its pieces by the order of their merges, so single piece
weights can't state the right answer; the weights of neighbours do, and leave
exactly one finite path.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from math import inf

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from chronofold.llm.common import table

MARK = "▁"
# A Python worker remembers up to twice as many encoded words. When the newer
# half is full, the older one is dropped, so frequent words stay.
REMEMBERED = 200_000
# Longer words are too rare to remember.
_LONG = 64
# Weights of neighbours that a Python worker remembers.
_WEIGHTS = 2_000_000


class _Remembered(dict):
    """Results of ``find`` by key, computed when first asked for."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self._find, self._older = find, {}

    def __missing__(self, key: str) -> bytes:
        found = self._older.pop(key, None)
        if found is None:
            found = self._find(key)
        if len(self) >= REMEMBERED:
            self._older = dict(self)
            self.clear()
        if len(key) <= _LONG:
            self[key] = found
        return found


class PieceCodec:
    """Encoder and decoder of one vocabulary: a SentencePiece model with merges and byte
    fallback, given as the bytes of its file."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        if spec.trainer_spec.model_type != spec.trainer_spec.BPE or not spec.trainer_spec.byte_fallback:
            raise ValueError("the vocabulary must have merges and byte fallback")
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        rows = _pieces(processor)
        self.normalise: Callable[[str], str] = processor.normalize
        self.ids = {piece: i for i, (piece, _, kind) in enumerate(rows) if kind == "piece"}
        self.bytes = {int(piece[3:5], 16): i for i, (piece, _, kind) in enumerate(rows) if kind == "byte"}
        self.output = {piece: array("i", [i]).tobytes() for piece, i in self.ids.items()}
        surface = [
            bytes([int(p[3:5], 16)]) if kind == "byte" else b"" if kind == "control" else p.replace(MARK, " ").encode()
            for p, _, kind in rows
        ]
        self.surface = pa.array(surface, pa.large_binary())
        # Low numbers merge first. Runs of the mark merge last, left to right.
        self.order = {piece: -rows[i][1] for piece, i in self.ids.items() if len(piece) > 1}
        # Finds every piece in a text, in the order in which they end.
        self.pieces = ahocorasick.Automaton()
        for piece in self.ids:
            self.pieces.add_word(piece, (len(piece), piece))
        self.pieces.make_automaton()
        self.letters = {piece for piece in self.ids if len(piece) == 1}
        if not self.letters.issuperset("".join(self.ids)):
            raise ValueError("each character of the vocabulary's pieces must be a piece")
        self.runs = sorted(len(p) for p in self.ids if not p.strip(MARK))
        self._history: dict[str, tuple[list, list]] = {}
        self._weights: dict[str | None, dict[str, float]] = defaultdict(dict)
        self._weighed = 0
        self._words = _Remembered(self._word_ids)
        self._spaced = _Remembered(self._spaced_ids)
        # Where no piece has a mark after another character or joins a line break
        # to anything, words are encoded on their own.
        words = re.compile(f"{MARK}+[^{MARK}\n]*|\n|[^{MARK}\n]+")
        self.apart = all(words.fullmatch(piece) for piece in self.ids)
        self.words = words if self.apart else re.compile("(?s).+")

    def _edges(self, piece: str) -> tuple[list, list]:
        """The pieces that stood at the left and at the right edge while
        ``piece`` was merged from its characters, each with the time at which
        a merge took it up."""
        if piece not in self._history:
            whole = (piece, float("inf"))
            if len(piece) == 1:
                self._history[piece] = ([whole], [whole])
            elif not piece.strip(MARK):
                single = (MARK, self.order[piece])
                self._history[piece] = ([single, whole], [single, whole])
            else:
                # Its last merge is the split whose halves can stand alone.
                cut = next(
                    i for i in range(1, len(piece))
                    if piece[:i] in self.ids and piece[i:] in self.ids and self._built(piece[:i], piece[i:], piece)
                )
                at = self.order[piece]
                left, right = self._edges(piece[:cut])[0], self._edges(piece[cut:])[1]
                self._history[piece] = (
                    [*left[:-1], (left[-1][0], at), whole],
                    [*right[:-1], (right[-1][0], at), whole],
                )
        return self._history[piece]

    def _built(self, left: str, right: str, whole: str) -> bool:
        return self.may_follow(left, right, self.order[whole])

    def may_follow(self, left: str, right: str, until: float = float("inf")) -> bool:
        """True if merging leaves ``left`` and ``right`` side by side, up to the
        time ``until``: no merge across their border comes before the merges
        that built them."""
        if not left.strip(MARK) and not right.strip(MARK):
            # Equal ranks: a run grows from the left as far as it can.
            return max(n for n in self.runs if n <= len(left) + len(right)) == len(left)
        a, b = self._edges(left)[1], self._edges(right)[0]
        i = j = 0
        while True:
            (x, x_end), (y, y_end) = a[i], b[j]
            merge = self.order.get(x + y, float("inf"))
            # At equal times the merge further left comes first.
            if merge < min(x_end, y_end, until) or (merge == y_end < min(x_end, until)):
                return False
            if x_end == y_end == float("inf"):
                return True
            if x_end <= y_end:
                i += 1
            else:
                j += 1

    def _weight(self, left: str | None, piece: str) -> float:
        """The weight of the step from ``left`` to ``piece``."""
        self._weighed += 1
        return 0.0 if left is None or self.may_follow(left, piece) else inf

    def shortest_path(self, word: str) -> list[str]:
        """The pieces along the least path through the composition of ``word`` with the
        pieces and the weights of neighbours; all its characters must be pieces.

        A state is a position and the last piece. Merging gives every beginning of a word
        one encoding, so that one state per position has a finite weight. Pieces come in
        the order of their ends, when the states they start from are settled."""
        weights = self._weights
        # By position, where -1 is the start and also the last element.
        total = [inf] * len(word) + [0.0]
        lefts: list[str | None] = [None] * len(total)
        steps = [weights[None]] * len(total)
        for end, (size, piece) in self.pieces.iter(word):
            start = end - size
            weight = steps[start].get(piece)
            if weight is None:
                weight = steps[start][piece] = self._weight(lefts[start], piece)
            weight += total[start]
            if weight < total[end]:
                total[end], lefts[end], steps[end] = weight, piece, weights[piece]
        path, end = [], len(word) - 1
        while end >= 0:
            path.append(lefts[end])
            end -= len(lefts[end])
        return path[::-1]

    def _word_ids(self, word: str) -> bytes:
        if self._weighed > _WEIGHTS:
            self._weights.clear()
            self._weighed = 0
        if self.letters.issuperset(word):
            return b"".join(map(self.output.__getitem__, self.shortest_path(word)))
        # Characters without a piece take no part in merges.
        runs = ((known, "".join(run)) for known, run in groupby(word, self.letters.__contains__))
        return b"".join(self._word_ids(run) if known else self._byte_ids(run) for known, run in runs)

    def _byte_ids(self, characters: str) -> bytes:
        return array("i", [self.bytes[b] for b in characters.encode()]).tobytes()

    def _normal_ids(self, normal: str) -> bytes:
        return b"".join(map(self._words.__getitem__, self.words.findall(normal)))

    def _spaced_ids(self, word: str) -> bytes:
        """Ids of a mark and the stretch up to the next one, which may hold line breaks."""
        return self._normal_ids(MARK + word) if "\n" in word else self._word_ids(MARK + word)

    def encoded(self, text: str) -> bytes:
        """Piece ids of a whole text as 32-bit numbers.

        Where words are encoded on their own, most normal texts are cut at their marks, and
        each distinct word is searched for once. Runs of marks belong to the word behind them."""
        normal = self.normalise(text)
        if self.apart and normal[:1] == MARK and MARK * 2 not in normal:
            return b"".join(map(self._spaced.__getitem__, normal[1:].split(MARK)))
        return self._normal_ids(normal)

    def encode(self, text: str | None) -> list[int]:
        """Piece ids of a whole text; none for an empty or null text."""
        return array("i", self.encoded(text or "")).tolist()

    def decoded(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of piece ids in UTF-8, each without the space that encoding
        put in front. Null lists give null."""
        parts = pa.ListArray.from_arrays(ids.offsets, self.surface.take(ids.values))
        texts = pc.binary_join(parts, pa.scalar(b"", pa.large_binary()))
        texts = pc.replace_substring_regex(texts, r"\A ", "", max_replacements=1)
        return pc.if_else(ids.is_valid(), texts, None)


def _model(model_file: str | None) -> bytes:
    """A model file; by default the one in the folder TOKENIZER_DIR names."""
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _pieces(model: sentencepiece.SentencePieceProcessor) -> list[tuple[str, float, str]]:
    def kind(i: int) -> str:
        return "byte" if model.is_byte(i) else "control" if model.is_control(i) or model.is_unknown(i) else "piece"

    return [(model.id_to_piece(i), model.get_score(i), kind(i)) for i in range(model.vocab_size())]


def vocabulary(model_file: str | None = None) -> list[tuple[str, float, str]]:
    """(piece, score, kind) rows of a SentencePiece model file in the order of their
    ids; kind is "piece", "byte" or "control"."""
    return _pieces(sentencepiece.SentencePieceProcessor(model_proto=_model(model_file)))


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    """One codec per Python worker, however many batches it gets."""
    return PieceCodec(model)


def encode_texts(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``docs`` with the column text replaced by piece_ids, the encoding of the
    whole text, n_pieces, and round_trip, true if decoding gives the text
    back. Null texts count as empty. round_trip is false where the model's normaliser
    changes more than spaces, and for the text's own marks (U+2581), which decode as spaces."""
    model = _model(model_file)
    made = ("text", "piece_ids", "n_pieces", "round_trip")
    kept = docs.drop(*made)
    names = [*kept.columns, *made[1:]]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            # Results leave in small batches, as the pieces of many long texts
            # take more memory than the texts.
            for part in (batch.slice(start, 256) for start in range(0, len(batch), 256)):
                texts = part.column("text").fill_null("")
                ids = [codec.encoded(text) for text in texts.to_pylist()]
                sizes = np.fromiter(map(len, ids), np.int64) // 4
                pieces = pa.array(np.frombuffer(b"".join(ids), np.int32))
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pieces)
                same = pc.equal(codec.decoded(lists), texts.cast(pa.large_binary()))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists, pa.array(sizes, pa.int32()), same], names)

    schema = T.StructType(list(kept.schema.fields))
    schema.add("piece_ids", T.ArrayType(T.IntegerType()))
    schema.add("n_pieces", T.IntegerType()).add("round_trip", T.BooleanType())
    return docs.select(*[f"`{c}`" for c in kept.columns], "text").mapInArrow(encoded, schema)


def decode_pieces(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """The inverse: piece_ids replaced by text. Null piece_ids give null."""
    model = _model(model_file)

    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        texts = _codec(model).decoded(pa.array(ids, pa.list_(pa.int32())))
        return pd.Series([None if text is None else text.decode("utf-8", "replace") for text in texts.to_pylist()])

    return encoded.withColumn("text", decoded("piece_ids")).drop("piece_ids", "n_pieces", "round_trip")


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """The pieces of every document: doc_id, piece_ids, n_pieces, round_trip."""
    return encode_texts(table(spark, base, "documents").select("doc_id", "text"))
