"""Likelihood of texts under unigram models over words and word pieces.

A word's probability sums over all ways to spell it with the pieces of an
existing vocabulary: its segmentation lattice. Words counted in the training
texts are arcs of their own across the whole lattice. Counts of those are
discounted, and the discount is what the pieces' paths share.

Each common language of the training texts has its own weights. A text's
probability sums over the languages that it may be written in, so that scoring
needs nothing but the text.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofold.llm.common import lower_ascii, stored, table
from chronofold.llm.piece_codec import MARK, vocabulary

# The end of a text as a token; no word contains white space.
END = "\n"
# Words that make up at least this part of all tokens are broadcast when texts
# are scored. There can't be more of them than its inverse.
FREQUENT = 1 / 500_000
# Of the probability that a language keeps for words new to it, the part that
# goes to words seen in any language.
BORROWED = 0.1
# Log weight of what no path reaches.
NEVER = -1e300


def _log_sum(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """log(exp(a) + exp(b)) for finite values, three times as fast as numpy's."""
    high = np.maximum(a, b)
    return high + np.log(1 + np.exp(np.minimum(a, b) - high))


class PieceLattice:
    """All segmentations of many words at a time.

    ``pieces`` come without the mark for spaces. ``logs`` has a row of log
    weights per language; the last two weights of each are those of ending a
    word and of a character outside the vocabulary."""

    def __init__(self, pieces: list[str], logs: np.ndarray):
        self.logs, self.end, self.other = logs, len(pieces), len(pieces) + 1
        nodes = {"": 0}
        for piece in pieces:
            for i in range(1, len(piece) + 1):
                nodes.setdefault(piece[:i], len(nodes))
        step = sorted((nodes[p[:-1]] << 21 | ord(p[-1]), n) for p, n in nodes.items() if p)
        self.steps, self.next = np.array([s for s, _ in step]), np.array([n for _, n in step])
        self.piece = np.full(len(nodes), -1)
        self.piece[[nodes[p] for p in pieces]] = np.arange(len(pieces))

    def arcs(self, chars: np.ndarray, lengths: np.ndarray) -> list[list[tuple]]:
        """Per start position, (rows, end position, pieces, extra log weights)
        of the arcs of each length. ``chars`` has one word per row, padded
        with 0."""
        found = []
        for start in range(chars.shape[1]):
            here, rows, node = [], np.flatnonzero(lengths > start), None
            for end in range(start + 1, chars.shape[1] + 1):
                key = chars[rows, end - 1] + (0 if node is None else node << 21)
                at = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
                known = self.steps[at] == key
                if end == start + 1:
                    # Other characters cost one of 256 values per UTF-8 byte.
                    piece = np.where(known, self.piece[self.next[at]], -1)
                    lost = piece < 0
                    code = chars[rows, start]
                    size = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
                    here.append((rows, end, np.where(lost, self.other, piece), lost * size * -math.log(256)))
                rows, node = rows[known], self.next[at][known]
                if end > start + 1:
                    piece = self.piece[node]
                    full = piece >= 0
                    here.append((rows[full], end, piece[full], 0.0))
                longer = lengths[rows] > end
                rows, node = rows[longer], node[longer]
                if not len(rows):
                    break
            found.append(here)
        return found

    def forward(self, arcs: list[list[tuple]], lengths: np.ndarray, language: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log weights of all paths to each position, and of all whole words,
        each word in its ``language`` (a row of the weights)."""
        reach = np.full((len(lengths), len(arcs) + 1), NEVER)
        reach[:, 0] = 0
        for start, here in enumerate(arcs):
            for rows, end, piece, extra in here:
                onwards = reach[rows, start] + self.logs[language[rows], piece] + extra
                reach[rows, end] = _log_sum(reach[rows, end], onwards)
        return reach, reach[np.arange(len(lengths)), lengths] + self.logs[language, self.end]

    def expected(self, arcs: list[list[tuple]], lengths: np.ndarray, language: np.ndarray) -> np.ndarray:
        """How often each language uses each piece, summed over the words, with
        every segmentation counting by its share of the word's probability."""
        reach, total = self.forward(arcs, lengths, language)
        rest = np.full_like(reach, NEVER)
        rest[np.arange(len(lengths)), lengths] = self.logs[language, self.end]
        width = self.logs.shape[1]
        used, shares = [language * width + self.end], [np.ones(len(lengths))]
        for start in range(len(arcs) - 1, -1, -1):
            for rows, end, piece, extra in arcs[start]:
                onwards = self.logs[language[rows], piece] + extra + rest[rows, end]
                rest[rows, start] = _log_sum(rest[rows, start], onwards)
                used.append(language[rows] * width + piece)
                shares.append(np.exp(reach[rows, start] + onwards - total[rows]))
        return np.bincount(np.concatenate(used), np.concatenate(shares), self.logs.size).reshape(self.logs.shape)


def _by_length(words: np.ndarray, cells: int = 200_000) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(places, character codes, lengths) of words of similar length, a bounded
    number of characters at a time (or one word)."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    while len(order):
        take = max(1, min(len(order), cells // max(1, int(lengths[order[0]]))))
        while take > 1 and take * lengths[order[take - 1]] > 2 * cells:
            take //= 2
        rows, order = order[:take], order[take:]
        width = int(lengths[rows[-1]])
        text = "".join(words[i].ljust(width, "\0") for i in rows)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        yield rows, codes.reshape(take, width), lengths[rows]


@lru_cache(maxsize=2)
def _lattice(model: bytes) -> PieceLattice:
    return PieceLattice(*pickle.loads(model))


def _expected_uses(batches: Iterator[pd.DataFrame], model: bytes) -> Iterator[pd.DataFrame]:
    lattice = _lattice(model)
    uses = np.zeros_like(lattice.logs)
    for rows in batches:
        language = rows["language"].to_numpy(np.int64)
        for at, chars, lengths in _by_length(rows["word"].to_numpy()):
            uses += lattice.expected(lattice.arcs(chars, lengths), lengths, language[at])
    language, piece = np.nonzero(uses)
    yield pd.DataFrame({"language": language, "piece": piece, "uses": uses[language, piece]})


@dataclass(frozen=True)
class WordCounts:
    """What the training tokens of one language add up to: ``tokens``,
    ``distinct`` words, and words seen ``once`` and ``twice``."""

    tokens: int
    distinct: int
    once: int
    twice: int

    @property
    def discount(self) -> float:
        """What is taken off each word's count."""
        return min(0.95, max(0.05, self.once / max(1, self.once + 2 * self.twice)))

    @property
    def spare(self) -> float:
        """The share of the probability that the discounts free."""
        return self.discount * self.distinct / self.tokens if self.tokens else 1.0


def _word_scores(
    batches: Iterator[pd.DataFrame], model: bytes, languages: dict[int, WordCounts]
) -> Iterator[pd.DataFrame]:
    """Replaces the counts c0, c1, ... of each word by log10 probabilities."""
    lattice = _lattice(model)
    everything = max(1, sum(one.tokens for one in languages.values()))
    names = [f"c{k}" for k in languages]
    for rows in batches:
        logs = {k: np.zeros(len(rows)) for k in languages}
        for at, chars, lengths in _by_length(rows["word"].to_numpy()):
            arcs = lattice.arcs(chars, lengths)
            for k in languages:
                logs[k][at] = lattice.forward(arcs, lengths, np.full(len(at), k))[1]
        anywhere = rows[names].sum(axis=1).to_numpy() / everything
        for k, one in languages.items():
            own = np.maximum(rows[f"c{k}"].to_numpy() - one.discount, 0) / max(1, one.tokens)
            with np.errstate(divide="ignore"):
                seen = np.log(own + one.spare * BORROWED * anywhere)
            logs[k] = np.logaddexp(seen, math.log(one.spare * (1 - BORROWED)) + logs[k]) / math.log(10)
        yield rows.drop(columns=names).assign(**{f"log{k}": log for k, log in logs.items()})


def _tokens(text: Column) -> Column:
    words = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.concat(F.array_remove(words, ""), F.array(F.lit(END)))


def fit_pieces(
    words: DataFrame, languages: int = 1, model_file: str | None = None, rounds: int = 3
) -> tuple[list[str], np.ndarray]:
    """The vocabulary's pieces and their log weights in each language, fitted to
    the distinct ``words`` (word, language from 0): new words resemble the many
    rare ones, not the few common ones.

    The weights start from the vocabulary's own order (the n-th piece weighs
    1/n) and are fitted by ``rounds`` of expectation maximisation."""
    rows = [p.replace(MARK, "").lower() for p, _, kind in vocabulary(model_file) if kind == "piece"]
    pieces = list(dict.fromkeys(p for p in rows if p))
    start = 1 / np.arange(10, len(pieces) + 12)
    start[len(pieces) :] = start[: len(pieces)].sum() / 4, start[-1]
    logs = np.tile(np.log(start / start.sum()), (languages, 1))
    for _ in range(rounds):
        model, uses = pickle.dumps((pieces, logs)), np.full(logs.shape, 0.01)
        found = words.select("word", "language").mapInPandas(
            lambda b, m=model: _expected_uses(b, m), "language long, piece long, uses double"
        )
        for row in found.groupBy("language", "piece").agg(F.sum("uses").alias("uses")).collect():
            uses[row.language, row.piece] += row.uses
        logs = np.log(uses / uses.sum(axis=1, keepdims=True))
    return pieces, logs


def common_languages(docs: DataFrame, least: float = 0.05) -> list[str]:
    """The values of ``lang`` that at least this share of the rows has."""
    rows = docs.groupBy("lang").count()
    total = docs.count()
    found = rows.where(F.col("lang").isNotNull() & (F.col("count") >= least * total)).select("lang").collect()
    return sorted(row.lang for row in found)


def score_texts(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Scores every row of ``docs`` (doc_id, text, lang) with a model learnt from
    the rows that aren't held out (a fifth by a checksum of the id).

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 likelihood under smoothed word counts) and
    score (log10 likelihood under the lattice model). A null text counts as
    empty, which is a single end token. ``lang`` is read in training only;
    rare and null languages share one model."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1, F.lit(False))
    names = common_languages(docs.where(~held_out))
    language = F.lit(len(names))
    for k, name in enumerate(names):
        language = F.when(F.col("lang") == name, k).otherwise(language)
    # Equal rows share a key; their sums are divided by their number.
    keyed = docs.select(
        "doc_id",
        "text",
        held_out.alias("held_out"),
        F.xxhash64("text").alias("tie"),
        F.when(~held_out, language).alias("language"),
    )
    tokens = keyed.select("doc_id", "tie", "language", F.explode(_tokens(F.col("text"))).alias("word")).withColumn(
        "word", lower_ascii(F.col("word"))
    )
    models = range(len(names) + 1)
    counts = stored(
        tokens.groupBy("word").agg(
            F.count(F.lit(1)).alias("total"),
            *[F.count_if(F.col("language") == k).alias(f"c{k}") for k in models],
        ).withColumn("c", sum((F.col(f"c{k}") for k in models), F.lit(0))),
        "word-counts",
    )

    def summed(c: str) -> list[Column]:
        return [F.sum(c), F.count_if(F.col(c) > 0), F.count_if(F.col(c) == 1), F.count_if(F.col(c) == 2)]

    sums = counts.agg(F.sum("total"), *summed("c"), *[s for k in models for s in summed(f"c{k}")]).first()
    total, n, v = (x or 0 for x in sums[:3])
    languages = {k: WordCounts(*(x or 0 for x in sums[5 + 4 * k : 9 + 4 * k])) for k in models}
    languages = {k: one for k, one in languages.items() if one.tokens} or {0: languages[0]}
    # A word takes part in fitting the language that uses it most.
    most = F.greatest(*[F.col(f"c{k}") for k in models], F.lit(0))
    main = F.array_position(F.array(*[F.col(f"c{k}") for k in models]), most) - 1
    fitted = counts.where((F.col("c") > 0) & (F.col("word") != END)).select("word", main.alias("language"))
    model = pickle.dumps(fit_pieces(fitted, len(models), model_file))
    logs = [f"log{k}" for k in languages]
    words = stored(
        counts.select(
            "word",
            "total",
            (F.col("c") > 0).cast("long").alias("known"),
            F.log10((F.col("c") + 0.5) / (n + 0.5 * (v + 1))).alias("base"),
            *[f"c{k}" for k in languages],
        ).mapInPandas(
            lambda b: _word_scores(b, model, languages),
            "word string, total long, known long, base double, " + ", ".join(f"{c} double" for c in logs),
        ),
        "word-scores",
    )
    common = F.col("total") >= total * FREQUENT
    frequent = F.broadcast(words.where(common).drop("total"))
    values = ["known", "base", *logs]
    key = ["doc_id", "tie"]
    sums_of = [F.sum(c).alias(c) for c in values]
    by_frequent = tokens.join(frequent, "word").groupBy(*key).agg(F.count(F.lit(1)).alias("n_tokens"), *sums_of)
    by_rare = (
        tokens.select(*key, "word")
        .join(frequent, "word", "left_anti")
        .join(words.where(~common), "word")
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n_tokens"), *sums_of)
    )
    scores = by_frequent.union(by_rare).groupBy(*key).agg(F.sum("n_tokens").alias("n_tokens"), *sums_of)
    copies = keyed.groupBy(*key, "held_out").agg(F.count(F.lit(1)).alias("copies"))
    joined = copies.withColumnsRenamed({"doc_id": "_id", "tie": "_tie"}).join(
        scores, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_tie") == F.col("tie"))
    )
    # The languages weigh as many tokens as they have in training.
    in_each = F.array(
        *[
            F.col(f"log{k}") / F.col("copies") + math.log10(max(1, one.tokens) / max(1, n))
            for k, one in languages.items()
        ]
    )
    likeliest = F.array_max("in_each")
    return (
        joined.withColumn("in_each", in_each)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select(
            "doc_id",
            "held_out",
            (F.col("n_tokens") / F.col("copies")).cast("long").alias("n_tokens"),
            (F.col("known") / F.col("copies")).cast("long").alias("n_known"),
            F.lit(n).cast("long").alias("train_tokens"),
            (F.col("base") / F.col("copies")).alias("base_score"),
            (
                likeliest
                + F.log10(F.aggregate("in_each", F.lit(0.0), lambda s, x: s + F.pow(F.lit(10.0), x - likeliest)))
            ).alias("score"),
        )
    )


def document_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """The likelihood of every document; see ``score_texts``."""
    return score_texts(table(spark, base, "documents"))
