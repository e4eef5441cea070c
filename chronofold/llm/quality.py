"""A text quality classifier learnt from trusted positives and unlabelled text.

Learning uses the non-negative risk of positive-unlabelled learning: with the
share of good texts p (the class prior), the risk of the unseen negatives is the
risk of unlabelled texts taken as negative, minus p times that of the positives,
and never below zero. The model is a small neural network over shape features
of the whole text: it never sees its id, source, language or labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronofold.llm.common import stored, table

_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
_CLASSES = np.zeros(256, np.int64)
for _code, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b" ", b"\n"), 1):
    _CLASSES[list(_chars)] = _code
_CLASSES[128:] = 7
FEATURES = 18


def text_features(text: str | None) -> np.ndarray:
    """Shape of a whole text: shares of character classes, word lengths,
    repetition and line lengths. A null text counts as empty."""
    raw = (text or "").encode()
    classes = np.bincount(_CLASSES[np.frombuffer(raw, np.uint8)], minlength=8) / max(1, len(raw))
    words = _WORDS.findall(text or "")
    distinct = len(set(words))
    twice = sum(map(str.__eq__, words, words[1:]))
    lengths = np.fromiter(map(len, words), np.int64) if words else np.zeros(1)
    lines = (text or "").split("\n")
    n = max(1, len(words))
    starts = sum(map(str.isupper, (w[0] for w in words)))
    return np.array(
        [
            *classes,
            np.log1p(len(words)),
            lengths.mean() / 10,
            min(lengths.std() / 10, 5),
            np.log1p(lengths.max()) / 5,
            distinct / n,
            distinct / n**0.8,
            twice / n,
            starts / n,
            np.log1p(len(raw) / len(lines)) / 5,
            len(set(lines)) / len(lines),
        ],
        np.float32,
    )


@dataclass(frozen=True)
class Model:
    """A network with one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.hidden + self.hidden_bias) @ self.out + self.out_bias


def untrained(good: np.ndarray, unlabelled: np.ndarray, units: int = 24, seed: int = 3) -> Model:
    """A network with random weights, scaled to the features given."""
    rng = np.random.default_rng(seed)
    both = np.concatenate([good, unlabelled]).astype(np.float64)
    hidden = rng.standard_normal((both.shape[1], units)) / np.sqrt(both.shape[1])
    return Model(both.mean(axis=0), both.std(axis=0) + 1e-3, hidden, np.zeros(units), rng.standard_normal(units) / np.sqrt(units), 0.0)


def fit_positive_unlabelled(
    start: Model, good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 4000, rate: float = 0.01, seed: int = 3
) -> Model:
    """Minimises the non-negative risk with the logistic loss by Adam, from the
    weights of ``start``. Where the estimated risk of the negatives falls below
    zero, a step goes the other way on that part, which undoes overfitting."""
    rng = np.random.default_rng(seed)
    mean, scale = start.mean, start.scale
    good, unlabelled = (good - mean) / scale, (unlabelled - mean) / scale
    weights = [start.hidden.copy(), start.hidden_bias.copy(), start.out.copy(), np.array([start.out_bias])]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        g = good[rng.integers(0, len(good), 512)]
        u = unlabelled[rng.integers(0, len(unlabelled), 1024)]
        x = np.concatenate([g, u])
        h = np.tanh(x @ weights[0] + weights[1])
        m = h @ weights[2] + weights[3]
        chance = 1 / (1 + np.exp(-np.clip(m, -30, 30)))
        loss_as_bad = np.logaddexp(0, m)
        bad_risk = loss_as_bad[512:].mean() - prior * loss_as_bad[:512].mean()
        # Slopes by margin of: positives as good, and the risk of the negatives.
        slope = np.concatenate([-prior * chance[:512] / 512, chance[512:] / 1024])
        if bad_risk < 0:
            slope = -slope
        else:
            slope[:512] += prior * (chance[:512] - 1) / 512
        back = slope[:, None] * weights[2] * (1 - h * h)
        slopes = [x.T @ back, back.sum(axis=0), h.T @ slope, np.array([slope.sum()])]
        pace = rate * 0.5 * (1 + np.cos(np.pi * step / steps))
        for w, s, a, b in zip(weights, slopes, first, second, strict=True):
            s = s + 1e-4 * w
            a += 0.1 * (s - a)
            b += 0.001 * (s * s - b)
            w -= pace * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    return Model(mean, scale, weights[0], weights[1], weights[2], float(weights[3][0]))


# Shares of the positives that the thresholds for the class prior cut off.
CUT_OFF = np.linspace(0.01, 0.5, 50)


def estimate_prior(above: np.ndarray) -> float:
    """Share of good texts among all, from any scores that rank good texts high.
    Above a threshold that keeps a known part of the positives lie at least as many
    texts as the good ones make up there. ``above`` has the share of texts above the
    thresholds that cut off ``CUT_OFF`` of the positives; the least such share is the
    estimate. Chance makes it rather too low than too high, which does less harm."""
    return float(np.clip(np.min(above / (1 - CUT_OFF)), 0.01, 0.99))


@F.arrow_udf(T.ArrayType(T.FloatType()))
def _features(text: pa.Array) -> pa.Array:
    found = np.stack([text_features(t) for t in text.to_pylist()]) if len(text) else np.zeros((0, FEATURES), np.float32)
    return pa.ListArray.from_arrays(np.arange(len(text) + 1, dtype=np.int32) * FEATURES, found.ravel())


def _margins(model: Model) -> Column:
    """The model's margin of each row's features."""

    @F.arrow_udf("double")
    def margin(features: pa.Array) -> pa.Array:
        return pa.array(model.margin(_matrix(features)))

    return margin("features")


def _matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES).astype(np.float64)


def _drawn(rows: DataFrame, total: int, sample: int) -> np.ndarray:
    """Features of at most ``sample`` of the ``total`` rows, those with the least
    hashes. Most rows are filtered out first, so the driver gets little more than
    one sample however many tasks there are."""
    draw = F.pmod(F.xxhash64("doc_id", "text_hash", F.lit(5)), F.lit(1 << 40))
    few = min(1.0, (sample + 5 * sample**0.5) / max(1, total))
    chosen = rows.select("features", draw.alias("draw")).where(F.col("draw") <= int(few * (1 << 40)))
    found = sorted(chosen.collect(), key=lambda r: (r.draw, r.features))[:sample]
    return np.array([r.features for r in found], np.float32).reshape(-1, FEATURES)


def fit_on_all(start: Model, good: np.ndarray, texts: DataFrame, prior: float) -> Model:
    """Goes on fitting with every row of ``texts`` as unlabelled. Each task fits
    its own rows, batch after batch, and the weights are averaged by rows."""

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, rows = start, 0
        for batch in batches:
            if len(batch):
                steps = -(-len(batch) // 1024)
                model = fit_positive_unlabelled(model, good, _matrix(batch.column(0)), prior, steps, 0.001, rows)
                rows += len(batch)
        if rows:
            weights = np.concatenate([model.hidden.ravel(), model.hidden_bias, model.out, [model.out_bias]])
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(weights)), "weight": weights * rows, "rows": np.full(len(weights), rows)})

    parts = texts.select("features").mapInArrow(fitted, "place long, weight double, rows long")
    mean = parts.groupBy("place").agg((F.sum("weight") / F.sum("rows")).alias("w")).orderBy("place").collect()
    if not mean:
        return start
    flat, units = np.array([r.w for r in mean]), len(start.out)
    hidden, bias, out, last = np.split(flat, np.cumsum([start.hidden.size, units, units]))
    return replace(start, hidden=hidden.reshape(start.hidden.shape), hidden_bias=bias, out=out, out_bias=float(last[0]))


def learn_quality(good: DataFrame, texts: DataFrame, prior: float | None, sample: int) -> Model | None:
    """A model from the features of good texts and of all texts, whose labels are
    not looked at. None if either is missing.

    Without a class ``prior``, a first fit with a rough one ranks the texts well
    enough to estimate it from all of them."""
    n_good, n_texts = good.count(), texts.count()
    if not n_good or not n_texts:
        return None
    positives, some = _drawn(good, n_good, sample), _drawn(texts, n_texts, sample)
    if prior is None:
        first = fit_positive_unlabelled(untrained(positives, some), positives, some, 0.5)
        cuts = np.quantile(first.margin(positives), CUT_OFF)
        margins = texts.select(_margins(first).alias("m"))
        above = margins.agg(*[F.avg((F.col("m") >= float(c)).cast("double")).alias(f"a{i}") for i, c in enumerate(cuts)]).first()
        prior = estimate_prior(np.array(above))
    return fit_on_all(fit_positive_unlabelled(untrained(positives, some), positives, some, prior), positives, texts, prior)


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> DataFrame:
    """Scores every row of ``docs`` (doc_id, text) by the quality that
    ``labels`` (doc_id, quality) marks.

    Returns doc_id, held_out, score, predicted and text_hash. Held-out rows, a third
    by a checksum of the id, are never learnt from; rows without an id are. Good
    texts of the others are the trusted positives, of which fitting reads at most
    ``sample``, chosen by hash. All the others' texts, whatever their label, are the
    unlabelled ones; fitting starts from a sample of them and goes on with every
    one. The class prior is the share of good labels, or is estimated from the texts
    if no label is bad. Without any positive every text scores 0.5.
    Conflicting labels of an id count as good if any is. A null text counts as
    empty. Other columns are ignored."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))
    shapes = stored(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _features("text").alias("features")), "text-features"
    ).withColumn("held_out", held_out)
    marks = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out)
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    share, marked = marks.agg(F.avg("quality"), F.count(F.lit(1))).first()
    # A standard error less: too low a prior does less harm than too high a one.
    prior = max(0.01, share - (share * (1 - share) / marked) ** 0.5) if marked and share < 1 else None
    texts, good = shapes.where(~F.col("held_out")), marks.where("quality = 1")
    model = learn_quality(texts.join(good, "doc_id", "left_semi"), texts, prior, sample)
    margin = F.greatest(F.least(_margins(model), F.lit(30.0)), F.lit(-30.0)) if model else F.lit(0.0)
    scored = shapes.select("doc_id", "held_out", (1 / (1 + F.exp(-margin))).alias("score"), "text_hash")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "text_hash")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality score of every document: doc_id, held_out, score, predicted."""
    return score_quality(table(spark, base, "documents"), table(spark, base, "labels")).drop("text_hash")
