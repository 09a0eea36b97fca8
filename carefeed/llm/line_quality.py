"""Quality of documents by labelling every line good or bad.

The lines of a text form a linear-chain conditional random field. Each line is measured
(length, kinds of characters, repeated passages and the like), and each measurement falls
into a step. A line's score adds one weight for each of its own steps and those of the
lines before and after it, and further weights say how readily a good line follows a bad
one. The forward and backward passes give the chance that a line is good, given the whole
text. The mean of these chances, weighted by the length of the lines, is the document's score.

Labels are known for documents only, so each line learns from the label of its document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carefeed.llm.texts import bytes_of, rolling_hash, slices

#: Labelled documents used for fitting, drawn by hash, and the lines after which fitting reads no further document.
FITTED_ROWS, FITTED_LINES = 10_000, 200_000
#: Steps that each measurement is cut into, at even shares of the fitted lines.
STEPS = 16
ROUNDS, RATE, PENALTY = 200, 0.3, 1e-4

_BYTES = np.arange(256)


def _kind(characters: str) -> np.ndarray:
    return np.isin(_BYTES, [ord(c) for c in characters])


_CAPITAL = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_SMALL = (_BYTES >= ord("a")) & (_BYTES <= ord("z"))
_DIGIT = (_BYTES >= ord("0")) & (_BYTES <= ord("9"))
_SPACE = _kind(" \t\n\v\f\r")
_STOP = _kind(".!?:;")
_PUNCTUATION = _STOP | _kind(",'\"()-")
_FOREIGN = _BYTES >= 0x80
_LETTERS = np.where(_SPACE, 0, np.random.default_rng(2).integers(1, 1 << 40, 256))
_SYMBOL = ~(_CAPITAL | _SMALL | _DIGIT | _SPACE | _PUNCTUATION | _FOREIGN)
MEASUREMENTS = 13


def measure_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measurements of every line (rows), the text each line is from, and its bytes with the line end.

    Every text has at least one line, which may be empty.
    """
    data, offsets = bytes_of(texts)
    # One line end after each text keeps its last line apart from the next text.
    data = np.insert(data, offsets[1:], ord("\n"))
    ends = np.flatnonzero(data == ord("\n")) + 1
    starts = np.append(0, ends)[: len(ends)]
    owner = np.searchsorted(offsets[1:] + np.arange(1, len(offsets)), ends, side="left")
    size = ends - starts

    def count(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags, starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)

    capital, space, symbol, punctuation = _CAPITAL[data], _SPACE[data], _SYMBOL[data], _PUNCTUATION[data]
    word_end = space.copy()
    word_end[1:] &= ~space[:-1]
    word_end[:1] = False
    words = count(word_end)
    capitals, letters = count(capital), count(capital | _SMALL[data])
    marks = punctuation | symbol
    run = marks.copy()
    run[1:] &= marks[:-1]
    run[:1] = False

    # A word is repeated if the bytes up to its end stood in the same text before.
    at = np.flatnonzero(word_end)
    line = np.searchsorted(ends, at, side="right")
    passages = (owner[line].astype(np.uint64) << np.uint64(32)) | rolling_hash(data)[at]
    order = np.argsort(passages, kind="stable")
    again = np.zeros(len(at), bool)
    again[order[1:]] = passages[order[1:]] == passages[order[:-1]]
    repeated = np.bincount(line[again], minlength=len(ends))
    # The sum over a word's bytes tells neighbouring words apart well enough.
    word = np.diff(np.cumsum(_LETTERS[data])[at], prepend=0)
    stuttered = np.bincount(line[1:][word[1:] == word[:-1]], minlength=len(ends))

    last = data[np.maximum(ends - 2, starts)]
    share = lambda part, whole: part / np.maximum(whole, 1)
    columns = [
        np.log1p(size),
        share(capitals, letters),
        share(count(_DIGIT[data]), size),
        share(count(punctuation), size),
        share(count(symbol), size),
        share(count(_FOREIGN[data]), size),
        share(size, words),
        share(count(run), size),
        share(repeated, words),
        share(stuttered, words),
        _STOP[last],
        capital[starts],
        share(count(symbol & np.append(space[1:], False)), words),
    ]
    return np.stack([c.astype(np.float32) for c in columns], axis=1) if len(ends) else np.zeros((0, MEASUREMENTS), np.float32), owner, size


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class Chains:
    """Lines of many texts, laid out so that the n-th lines of all texts are passed at once."""

    def __init__(self, owner: np.ndarray):
        lengths = np.bincount(owner) if len(owner) else np.zeros(0, np.int64)
        starts = np.cumsum(lengths) - lengths
        longest = np.argsort(-lengths, kind="stable")
        alive = np.searchsorted(-lengths[longest], -np.arange(lengths.max(initial=0)), side="left")
        self.first, self.alive = starts[longest], alive
        self.has_before = np.ones(len(owner), bool)
        self.has_before[starts[lengths > 0]] = False
        self.has_after = np.append(self.has_before[1:], False)[: len(owner)]
        self.has_after &= np.append(owner[1:] == owner[:-1], False)[: len(owner)]

    def forward(self, scores: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Log-odds that each line is good, given it and the lines before it."""
        (bb, bg), (gb, gg) = np.exp(ties)
        odds = scores.copy()
        for t, n in enumerate(self.alive[1:], start=1):
            at = self.first[:n] + t
            p = _logistic(odds[at - 1])
            odds[at] += np.log((p * gg + (1 - p) * bg) / (p * gb + (1 - p) * bb))
        return odds

    def backward(self, scores: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Log-odds that each line is good, given only the lines after it."""
        (bb, bg), (gb, gg) = np.exp(ties)
        odds = np.zeros(len(scores))
        for t in range(len(self.alive) - 1, 0, -1):
            at = self.first[: self.alive[t]] + t
            q = _logistic(scores[at] + odds[at])
            odds[at - 1] = np.log((q * gg + (1 - q) * gb) / (q * bg + (1 - q) * bb))
        return odds


@dataclass(frozen=True)
class LineQuality:
    """A fitted model: borders of the steps, a weight for each step of a line and its neighbours, and ties between lines."""

    borders: np.ndarray
    weights: np.ndarray
    ties: np.ndarray

    def places(self, measured: np.ndarray, chains: Chains) -> np.ndarray:
        """Indices of the weights that each line adds up; step ``STEPS`` stands for a missing neighbour."""
        steps = np.stack([np.searchsorted(b, m, side="right") for b, m in zip(self.borders, measured.T)], axis=1)
        missing = np.full_like(steps[:1], STEPS)
        before = np.where(chains.has_before[:, None], np.concatenate([missing, steps])[: len(steps)], STEPS)
        after = np.where(chains.has_after[:, None], np.concatenate([steps[1:], missing])[: len(steps)], STEPS)
        return np.concatenate([steps, before, after], axis=1) + np.arange(3 * MEASUREMENTS) * (STEPS + 1)

    def score(self, texts: pa.Array) -> np.ndarray:
        """The chance that each text is good."""
        measured, owner, size = measure_lines(texts)
        chains = Chains(owner)
        scores = self.weights[self.places(measured, chains)].sum(axis=1)
        good = _logistic(chains.forward(scores, self.ties) + chains.backward(scores, self.ties))
        return np.bincount(owner, good * size, minlength=len(texts)) / np.bincount(owner, size, minlength=len(texts))


def fit(measured: np.ndarray, owner: np.ndarray, good: np.ndarray) -> LineQuality:
    """Weights by AdaGrad steps on the likelihood of the labels ``good`` of all lines."""
    shares = np.linspace(0, 1, STEPS + 1)[1:-1]
    borders = np.quantile(measured, shares, axis=0).T if len(measured) else np.zeros((MEASUREMENTS, STEPS - 1))
    width = 3 * MEASUREMENTS * (STEPS + 1)
    model = LineQuality(borders.astype(np.float32), np.zeros(width), np.zeros((2, 2)))
    if not len(measured):
        return model
    chains = Chains(owner)
    places = model.places(measured, chains)
    later = np.flatnonzero(chains.has_before)
    seen = np.zeros((2, 2))
    np.add.at(seen, (good[later - 1], good[later]), 1)
    weights, ties = model.weights, model.ties
    squares, tied = np.full(width, 1e-8), np.full((2, 2), 1e-8)
    for _ in range(ROUNDS):
        scores = weights[places].sum(axis=1)
        ahead, behind = chains.forward(scores, ties), chains.backward(scores, ties)
        pull = (good - _logistic(ahead + behind)) / len(good)
        gradient = np.bincount(places.ravel(), np.repeat(pull, places.shape[1]), minlength=width) - PENALTY * weights
        p, q = _logistic(ahead[later - 1]), _logistic((scores + behind)[later])
        both = np.exp(ties)[:, :, None] * np.stack([1 - p, p])[:, None] * np.stack([1 - q, q])[None]
        push = (seen - (both / both.sum(axis=(0, 1))).sum(axis=2)) / len(good) - PENALTY * ties
        squares, tied = squares + gradient**2, tied + push**2
        weights = weights + RATE * gradient / np.sqrt(squares)
        ties = ties + RATE * push / np.sqrt(tied)
    return LineQuality(model.borders, weights, ties)


def _fit_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fits the model to labelled texts as they come, up to ``FITTED_LINES`` lines."""
    parts, texts, lines = [], 0, 0
    for batch in batches:
        for at, to in slices(batch["text"]):
            if lines < FITTED_LINES:
                measured, owner, _ = measure_lines(batch["text"].slice(at, to - at))
                label = batch["quality"].to_numpy(zero_copy_only=False)[at:to]
                parts.append((measured, owner + texts, label[owner]))
                texts, lines = texts + to - at, lines + len(owner)
    measured, owner, good = (np.concatenate(p) for p in zip(*parts)) if parts else (np.zeros((0, MEASUREMENTS)), np.zeros(0, int), np.zeros(0, int))
    model = fit(measured, owner, good.astype(np.int64))
    parts = [pa.array([p.ravel().astype(np.float64)]) for p in (model.borders, model.weights, model.ties)]
    yield pa.RecordBatch.from_arrays(parts, ["borders", "weights", "ties"])


def fit_from_labels(documents: DataFrame, labels: DataFrame, rows: int = FITTED_ROWS) -> LineQuality:
    """A model from documents labelled good (1) or bad (0), by up to ``rows`` of the labels.

    Documents with contradicting labels are left out. One task fits the model, and only its weights reach Spark's
    driver. Without labels every document scores one half.
    """
    known = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
    known = known.filter("quality = most").select("doc_id", F.col("quality").cast("int").alias("quality"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(drawn), "doc_id").repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")
    fitted = sample.select("text", "quality").mapInArrow(_fit_task, "borders array<double>, weights array<double>, ties array<double>").first()
    if fitted is None:
        return fit(np.zeros((0, MEASUREMENTS)), np.zeros(0, int), np.zeros(0, int))
    borders = np.array(fitted["borders"], np.float32).reshape(MEASUREMENTS, -1)
    return LineQuality(borders, np.array(fitted["weights"]), np.array(fitted["ties"]).reshape(2, 2))


def score_documents(documents: DataFrame, model: LineQuality, text: str = "text") -> DataFrame:
    """``documents`` with ``quality_score``, the chance from 0 to 1 that the text is good.

    Only the text counts, all of it. Null and empty texts are one empty line. An input column named like the one
    added is replaced.
    """

    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score(texts.slice(at, to - at)) for at, to in slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() != "quality_score"]
    return documents.select(*kept, F.arrow_udf(score, "double")(F.col(text).cast("string")).alias("quality_score"))
