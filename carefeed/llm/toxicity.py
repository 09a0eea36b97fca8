"""Severity of toxic language by cumulative-link ordinal regression.

A text is the set of its words and their stems (first four letters, which inflected
forms share). One weight per feature serves all grades; ordered thresholds cut the
sum into grades: P(grade >= k) = logistic(sum - threshold k). Weights are never
negative, so ordinary words cannot outweigh an insult, and an L1 penalty leaves them
only on features that tell the grades apart.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carefeed.llm.texts import slices
from carefeed.llm.words import words_of

#: Labels used for fitting, drawn by hash.
FITTED_ROWS = 10_000
STEM = 4
#: A feature must occur in this many of the labelled texts.
LEAST_TEXTS = 3
CHOOSING_STEPS, FITTING_STEPS, RATE, PENALTY = 100, 2000, 0.3, 1e-3
#: Bytes of labelled text used for fitting; the text that reaches the bound is the last one.
FITTED_BYTES = 64 << 20
#: Texts split into words at a time, which bounds memory.
FITTED_TEXTS, SCORED_TEXTS = 256, 2048
_MODEL_TYPES = (pa.list_(pa.string()), pa.list_(pa.float64()), pa.list_(pa.float64()))


def features_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words and stems (marked by a trailing ``*``) of all texts, and the text each is from."""
    words, owner = words_of(texts)
    stems = pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, STEM), "", "*")
    return pa.concat_arrays([words, stems.cast(words.type)]), np.concatenate([owner, owner])


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


@dataclass(frozen=True)
class Severity:
    """A fitted model: features, their weights, and the rising thresholds of grades 1, 2, ..."""

    features: pa.Array
    weights: np.ndarray
    thresholds: np.ndarray

    def sums(self, texts: pa.Array) -> np.ndarray:
        """Summed weights of each text's distinct features."""
        result = np.zeros(len(texts))
        for at in range(0, len(texts), SCORED_TEXTS):
            found, owner = features_of(texts.slice(at, SCORED_TEXTS))
            place = pc.fill_null(pc.index_in(found, self.features), -1).to_numpy(zero_copy_only=False)
            pairs = np.unique(owner[place >= 0] * len(self.features) + place[place >= 0])
            size = len(texts.slice(at, SCORED_TEXTS))
            owner, place = np.divmod(pairs, max(len(self.features), 1))
            result[at : at + size] = np.bincount(owner, self.weights[place], minlength=size)
        return result

    def grades(self, texts: pa.Array) -> np.ndarray:
        """P(grade >= k) for each text (rows) and k = 1, 2, ... (columns)."""
        return logistic(self.sums(texts)[:, None] - self.thresholds)


def _distinct_features(parts: Iterable[pa.Array]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All feature names, and the (text, feature) pairs that occur, found one part of the texts at a time."""
    chunks, owners, texts = [], [np.zeros(0, np.int32)], 0
    for part in parts:
        found, owner = features_of(part)
        coded = found.dictionary_encode()
        size = max(len(coded.dictionary), 1)
        owner, ids = np.divmod(np.unique(owner * size + coded.indices.to_numpy(zero_copy_only=False)), size)
        chunks.append(pa.DictionaryArray.from_arrays(pa.array(ids, pa.int32()), coded.dictionary))
        owners.append((owner + texts).astype(np.int32))
        texts += len(part)
    if not chunks:
        return pa.array([], pa.string()), owners[0], owners[0]
    merged = pa.chunked_array(chunks).unify_dictionaries().chunks
    ids = np.concatenate([c.indices.to_numpy(zero_copy_only=False) for c in merged])
    owner = np.concatenate(owners)
    usual = np.bincount(ids, minlength=len(merged[-1].dictionary)) >= LEAST_TEXTS
    return merged[-1].dictionary.filter(pa.array(usual)), *_only(usual, owner, ids)


def _only(kept: np.ndarray, owner: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of the features that are ``kept``, which are numbered anew."""
    there = kept[ids]
    return owner[there], (np.cumsum(kept, dtype=np.int32) - 1)[ids[there]]


def fit(names: pa.Array, owner: np.ndarray, ids: np.ndarray, grades: np.ndarray) -> Severity:
    """Fit weights and thresholds to texts with grades 0, 1, 2, ... by proximal AdaGrad.

    Feature ``names[ids[i]]`` occurs in text ``owner[i]``.
    """
    above = grades[:, None] >= np.arange(1, grades.max(initial=0) + 1)
    share = above.mean(axis=0) if len(grades) else np.zeros(0)
    thresholds = np.log((1 - share + 1e-6) / (share + 1e-6))
    # The penalised steps choose the features; the free ones fit the weights of those chosen.
    weights, thresholds = _descend(owner, ids, grades, np.zeros(len(names)), thresholds, CHOOSING_STEPS, PENALTY)
    kept = weights != 0
    weights, thresholds = _descend(*_only(kept, owner, ids), grades, weights[kept], thresholds, FITTING_STEPS, 0.0)
    return Severity(names.filter(pa.array(kept)), weights, thresholds)


def _descend(owner, ids, grades, weights, thresholds, steps: int, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """AdaGrad steps on the likelihood of the grades, each followed by shrinking the weights."""
    squares, moved = np.full(len(weights), 1e-8), np.full(len(thresholds), 1e-8)
    rows, at = np.arange(len(grades)), np.arange(1, len(thresholds) + 1)
    for _ in range(steps if len(thresholds) else 0):
        sums = np.bincount(owner, weights[ids], minlength=len(grades))
        # P(grade = g) is a difference of neighbouring curves, each with its own threshold.
        curve = np.pad(logistic(sums[:, None] - thresholds), ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
        slope = curve * (1 - curve)
        chance = np.maximum(curve[rows, grades] - curve[rows, grades + 1], 1e-9)
        pull = (slope[rows, grades] - slope[rows, grades + 1]) / chance / len(grades)
        gradient = -np.bincount(ids, pull[owner], minlength=len(weights))
        squares += gradient**2
        rate = RATE / np.sqrt(squares)
        weights = np.maximum(weights - rate * (gradient + penalty), 0)
        up = ((grades[:, None] == at) - 1.0 * (grades[:, None] == at - 1)) * slope[:, 1:-1] / chance[:, None]
        push = up.mean(axis=0)
        moved += push**2
        thresholds = np.maximum.accumulate(thresholds - RATE * push / np.sqrt(moved))
    return weights, thresholds


def _fit_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fits the model to labelled texts as they come, up to ``FITTED_BYTES`` of them."""
    labels, read = [np.zeros(0, np.int64)], 0

    def parts() -> Iterator[pa.Array]:
        nonlocal read
        for batch in batches:
            for at in range(0, len(batch), FITTED_TEXTS):
                rows = batch.slice(at, FITTED_TEXTS)
                for at, to in slices(rows["text"]):
                    if read < FITTED_BYTES:
                        read += pc.sum(pc.binary_length(rows["text"].slice(at, to - at))).as_py()
                        labels.append(rows["toxic"].to_numpy(zero_copy_only=False)[at:to].astype(np.int64))
                        yield rows["text"].slice(at, to - at)

    names, owner, ids = _distinct_features(parts())
    grades = np.concatenate(labels)
    first = fit(names, owner, ids, grades)
    weight = np.zeros(len(names))
    weight[pc.index_in(first.features, names).to_numpy(zero_copy_only=False)] = first.weights
    sums = np.bincount(owner, weight[ids], minlength=len(grades))
    found = (grades == 1) & (sums > 0)
    severe = found & (sums > np.median(sums[found])) if found.any() else found
    model = fit(names, owner, ids, grades + severe)
    columns = [pa.array([c]) for c in (model.features.to_pylist(), model.weights, model.thresholds)]
    yield pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(columns, _MODEL_TYPES)], ["features", "weights", "thresholds"])


def fit_from_labels(documents: DataFrame, labels: DataFrame, rows: int = FITTED_ROWS) -> Severity:
    """A model from documents labelled toxic (1) or not (0), by up to ``rows`` of the labels.

    The labels do not say how severe a toxic text is, so a first fit on two grades
    finds the toxic features, and toxic texts with more of them than half of the others
    get grade 2. Without toxic labels nothing is toxic. One task fits the model, to at most ``FITTED_BYTES`` of text,
    and only its features and weights reach Spark's driver.
    """
    toxic = labels.dropna(subset=["doc_id", "toxic"]).select("doc_id", "toxic").distinct()
    toxic = toxic.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows)
    some = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(F.broadcast(toxic), "doc_id")
    sample = some.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "toxic", "text")
    sample = sample.select("text", F.col("toxic").cast("int").alias("toxic"))
    fitted = sample.mapInArrow(_fit_task, "features array<string>, weights array<double>, thresholds array<double>").first()
    if fitted is None:
        return Severity(pa.array([], pa.string()), np.zeros(0), np.zeros(0))
    return Severity(pa.array(fitted["features"], pa.string()), np.array(fitted["weights"]), np.array(fitted["thresholds"]))


def grade_documents(documents: DataFrame, model: Severity, text: str = "text") -> DataFrame:
    """``documents`` with ``severity`` (expected grade), ``grade`` (the likeliest) and ``toxic``.

    ``toxic`` is true if a grade above 0 is likelier than not. Null and empty texts are
    graded by the thresholds alone, so as the commonest grade. Input columns named like the three are replaced.
    """

    def grade(texts: pa.Array) -> pa.Array:
        above = model.grades(texts)
        each = -np.diff(np.pad(above, ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0))), axis=1)
        toxic = above[:, 0] > 0.5 if above.shape[1] else np.zeros(len(texts), bool)
        columns = [pa.array(above.sum(axis=1)), pa.array(each.argmax(axis=1), pa.int32()), pa.array(toxic)]
        return pa.StructArray.from_arrays(columns, ["severity", "grade", "toxic"])

    graded = F.arrow_udf(grade, "severity double, grade int, toxic boolean")(F.col(text).cast("string"))
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("severity", "grade", "toxic")]
    return documents.select(*kept, graded.alias("_graded")).select(*kept, "_graded.*")
