"""Score documents by masked pseudo-likelihood.

A small network sees the two tokens on either side of a position and predicts the
token between them. A document's score is the sum of the log-probabilities of all
its tokens, each given both sides.

Frequent words are tokens of their own, and their number grows with the corpus. All
other words are spelled in pieces of two bytes, which are tokens too, so a rare word
that is built like the others scores higher than gibberish. Output has two steps: the
network predicts a token's class, then the token among those of its class, both from
the same hidden layer (Mikolov et al., 2011). Every partition trains its own copy on a
masked share of its tokens, copies are averaged by tokens seen, and the next pass starts
from the average. Words are counted in Spark; only the frequent ones, about the square
root of the corpus, and the weights pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carefeed.llm.frames import saved
from carefeed.llm.texts import slices
from carefeed.llm.words import words_of

#: Words seen less often are spelled. Of the others, the square root of the corpus are tokens, and this many at least.
OFTEN, LEAST_WORDS = 5, 4096
#: Pieces are numbered by whether they begin a word, their first byte, and their second byte or none.
PIECES = 2 * 256 * 257
EMBEDDING, HIDDEN = 16, 32
NEIGHBOURS = (-2, -1, 1, 2)
#: Share of tokens masked, and so predicted, in a training pass.
MASKED = 0.15
PASSES = 2
TRAINED_TOKENS, SCORED_TOKENS = 4096, 65536
#: Scored tokens whose classes are predicted together, so that the work stays in a processor's cache.
CLASSED = 512
LEARNING_RATE = 0.1
#: Weights that are averaged together, in one row.
AVERAGED = 4096


def pieces_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of all words in order, and how many each word has."""
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = words.cast(pa.large_string())
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.append(np.frombuffer(words.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], 0).astype(np.int64)
    lengths = np.diff(offsets)
    counts = (lengths + 1) // 2
    ends = np.cumsum(counts)
    # A word of odd length ends in half a piece, so the next one begins a byte earlier than its pieces tell.
    first = 2 * np.arange(ends[-1]) - np.repeat(np.cumsum(lengths % 2) - lengths % 2, counts)
    second = data[first + 1] + 1
    second[ends[lengths % 2 == 1] - 1] = 0
    pieces = data[first] * 257 + second
    pieces[ends - counts] += 256 * 257
    return pieces, counts


@dataclass(frozen=True)
class Vocabulary:
    """Tokens by falling frequency; the id after them is the outside of a text."""

    words: pa.Array
    word_ids: np.ndarray
    piece_ids: np.ndarray
    counts: np.ndarray
    #: Class of each token, and the first token of each class and the end.
    classes: np.ndarray
    begins: np.ndarray

    def sentences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Padded token ids of all texts, the place of each token in them, the text it is from, and words per text."""
        words, owner = words_of(texts)
        n_words = np.bincount(owner, minlength=len(texts))
        known = pc.fill_null(pc.index_in(words, self.words), -1).to_numpy(zero_copy_only=False)
        spelled = known < 0
        pieces, counts = pieces_of(words.filter(pa.array(spelled)))
        sizes = np.ones(len(words), np.int64)
        sizes[spelled] = counts
        whole = np.repeat(~spelled, sizes)
        ids = np.empty(len(whole), np.int64)
        ids[whole] = self.word_ids[known[~spelled]]
        ids[~whole] = self.piece_ids[pieces]
        owner = np.repeat(owner, sizes)
        gap = max(NEIGHBOURS)
        places = np.arange(len(ids)) + gap * (owner + 1)
        padded = np.full(len(ids) + gap * (len(texts) + 1), len(self.counts), np.int64)
        padded[places] = ids
        return padded, places, owner, n_words


def learn_vocabulary(documents: DataFrame, text: str) -> Vocabulary:
    """Count all words of the corpus and their pieces, and class these tokens by frequency."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pc.value_counts(words_of(batch.column(0))[0])
            yield pa.RecordBatch.from_arrays([found.field(0), found.field(1)], ["word", "n"])

    counted = documents.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "word string, n bigint")
    counts = saved(counted.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    size = max(LEAST_WORDS, isqrt(counts.agg(F.sum("n")).first()[0] or 0))
    top = counts.filter(F.col("n") >= OFTEN).orderBy(F.desc("n"), "word").limit(size).toPandas()
    words = pa.array(top["word"], pa.string())

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PIECES, np.int64)
        for batch in batches:
            pieces, sizes = pieces_of(batch.column(0))
            # Frequent words show once how words are spelled.
            times = pc.if_else(pc.is_in(batch.column(0), words), 1, batch.column(1)).to_numpy(zero_copy_only=False)
            total += np.bincount(pieces, np.repeat(times, sizes), minlength=PIECES).astype(np.int64)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["piece", "n"])

    spelled = counts.select("word", "n").mapInArrow(spell, "piece bigint, n bigint")
    pieces = spelled.groupBy("piece").agg(F.sum("n").alias("n")).orderBy("piece").toPandas()

    seen = np.concatenate([top["n"], pieces["n"]]).astype(np.float64)
    order = np.argsort(-seen, kind="stable")
    ids = np.argsort(order)
    piece_ids = np.zeros(PIECES, np.int64)
    piece_ids[pieces["piece"].to_numpy(np.int64)] = ids[len(top) :]
    seen = seen[order]
    # Classes hold about equal shares of the square roots of frequencies.
    roots = np.cumsum(np.sqrt(seen))
    share = (roots - np.sqrt(seen)) / max(roots[-1] if len(roots) else 1, 1)
    begins, classes = np.unique(np.floor(share * isqrt(len(seen))), return_index=True, return_inverse=True)[1:]
    return Vocabulary(words, ids[: len(top)], piece_ids, seen, classes, np.append(begins, len(seen)))


def log_share(logits: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Log-probability of one row in each column; ``logits`` is overwritten."""
    logits -= logits.max(axis=0)
    chosen = logits[row, np.arange(len(row))]
    return chosen - np.log(np.exp(logits, out=logits).sum(axis=0))


def shares(logits: np.ndarray) -> np.ndarray:
    """Probabilities of the rows in each column; ``logits`` is overwritten."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=0)
    return logits


def descend(weight: np.ndarray, slope: np.ndarray, squares: np.ndarray) -> None:
    """One AdaGrad step of ``weight`` in place; ``squares`` keeps its sums."""
    squares += slope * slope
    weight -= LEARNING_RATE * slope / np.sqrt(squares + 1e-8)


class Network:
    """Window network: neighbour embeddings, one hidden layer, class and token probabilities."""

    def __init__(self, vocabulary: Vocabulary, seed: int = 0):
        draw = np.random.default_rng(seed)
        # Numbers this short are sorted fastest; there are as many classes as the square root of the tokens.
        self.classes, self.begins = vocabulary.classes.astype(np.uint16), vocabulary.begins
        tokens, width = len(vocabulary.counts), EMBEDDING * len(NEIGHBOURS)
        in_class = np.bincount(vocabulary.classes, vocabulary.counts)
        weights = [
            draw.normal(size=(tokens + 1, EMBEDDING)) / np.sqrt(EMBEDDING),
            draw.normal(size=(width, HIDDEN)) / np.sqrt(width),
            np.zeros(HIDDEN),
            np.zeros((HIDDEN, len(in_class))),
            np.log(in_class / max(in_class.sum(), 1)),
            np.zeros((tokens, HIDDEN)),
            np.log(vocabulary.counts / in_class[self.classes]),
        ]
        self.weights = [w.astype(np.float32) for w in weights]

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights])

    def load(self, flat: np.ndarray) -> None:
        ends = np.cumsum([w.size for w in self.weights])
        parts = np.split(flat.astype(np.float32), ends[:-1])
        self.weights = [p.reshape(w.shape) for p, w in zip(parts, self.weights, strict=True)]

    def projected(self) -> np.ndarray:
        """What each token adds to the hidden layer from each neighbour's place."""
        embedding, into, bias = self.weights[:3]
        parts = embedding @ into.reshape(len(NEIGHBOURS), EMBEDDING, HIDDEN)
        parts[0] += bias
        return parts

    def by_class(self, ordered: np.ndarray) -> Iterator[tuple[slice, slice]]:
        """The places of each class among targets ordered by class, and the tokens of that class."""
        ends = np.cumsum(np.bincount(self.classes[ordered], minlength=len(self.begins) - 1))
        for c in np.flatnonzero(np.diff(ends, prepend=0)):
            yield slice(ends[c - 1] if c else 0, ends[c]), slice(self.begins[c], self.begins[c + 1])

    def log_likelihood(self, around: np.ndarray, target: np.ndarray, projected: np.ndarray | None = None) -> np.ndarray:
        """Log-probability of each target given its neighbours; pass ``projected`` to use it for many calls."""
        out, out_bias, within, within_bias = self.weights[3:]
        order = np.argsort(self.classes[target], kind="stable")
        around, target = around[order], target[order]
        parts = self.projected() if projected is None else projected
        h, log_p = np.empty((len(target), HIDDEN), np.float32), np.empty(len(target), np.float32)
        for at in range(0, len(target), CLASSED):
            some = slice(at, at + CLASSED)
            h[some] = np.tanh(sum(part.take(ids, axis=0) for part, ids in zip(parts, around[some].T, strict=True)))
            log_p[some] = log_share(out.T @ h[some].T + out_bias[:, None], self.classes[target[some]])
        for some, peers in self.by_class(target):
            log_p[some] += log_share(within[peers] @ h[some].T + within_bias[peers, None], target[some] - peers.start)
        result = np.empty_like(log_p)
        result[order] = log_p
        return result

    def train(self, around: np.ndarray, target: np.ndarray, squares: list[np.ndarray]) -> None:
        """One AdaGrad step towards the targets."""
        embedding, into, into_bias, out, out_bias, within, within_bias = self.weights
        order = np.argsort(self.classes[target], kind="stable")
        around, target = around[order], target[order]
        x = embedding.take(around, axis=0).reshape(len(around), -1)
        h = np.tanh(x @ into + into_bias)
        error = shares(out.T @ h.T + out_bias[:, None])
        error[self.classes[target], np.arange(len(target))] -= 1
        error /= len(target)
        back = error.T @ out.T
        descend(out, (error @ h).T, squares[3])
        descend(out_bias, error.sum(axis=1), squares[4])
        slope, bias_slope = np.zeros_like(within), np.zeros_like(within_bias)
        for some, peers in self.by_class(target):
            error = shares(within[peers] @ h[some].T + within_bias[peers, None])
            error[target[some] - peers.start, np.arange(error.shape[1])] -= 1
            error /= len(target)
            back[some] += error.T @ within[peers]
            slope[peers] = error @ h[some]
            bias_slope[peers] = error.sum(axis=1)
        descend(within, slope, squares[5])
        descend(within_bias, bias_slope, squares[6])
        back *= 1 - h * h
        seen, at = np.unique(around, return_inverse=True)
        cells = at.reshape(-1, 1) * EMBEDDING + np.arange(EMBEDDING)
        inputs = np.bincount(cells.ravel(), (back @ into.T).ravel()).reshape(-1, EMBEDDING).astype(np.float32)
        rows, sums = embedding[seen], squares[0][seen]
        descend(rows, inputs, sums)
        embedding[seen], squares[0][seen] = rows, sums
        descend(into, x.T @ back, squares[1])
        descend(into_bias, back.sum(axis=0), squares[2])


def averaged(copies: pa.Table) -> pa.Table:
    """The mean of the same weights in all copies, by tokens seen."""
    weights = pc.list_flatten(copies["weights"]).to_numpy().reshape(len(copies), -1)
    mean = np.average(weights, axis=0, weights=copies["seen"].to_numpy()).astype(np.float32)
    return pa.table({"part": copies["part"][:1], "weights": pa.array([mean], pa.list_(pa.float32()))})


def train_network(documents: DataFrame, text: str, vocabulary: Vocabulary, passes: int = PASSES) -> Network:
    """Train on every partition of the corpus at once, averaging the copies after each pass."""
    network = Network(vocabulary)
    texts = documents.select(F.col(text).cast("string").alias("text"))
    for turn in range(passes):

        def train(batches: Iterator[pa.RecordBatch], turn: int = turn) -> Iterator[pa.RecordBatch]:
            copy = Network(vocabulary)
            copy.load(start)
            draw = np.random.default_rng([turn, TaskContext.get().partitionId()])
            squares = [np.zeros_like(w) for w in copy.weights]
            seen = 0
            for some_texts in (b.column(0)[i:j] for b in batches for i, j in slices(b.column(0))):
                padded, places = vocabulary.sentences(some_texts)[:2]
                masked = places[draw.random(len(places)) < MASKED]
                draw.shuffle(masked)
                for at in range(0, len(masked), TRAINED_TOKENS):
                    some = masked[at : at + TRAINED_TOKENS]
                    copy.train(padded[some[:, None] + NEIGHBOURS], padded[some], squares)
                seen += len(masked)
            if seen:
                flat = copy.flat()
                begins = np.arange(0, len(flat), AVERAGED)
                weights = pa.ListArray.from_arrays(pa.array(np.append(begins, len(flat)), pa.int32()), pa.array(flat))
                columns = [pa.array(begins), weights, pa.array(np.full(len(begins), seen))]
                yield pa.RecordBatch.from_arrays(columns, ["part", "weights", "seen"])

        start = network.flat()
        copies = texts.mapInArrow(train, "part bigint, weights array<float>, seen bigint")
        average = copies.groupBy("part").applyInArrow(averaged, "part bigint, weights array<float>").toArrow()
        if len(average):
            network.load(pc.list_flatten(average.sort_by("part")["weights"]).to_numpy())
    return network


def score_documents(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``n_words`` and ``log_likelihood``, the sum over all words.

    Divide the two to compare texts of different lengths. Null texts and texts
    without words score 0 with 0 words; equal texts score alike; an empty table
    stays empty. Input columns named like the two are replaced.
    """
    vocabulary = learn_vocabulary(documents, text)
    network = train_network(documents, text, vocabulary)

    def score(texts: pa.Array) -> pa.Array:
        projected = network.projected()
        counts, sums = [np.zeros(0, np.int64)], [np.zeros(0)]
        for i, j in slices(texts):
            padded, places, owner, n_words = vocabulary.sentences(texts[i:j])
            log_p = np.zeros(len(places))
            for at in range(0, len(places), SCORED_TOKENS):
                some = places[at : at + SCORED_TOKENS]
                around = padded[some[:, None] + NEIGHBOURS]
                log_p[at : at + SCORED_TOKENS] = network.log_likelihood(around, padded[some], projected)
            counts.append(n_words)
            sums.append(np.bincount(owner, log_p, minlength=j - i))
        columns = [pa.array(np.concatenate(counts)), pa.array(np.concatenate(sums))]
        return pa.StructArray.from_arrays(columns, ["n_words", "log_likelihood"])

    scored = F.arrow_udf(score, "n_words bigint, log_likelihood double")(F.col(text).cast("string"))
    kept = documents.drop("n_words", "log_likelihood")
    return kept.select(*[F.col(f"`{c}`") for c in kept.columns], scored.alias("_scored")).select(
        *[F.col(f"`{c}`") for c in kept.columns], "_scored.n_words", "_scored.log_likelihood"
    )
