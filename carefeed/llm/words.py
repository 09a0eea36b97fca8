"""Words and word shingles of whole Arrow columns at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PUNCTUATION = " .,;:!?\"'()[]{}<>*#$%&"


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-case words of all texts without outer punctuation, and the text each is from.

    Null texts have no words.
    """
    lists = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    words = pc.utf8_trim(pc.list_flatten(lists), characters=PUNCTUATION)
    there = pc.greater(pc.binary_length(words), 0)
    owner = pc.list_parent_indices(lists).filter(there)
    return words.filter(there), owner.to_numpy(zero_copy_only=False).astype(np.int64)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit finaliser: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each non-empty word: its bytes as digits of a number."""
    if not len(words):
        return np.zeros(0, np.uint64)
    words = words.cast(pa.large_string())
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    starts, lengths = offsets[:-1] - offsets[0], np.diff(offsets)
    powers = np.cumprod(np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    return mixed(np.add.reduceat((data + np.uint64(1)) * powers[place], starts))


def shingles_of(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words, and the text each is from.

    A text with fewer words is one shingle; a text without words has none.
    """
    words, owner = words_of(texts)
    if not len(words):
        return np.zeros(0, np.uint64), owner
    counts = np.bincount(owner, minlength=len(texts))
    # Empty places after each text keep runs from reaching into the next one.
    padded = np.zeros(len(words) + (length - 1) * len(texts), np.uint64)
    padded[np.arange(len(words)) + (length - 1) * owner] = word_hashes(words)
    runs = np.maximum(counts - length + 1, np.minimum(counts, 1))
    of = np.repeat(np.arange(len(texts)), runs)
    begins = np.cumsum(counts + length - 1) - (counts + length - 1)
    at = begins[of] + np.arange(len(of)) - np.repeat(np.cumsum(runs) - runs, runs)
    total = np.zeros(len(of), np.uint64)
    for k in range(length):
        total = total * np.uint64(0xD6E8FEB86659FD93) + padded[at + k]
    return mixed(total), of
