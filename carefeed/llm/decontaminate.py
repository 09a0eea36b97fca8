"""Find benchmark items inside documents, small edits included.

An item of m bytes that occurs with at most k edits shares m - q + 1 - k * q of its
q-grams with the text (the q-gram lemma), and all of them lie close to one diagonal
of text position against item position. Shared q-grams are counted per item in
overlapping diagonal bands; bands that reach the bound are verified by an alignment
limited to the band. No occurrence within the budget is missed.

A repeated character gives the same q-gram at every place. Such runs are matched as a
whole, and two runs share at most as many q-grams as the shorter one has, so ruled
lines don't fill memory, and a single one brings no band to the bound.

Bytes are compared without regard to ASCII case, and any white space counts as a space.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carefeed.llm.frames import saved

GRAM = 12
#: Edits allowed per byte of an item; short items get fewer, so that a shared q-gram stays certain.
EDIT_SHARE = 0.05
#: Benchmarks larger than this are searched in several blocks, one after the other.
BLOCK_BYTES = 8 << 20
#: Text bytes looked at together, and bits of the first filter.
CHUNK, FILTER_BITS = 1 << 20, 22
#: Places in a run of equal q-grams, bands counted together, and item bytes aligned together.
RUN, COUNTED, ALIGNED = 1024, 1 << 22, 1 << 20

LEAKS = "array<struct<item_id:bigint,start:bigint,end:bigint,edits:int>>"

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[9, 10, 11, 12, 13]] = 32


def plain(data: bytes | np.ndarray) -> np.ndarray:
    """Bytes with ASCII letters in lower case and white space as spaces."""
    return _PLAIN[np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data]


def grams(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 12 bytes that start at each place."""
    if len(data) < GRAM:
        return np.zeros(0, np.uint64)
    two = data[:-1].astype(np.uint64) << np.uint64(8) | data[1:]
    four = two[:-2] << np.uint64(16) | two[2:]
    eight = four[:-4] << np.uint64(32) | four[4:]
    return (eight[:-4] ^ (four[8:] * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Items:
    """Benchmark items with an index of their q-grams; equal ones in a row are one entry."""

    ids: np.ndarray
    texts: list[np.ndarray]
    lengths: np.ndarray
    budget: np.ndarray
    keys: np.ndarray
    item: np.ndarray
    place: np.ndarray
    run: np.ndarray
    known: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int, str]]) -> Items:
        rows = [(i, plain(t.strip().encode())) for i, t in rows]
        rows = [(i, t) for i, t in rows if len(t) >= GRAM]
        lengths = np.array([len(t) for _, t in rows], np.int64)
        keys = np.concatenate([grams(t) for _, t in rows] or [np.zeros(0, np.uint64)])
        counts = lengths - GRAM + 1
        item = np.repeat(np.arange(len(rows), dtype=np.int32), counts)
        place = (np.arange(len(keys)) - np.repeat(np.cumsum(counts) - counts, counts)).astype(np.int32)
        begins = run_begins(keys, place)
        run = np.diff(np.append(begins, len(keys))).astype(np.int32)
        begins, run = (x[np.argsort(keys[begins], kind="stable")] for x in (begins, run))
        known = np.zeros(1 << FILTER_BITS, bool)
        known[keys >> np.uint64(64 - FILTER_BITS)] = True
        budget = np.minimum((lengths * EDIT_SHARE).astype(np.int64), (lengths - GRAM) // GRAM)
        ids = np.array([i for i, _ in rows], np.int64)
        return cls(ids, [t for _, t in rows], lengths, budget, keys[begins], item[begins], place[begins], run, known)


def run_begins(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Where a q-gram differs from that of the place before."""
    goes_on = np.zeros(len(keys), bool)
    goes_on[1:] = (keys[1:] == keys[:-1]) & (np.diff(places) == 1)
    return np.flatnonzero(~goes_on)


def triangle(n: np.ndarray) -> np.ndarray:
    """1 + 2 + ... + n, or 0 below 1."""
    n = np.maximum(n, 0)
    return n * (n + 1) // 2


def shared_in_bands(place: np.ndarray, run: np.ndarray, text: np.ndarray, entry: np.ndarray, items: Items) -> np.ndarray:
    """Text, item, band and shared q-grams for runs of a text that equal runs of an item.

    Band b holds the diagonals from b to b + 2 half widths. Runs of r and s places share q-grams on
    r + s - 1 diagonals, first one, then one more on each, and at the end one less.
    """
    item, other = items.item[entry].astype(np.int64), items.run[entry].astype(np.int64)
    half = items.budget[item] + 1
    before = place - items.place[entry] - other
    first = (before + 1) // half - 1
    bands = (before + run + other - 1) // half - first + 1
    pair = np.repeat(np.arange(len(entry)), bands)
    band = np.arange(len(pair)) - np.repeat(np.cumsum(bands) - bands, bands) + first[pair]
    run, other, half = run[pair], other[pair], half[pair]
    shared = np.zeros(len(pair), np.int64)
    for sign, edge in ((1, band + 2), (-1, band)):
        passed = edge * half - 1 - before[pair]
        shared += sign * (triangle(passed) - triangle(passed - run) - triangle(passed - other) + triangle(passed - run - other))
    return np.stack([text[pair], item[pair], band, np.minimum(shared, np.minimum(run, other))])


def added_up(bands: np.ndarray) -> np.ndarray:
    """One column for each text, item and band, with the sum of their shared q-grams."""
    bands = bands[:, np.lexsort(bands[:3])]
    new = np.flatnonzero(np.append(True, (np.diff(bands[:3]) != 0).any(axis=0))[: bands.shape[1]])
    return np.vstack([bands[:3, new], np.add.reduceat(bands[3], new)]) if len(new) else bands


def candidates(data: np.ndarray, bounds: np.ndarray, items: Items) -> np.ndarray:
    """Text, item and band wherever a band shares enough q-grams with the whole item."""
    least = items.lengths - GRAM + 1 - items.budget * GRAM
    open_bands, found = np.zeros((4, 0), np.int64), []
    for at in range(0, len(data), CHUNK):
        keys = grams(data[at : at + CHUNK + GRAM - 1])
        places = np.flatnonzero(items.known[keys >> np.uint64(64 - FILTER_BITS)])
        keys, places = keys[places], places + at
        text = np.searchsorted(bounds, places, "right") - 1
        whole = places + GRAM <= bounds[text + 1]
        keys, places, text = keys[whole], places[whole], text[whole]
        begins = np.union1d(run_begins(keys, places), np.flatnonzero(places % RUN == 0))
        run = np.diff(np.append(begins, len(places)))
        keys, places, text = keys[begins], places[begins] - bounds[text[begins]], text[begins]
        low = np.searchsorted(items.keys, keys, "left")
        times = np.searchsorted(items.keys, keys, "right") - low
        # An item's run reaches over at most some twenty bands.
        work = np.cumsum(times * (run + 20))
        cuts = np.searchsorted(work, np.arange(COUNTED, work[-1] if len(work) else 0, COUNTED))
        for some in np.split(np.arange(len(run)), np.unique(cuts)):
            n = times[some]
            of = np.repeat(some, n)
            entry = np.repeat(low[some] - np.cumsum(n) + n, n) + np.arange(len(of))
            shared = shared_in_bands(places[of], run[of], text[of], entry, items)
            open_bands = added_up(np.hstack([open_bands, shared]))
        text, item, band, shared = open_bands
        ends = bounds[text] + (band + 2) * (items.budget[item] + 1) + items.lengths[item]
        done = (ends <= at + CHUNK) | (at + CHUNK >= len(data))
        found.append(open_bands[:3, done & (shared >= least[item])])
        open_bands = open_bands[:, ~done]
    return np.hstack(found) if found else open_bands[:3]


def align(data: np.ndarray, texts: list[np.ndarray], first: np.ndarray, width: int, low: np.ndarray, high: np.ndarray):
    """Fewest edits between each whole item and the text on its ``width`` diagonals from ``first``, and the end there.

    Row i of the table holds, for every diagonal, the edits of the item's first i bytes
    against text that ends on it; the text may start on any diagonal. Text outside
    [low, high) matches nothing.
    """
    lengths = np.array([len(t) for t in texts])
    wanted = np.zeros((len(texts), lengths.max()), np.int16)
    for row, text in zip(wanted, texts, strict=True):
        row[: len(text)] = text
    steps = np.arange(width)
    edits = np.zeros((len(texts), width), np.int32)
    best, end = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for i in range(lengths.max()):
        places = first[:, None] + i + steps
        inside = (places >= low[:, None]) & (places < high[:, None])
        text = np.where(inside, data[np.clip(places, 0, len(data) - 1)], -1)
        step = edits + (text != wanted[:, i : i + 1])
        step[:, :-1] = np.minimum(step[:, :-1], edits[:, 1:] + 1)
        edits = np.minimum.accumulate(step - steps, axis=1) + steps
        for row in np.flatnonzero(lengths == i + 1):
            best[row] = edits[row].min()
            end[row] = first[row] + i + 1 + edits[row].argmin()
    return best, end


def leaks_in(texts: pa.Array, items: Items) -> pa.Array:
    """The occurrences of benchmark items in each text; code points, end exclusive."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds, data = bounds - bounds[0], plain(raw)
    text, item, band = candidates(data, bounds, items)
    order = np.argsort(items.lengths[item], kind="stable")
    text, item, band = text[order], item[order], band[order]
    edits, ends = np.zeros((2, len(item)), np.int64)
    at = 0
    while at < len(item):
        # Items of about the same length are aligned together.
        some = slice(at, at + max(ALIGNED // int(items.lengths[item[at]]), 1))
        some = slice(at, at + max(ALIGNED // int(items.lengths[item[some]][-1]), 1))
        half = items.budget[item[some]] + 1
        first = band[some] * half + bounds[text[some]]
        bodies = [items.texts[i] for i in item[some]]
        edits[some], ends[some] = align(data, bodies, first, int(half.max()) * 2, bounds[text[some]], bounds[text[some] + 1])
        at = some.stop

    within = edits <= items.budget[item]
    text, item, edits, ends = text[within], item[within], edits[within], ends[within]
    begins = np.maximum(ends - items.lengths[item], bounds[text])
    # Code points before a place: bytes that begin one, added up between all places asked for.
    places = np.unique(np.concatenate([[0], bounds[text], begins, ends]))
    letters = [np.count_nonzero((raw[a:b] & 0xC0) != 0x80) for a, b in zip(places[:-1], places[1:], strict=True)]
    before = np.append(0, np.cumsum(letters, dtype=np.int64))
    origin, begin, end = (before[np.searchsorted(places, x)] for x in (bounds[text], begins, ends))

    results: list[list[dict]] = [[] for _ in range(len(texts))]
    last = None
    for row in np.lexsort((edits, ends, item, text)):
        leak = {
            "item_id": int(items.ids[item[row]]),
            "start": int(begin[row] - origin[row]),
            "end": int(end[row] - origin[row]),
            "edits": int(edits[row]),
        }
        held = results[text[row]]
        if last == (text[row], item[row]) and leak["start"] < held[-1]["end"]:
            if leak["edits"] < held[-1]["edits"]:
                held[-1] = leak
        else:
            held.append(leak)
        last = text[row], item[row]
    kind = pa.struct({"item_id": pa.int64(), "start": pa.int64(), "end": pa.int64(), "edits": pa.int32()})
    return pa.array([sorted(r, key=lambda x: (x["start"], x["item_id"])) for r in results], pa.list_(kind))


def searcher(items: Items):
    """``leaks_in`` for these items, as a function of a text column."""

    def search(texts: pa.Array) -> pa.Array:
        return leaks_in(texts, items)

    return F.arrow_udf(search, LEAKS)


def find_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``documents`` with ``leaks``: the benchmark items found in each text.

    A leak has ``item_id``, ``start``, ``end`` and ``edits``; with edits, the start is exact to
    within their number. Of overlapping places of one item the one with fewest edits is reported.
    Items and texts that are null or shorter than 12 bytes take no part. Repeated items are found
    once per id. An input column named ``leaks`` is replaced.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text")).dropna().distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    searched = F.col(text).cast("string")

    def search(block: int) -> Column:
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        return searcher(Items.of([tuple(r) for r in rows]))(searched)

    if blocks == 1:
        return documents.withColumn("leaks", search(0))
    # One job for each block, so that no task holds two. Texts with leaks are few and known by their digests.
    found = []
    for block in range(blocks):
        leaks = documents.select(F.sha2(searched, 256).alias("_digest"), search(block).alias("_leaks")).filter(F.size("_leaks") > 0)
        found.append(saved(leaks.groupBy("_digest").agg(F.first("_leaks").alias("_leaks")), "leaks"))
    leaks = reduce(DataFrame.union, found).groupBy("_digest").agg(F.flatten(F.collect_list("_leaks")).alias("_leaks"))
    joined = documents.withColumn("_of", F.sha2(searched, 256)).join(leaks, F.col("_of") == F.col("_digest"), "left")
    return joined.withColumn("leaks", F.coalesce("_leaks", F.array().cast(LEAKS))).drop("_of", "_digest", "_leaks")
