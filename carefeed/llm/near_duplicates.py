"""Near-duplicate documents: BagMinHash signatures, banding, and exact multiset overlap.

A document is a multiset of word shingles, and similarity is weighted Jaccard:
the sum of the smaller counts over the sum of the larger. BagMinHash (Ertl, 2018)
gives each shingle Poisson processes over time and weight, split into the weight
ranges (0, 1], (1, 2], (2, 4], ...; a document sees the points up to its count.
A signature register keeps its earliest point, so two registers agree with
probability equal to the similarity. Points are only drawn up to the time by
which a document's registers are full.

Documents that share a band of registers are candidates. They are not paired with
each other: each band's members are compared with one leader, exactly, on their
texts, and bands whose members end up in one class are done. In the others, members
that are similar to the leader itself are done too: by the triangle inequality, all
their links lead to members near the leader, which wait until they have led. Members
that only a chain connects with the leader wait as well. What is left after two rounds gets longer signatures, and
members of different classes are compared, on their texts, wherever these leave a similarity of 0.8 possible.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carefeed.llm.frames import pack, saved
from carefeed.llm.words import mixed, shingles_of
from carefeed.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: At a similarity of 0.8 all 32 bands differ in 3 of 1,000 pairs; at 0.5, 12 in 100 share one.
BANDS, BAND_REGISTERS = 32, 8
LEADER_ROUNDS = 2
#: Registers of the longer signatures, in words of 64, and bits kept of each.
SKETCH_WORDS, SKETCH_BITS = 16, 2
#: At a similarity of 0.8 the kept bits of 154 registers differ on average; 200 are four deviations more.
MOST_DIFFERENT = 200
#: Texts signed at a time, which bounds a task's memory.
SIGNED_TEXTS = 256


def multiset(shingles: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (shingle, owner) pairs and how often each occurs."""
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    first = np.ones(len(order), bool)
    first[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(first)
    return shingles[at], owner[at], np.diff(np.append(at, len(order)))


def signatures(texts: pa.Array, registers: int) -> np.ndarray:
    """One row of registers per text; a text without words has infinite ones."""
    shingles, owner, counts = multiset(*shingles_of(texts, SHINGLE_WORDS))
    signed = np.full(len(texts) * registers, np.inf)
    weight = np.bincount(owner, counts, minlength=len(texts))
    until = (np.log(registers) + 3) / np.maximum(weight, 1)
    open_texts = weight > 0
    while open_texts.any():
        mine = open_texts[owner]
        element, text, count = shingles[mine], owner[mine], counts[mine]
        low, high = 0, 1
        while len(element):
            _points(signed, registers, element, text, count, low, high, until)
            more = count > high
            element, text, count = element[more], text[more], count[more]
            low, high = high, high * 2
        open_texts &= np.isinf(signed.reshape(-1, registers)).any(axis=1)
        until = until * 2
    return signed.reshape(-1, registers)


def _points(signed, registers, element, text, count, low, high, until) -> None:
    """Enter the points of weight range (low, high], in order of time, up to each text's end."""
    state = mixed(element + np.uint64(high))
    time = np.zeros(len(element))
    while len(state):
        state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)) + 0.5) / 2.0**53) / (registers * (high - low))
        going = time < until[text]
        state, time, text, count = state[going], time[going], text[going], count[going]
        place = mixed(state ^ np.uint64(0xA0761D6478BD642F))
        register = (place % np.uint64(registers)).astype(np.int64)
        height = low + (high - low) * ((place >> np.uint64(32)) / 2.0**32)
        seen = height < count
        np.minimum.at(signed, text[seen] * registers + register[seen], time[seen])


def band_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """One key per band; null for a text without words."""
    for texts in batches:
        keys = []
        for at in range(0, len(texts), SIGNED_TEXTS):
            signed = signatures(texts.slice(at, SIGNED_TEXTS), BANDS * BAND_REGISTERS)
            bits = signed.view(np.uint64).reshape(-1, BANDS, BAND_REGISTERS)
            key = np.zeros(bits.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(BAND_REGISTERS):
                key = mixed(key * np.uint64(0xD6E8FEB86659FD93) + bits[:, :, k])
            keys += [None if np.isinf(s[0]) else k for s, k in zip(signed, key.view(np.int64), strict=True)]
        yield pa.array(keys, pa.list_(pa.int64()))


def sketches(texts: pa.Array) -> pa.Array:
    """A few bits of every register of the longer signature: the lowest ones of all, then the next."""
    found = []
    for at in range(0, len(texts), SIGNED_TEXTS):
        bits = mixed(signatures(texts.slice(at, SIGNED_TEXTS), 64 * SKETCH_WORDS).view(np.uint64))
        found += np.hstack([np.packbits(bits >> np.uint64(k) & np.uint64(1) > 0, axis=1).view(np.int64) for k in range(SKETCH_BITS)]).tolist()
    return pa.array(found, pa.list_(pa.int64()))


def overlap(a: pa.Array, b: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of the texts' shingles, computed exactly."""
    result = np.zeros(len(a))
    for at in range(0, len(a), SIGNED_TEXTS):
        one, of_one = shingles_of(a.slice(at, SIGNED_TEXTS), SHINGLE_WORDS)
        two, of_two = shingles_of(b.slice(at, SIGNED_TEXTS), SHINGLE_WORDS)
        owner = np.concatenate([of_one * 2, of_two * 2 + 1])
        shingles, owner, counts = multiset(np.concatenate([one, two]), owner)
        size = len(a.slice(at, SIGNED_TEXTS))
        both, pair, times = multiset(shingles, owner // 2)
        order = np.lexsort((shingles, owner // 2))
        begins = np.cumsum(times) - times
        smaller = np.where(times == 2, np.minimum.reduceat(counts[order], begins), 0) if len(both) else times
        common = np.bincount(pair, smaller, minlength=size)
        total = np.bincount(owner // 2, counts, minlength=size)
        result[at : at + size] = common / np.maximum(total - common, 1)
    return pa.array(result)


def _different_registers(a: str, b: str) -> Column:
    """In how many registers two sketches differ."""
    count = F.lit(0)
    for word in range(SKETCH_WORDS):
        differing = F.lit(0).cast("long")
        for at in range(word, SKETCH_BITS * SKETCH_WORDS, SKETCH_WORDS):
            differing = differing.bitwiseOR(F.col(a)[at].bitwiseXOR(F.col(b)[at]))
        count = count + F.bit_count(differing)
    return count


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``leader``, ``member`` and ``similarity`` of pairs of contents."""
    leading, led = texts.toDF("leader", "leading_text"), texts.toDF("member", "member_text")
    both = pairs.join(leading, "leader").join(led, "member")
    similarity = F.arrow_udf(overlap, "double")("leading_text", "member_text")
    return saved(both.select("leader", "member", similarity.alias("similarity")), "compared")


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` joined by further ``links``; only whole classes are followed, not their members again."""
    for end in ("a", "b"):
        links = links.join(classes, links[end] == classes["node"], "left")
        links = links.withColumn(end, F.coalesce("component", end)).select("a", "b")
    grown = connected_components(links.filter("a <> b"))
    known = classes.join(grown.toDF("component", "into"), "component", "left")
    known = known.select("node", F.coalesce("into", "component").alias("component"))
    return saved(known.union(grown.join(classes, "node", "left_anti")), "classes")


def similar_contents(contents: DataFrame, texts: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all contents that a chain of similar texts connects with others.

    ``contents`` has ``content`` and its ``bands``; ``texts`` has ``content`` and ``text``.
    """
    members = contents.select("content", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = saved(members.join(sizes, "band"), "band-members")
    # The text that most others were edited from shares most bands, so it leads first.
    popular = members.groupBy("content").agg(F.sum("n").alias("meets"))
    placed = members.drop("n").join(popular, "content").withColumn("class", F.col("content"))
    placed = saved(placed, "band-classes")
    texts = texts.join(popular.select("content"), "content").groupBy("content").agg(F.first("text").alias("text"))
    texts = saved(texts, "band-texts")

    waiting = placed.withColumn("near", F.lit(False))
    classes = None
    for turn in range(LEADER_ROUNDS + 1):
        leaders = waiting.select("band", F.struct("meets", "content", "class").alias("first"))
        if turn < LEADER_ROUNDS:
            leaders = leaders.groupBy("band").agg(F.max("first").alias("first"))
        leaders = leaders.select("band", F.col("first.content").alias("leader"), F.col("first.class").alias("led"))
        led, apart = placed.withColumnRenamed("content", "member"), F.expr("member <> leader")
        if turn == LEADER_ROUNDS:
            led = led.join(waiting.select("band").distinct(), "band", "left_semi")
            compared = texts.join(led.select(F.col("member").alias("content")), "content", "left_semi")
            signed = saved(compared.select("content", F.arrow_udf(sketches, "array<bigint>")("text").alias("sketch")), "sketches")
            led = led.join(signed.toDF("member", "sketch"), "member")
            leaders = leaders.join(signed.toDF("leader", "leading_sketch"), "leader")
            apart = F.expr("class <> led") & (_different_registers("sketch", "leading_sketch") <= MOST_DIFFERENT)
        meetings = led.join(leaders, "band").filter(apart)
        found = _compared(meetings.select("leader", "member").distinct(), texts)
        similar = found.filter(F.col("similarity") >= SIMILARITY).select("leader", "member").toDF("a", "b")
        # Links within a class add nothing, so bands that hold one class are done.
        if classes is None:
            classes = connected_components(similar)
        elif not similar.isEmpty():
            classes = _merged(classes, similar)
        if turn == LEADER_ROUNDS:
            break
        placed = placed.join(classes, placed["content"] == classes["node"], "left").select(
            "band", "content", "meets", F.coalesce("component", "class").alias("class")
        )
        placed = saved(placed, "band-classes")
        mixed_bands = placed.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high"))
        placed = placed.join(mixed_bands.filter("low <> high").select("band"), "band")
        # Elsewhere a member is done if it is similar to the leader itself and was never merely near one.
        close = found.filter(F.col("similarity") >= 2 * SIMILARITY - 1 - 1e-9)
        close = meetings.join(close, ["leader", "member"]).select(
            "band", F.col("member").alias("content"), (F.col("similarity") >= SIMILARITY).alias("direct")
        )
        waiting = (
            placed.join(waiting.select("band", "content", "near"), ["band", "content"])
            .join(close.distinct(), ["band", "content"], "left")
            .join(leaders.select("band", "leader"), "band")
            .withColumn("near", F.col("near") | F.coalesce(~F.col("direct"), F.lit(False)))
            .filter("content <> leader AND (near OR direct IS NULL)")
        )
        waiting = saved(waiting.select("band", "content", "meets", "class", "near"), "waiting")
        if waiting.isEmpty():
            break
    return classes


def near_duplicate_classes(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with ``class_id``, the smallest key of the document's class, and ``kept``.

    A class joins documents connected by pairs with a similarity of 0.8 or more over
    runs of five words; equal texts always share one. ``kept`` marks one row of each
    class, the one with the smallest key. Texts without words, null ones included, are
    equal to each other only if they are the same. Null keys come last; a class
    of null keys has a null ``class_id``. Input columns named like the two are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = pack(
        documents,
        ("class_id", "kept"),
        id=F.monotonically_increasing_id(),
        key=F.col(key),
        content=F.unhex(F.md5(whole)),
        bands=F.arrow_udf(band_keys, "array<bigint>")(whole),
    )
    rows = saved(rows, "signed-documents")
    contents = rows.groupBy("content").agg(F.first("bands").alias("bands"))
    classes = similar_contents(contents, rows.select("content", F.col("row")[text].alias("text")))
    classes = classes.withColumnRenamed("node", "content")
    placed = rows.select("id", "key", "content").join(classes, "content", "left")
    placed = placed.select("id", "key", F.coalesce("component", "content").alias("class"))
    first = F.min(F.struct(F.col("key").isNull().alias("none"), "key", "id"))
    firsts = placed.groupBy("class").agg(first.alias("first"))
    chosen = placed.join(firsts, "class").select(
        "id", F.col("first.key").alias("class_id"), (F.col("id") == F.col("first.id")).alias("kept")
    )
    return rows.select("id", "row").join(chosen, "id").select("row.*", "class_id", "kept")
