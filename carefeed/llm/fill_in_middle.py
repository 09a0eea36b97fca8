"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two random units (characters or words) into prefix, middle and suffix.
Cutting needs the number of units before each place, and corpora repeat themselves, so
counts are kept by content. A rolling hash over 32 bytes cuts texts into chunks where
their content says so, and equal passages give equal chunks wherever they stand. A chunk
seen before, compared byte by byte, is not counted again. Its count leaves its first byte
open: whether a unit begins there depends on the byte before it. Sums over the
chunks then lead to the chunk that holds a cut, the only one that is searched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carefeed.llm.frames import pack
from carefeed.llm.texts import WINDOW, bytes_of, rolling_hash, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

#: A chunk ends where this many leading bits of the rolling hash are zero: every 1,024 bytes on average.
CHUNK_BITS = 10
SHORTEST, LONGEST = 64, 8192
#: Bytes of chunks whose counts a task keeps; then it starts anew.
KEPT_BYTES = 32 << 20
_BLOCK = 1 << 20

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_CUTS = "units long, prefix long, middle long, prefix_bytes long, middle_bytes long"

Begins = Callable[[np.ndarray, np.ndarray], np.ndarray]


def character_begins(before: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """Whether a character begins at each byte: UTF-8 marks the bytes that continue one."""
    return (byte & 0xC0) != 0x80


def word_begins(before: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """Whether a word begins at each byte; words end at ASCII white space, which belongs to the word before."""
    return _SPACE[before] & ~_SPACE[byte]


UNITS: dict[str, Begins] = {"characters": character_begins, "words": word_begins}


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the chunks of all texts end, in order; the end of a text ends its last chunk."""
    found = [np.zeros(0, np.int64)]
    for at in range(0, len(data), _BLOCK):
        from_ = max(at - WINDOW + 1, 0)
        rolling = rolling_hash(data[from_ : at + _BLOCK])
        found.append(np.flatnonzero(rolling[at - from_ :] >> np.uint32(32 - CHUNK_BITS) == 0) + at + 1)
    ends = np.concatenate(found)
    text = np.searchsorted(offsets, ends, side="left") - 1
    # The hash must lie within the text, and runs of one character match everywhere or nowhere.
    ends = ends[(ends - offsets[text] >= WINDOW) & (np.diff(ends, prepend=-SHORTEST) >= SHORTEST)]
    ends = np.union1d(ends, offsets[1:][np.diff(offsets) > 0])
    lengths = np.diff(ends, prepend=0)
    parts = -(-lengths // LONGEST)
    place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.minimum(np.repeat(ends - lengths, parts) + (place + 1) * LONGEST, np.repeat(ends, parts))


class UnitCounter:
    """Finds places in texts by unit, and remembers how many units begin in each chunk behind its first byte."""

    def __init__(self, begins: Begins):
        self.begins = begins
        self.known: dict[bytes, int] = {}
        self.held = 0

    def inside(self, chunk: bytes) -> int:
        count = self.known.get(chunk)
        if count is None:
            if self.held > KEPT_BYTES:
                self.known, self.held = {}, 0
            data = np.frombuffer(chunk, np.uint8)
            count = self.known[chunk] = int(np.count_nonzero(self.begins(data[:-1], data[1:])))
            self.held += len(chunk)
        return count

    def cut(self, texts: pa.Array, draws: list[np.ndarray]) -> list[np.ndarray]:
        """Units of each text, units of its prefix and middle, and the bytes of both, for two draws per text."""
        data, offsets = bytes_of(texts)
        ends = chunk_ends(data, offsets)
        starts = np.append(0, ends)[: len(ends)]
        whole = data.tobytes()
        counts = np.fromiter((self.inside(whole[a:b]) for a, b in zip(starts.tolist(), ends.tolist())), np.int64, len(ends))
        before = np.where(np.isin(starts, offsets), ord(" "), data[starts - 1]).astype(np.uint8)
        counts += self.begins(before, data[starts])

        total = np.append(0, np.cumsum(counts))
        at_text = total[np.searchsorted(ends, offsets, side="right")]
        units = np.diff(at_text)
        cuts = np.sort([draw % (units + 1) for draw in draws], axis=0)
        places = [self._places(cut, units, at_text, offsets, data, before, starts, ends, total) for cut in cuts]
        return [units, cuts[0], cuts[1] - cuts[0], places[0], places[1] - places[0]]

    def _places(self, cut, units, at_text, offsets, data, before, starts, ends, total) -> np.ndarray:
        """The byte of each text before which ``cut`` units lie."""
        place = np.where(cut == units, np.diff(offsets), 0)
        within = np.flatnonzero((cut > 0) & (cut < units))
        wanted = at_text[within] + cut[within]
        chunk = np.searchsorted(total, wanted, side="right") - 1
        for text, c, unit in zip(within.tolist(), chunk.tolist(), (wanted - total[chunk]).tolist()):
            part = data[starts[c] : ends[c]]
            begins = self.begins(np.append(before[c], part[:-1]), part)
            place[text] = starts[c] + np.flatnonzero(begins)[unit] - offsets[text]
        return place


def _cutter(unit: str):
    begins = UNITS[unit]

    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        counter = UnitCounter(begins)
        for texts, *draws in batches:
            draws = [d.to_numpy(zero_copy_only=False) for d in draws]
            parts = [counter.cut(texts.slice(a, b - a), [d[a:b] for d in draws]) for a, b in slices(texts)]
            columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 5
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], _names(_CUTS))

    return F.arrow_udf(cut, f"struct<{_CUTS.replace(' long', ':bigint')}>")


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def fill_in_middle(
    documents: DataFrame,
    key: str = "doc_id",
    unit: str = "characters",
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    seed: int = 1,
) -> DataFrame:
    """``documents`` with ``units``, ``form``, ``prefix_units``, ``middle_units`` and ``formatted``.

    ``plain_percent`` of the texts stay as they are. Of the others, ``suffix_first_percent`` put the suffix before the
    prefix. The middle always comes last. Cuts and forms follow from ``key`` and ``seed`` alone, so reruns agree and rows
    with equal keys are cut alike.

    Null texts are empty. Empty texts, and texts that hold one of the marks, stay plain and have null prefix and middle
    units. A null key is the empty one. Columns named like the five added are replaced.
    """
    outputs = ("units", "form", "prefix_units", "middle_units", "formatted")
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)

    def draw(i: int) -> Column:
        return F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long")

    packed = pack(documents, outputs, text=F.coalesce(F.col("text").cast("string"), F.lit("")), digest=digest)
    cut = packed.select("row", "text", "digest", _cutter(unit)("text", draw(0), draw(1)).alias("cut"))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("text") == "") | marked | (draw(2) % 100 >= 100 - plain_percent)
    form = F.when(plain, PLAIN).when(draw(3) % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    formed = cut.select("row", "text", "cut", form.alias("form"))

    data, first, second = F.col("text").cast("binary"), F.col("cut.prefix_bytes"), F.col("cut.middle_bytes")
    prefix = F.substring(data, F.lit(1), first.cast("int")).cast("string")
    middle = F.substring(data, (first + 1).cast("int"), second.cast("int")).cast("string")
    suffix = F.substring(data, (first + second + 1).cast("int"), F.octet_length("text")).cast("string")
    formatted = (
        F.when(F.col("form") == PLAIN, F.col("text"))
        .when(F.col("form") == PREFIX_FIRST, F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    moved = F.col("form") != PLAIN
    return formed.select(
        "row.*",
        F.col("cut.units").alias("units"),
        "form",
        F.when(moved, F.col("cut.prefix")).alias("prefix_units"),
        F.when(moved, F.col("cut.middle")).alias("middle_units"),
        formatted.alias("formatted"),
    )


def restore(formatted: Column, form: Column) -> Column:
    """The original text of ``formatted``."""
    body, middle = F.substring_index(formatted, MIDDLE, 1), F.substring_index(formatted, MIDDLE, -1)
    psm_suffix, spm_prefix = F.substring_index(body, SUFFIX, -1), F.substring_index(body, PREFIX, -1)
    psm_prefix = F.substring_index(F.substring_index(body, SUFFIX, 1), PREFIX, -1)
    spm_suffix = F.substring_index(F.substring_index(body, PREFIX, 1), SUFFIX, -1)
    return (
        F.when(form == PREFIX_FIRST, F.concat(psm_prefix, middle, psm_suffix))
        .when(form == SUFFIX_FIRST, F.concat(spm_prefix, middle, spm_suffix))
        .otherwise(formatted)
    )
