"""How far the vocabulary of each source lies from that of the others in its language.

Only terms found in enough documents count, and most distinct terms are not: they are
typing errors, names and debris. Iceberg prefix refinement finds the others without
counting every term of the corpus. A term cannot be in more documents than its first
bytes are. So documents are counted for short prefixes first, those below the threshold
are discarded with all that begins with them, and only what is left is counted by longer
prefixes and at last by whole terms.

Documents are read once. Each task counts its own documents by prefix and by term, so a
frequent term is one row for each few megabytes of text, however often it occurs.

Chances are whole numbers of a billionth with one occurrence added to each term, and the
divergence of two of them is (p - q)^2 / q, rounded down. All arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carefeed.llm.frames import saved
from carefeed.llm.texts import bytes_of, slices

#: Bytes of the prefixes that are refined one after the other, before whole terms.
PREFIXES = (4, 8)
BILLION = 1_000_000_000
#: Bytes of text counted together: the more, the fewer rows for frequent terms, and the more memory.
COUNTED_BYTES = 16 << 20

_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
#: A term is a run of ASCII letters and of all characters beyond ASCII; only ASCII letters lose their case.
_IN_TERM = _CAPITAL | ((_BYTES >= ord("a")) & (_BYTES <= ord("z"))) | (_BYTES >= 0x80)
_LOWER = np.where(_CAPITAL, _BYTES + 32, _BYTES).astype(np.uint8)

_COUNTS = "lang string, source string, prefix int, term binary, docs long, occurrences long"


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts, and the text each is from."""
    data, offsets = bytes_of(texts)
    inside = _IN_TERM[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts = offsets[:-1][offsets[:-1] < len(data)]
    begins[starts] = inside[starts]
    letters = _LOWER[data[inside]]
    ends = np.append(np.flatnonzero(begins[inside]), len(letters)).astype(np.int64)
    owner = np.searchsorted(offsets[1:], np.flatnonzero(begins), side="right")
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(letters)]
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, buffers), owner


def _summed(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """The distinct keys in order, and the sum of each value over the rows of a key."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[: len(ranked)])
    return [ranked[first], *[np.add.reduceat(v[order], first) if len(first) else v[:0] for v in values]]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and occurrences of each term by language and source, and documents of each prefix by language."""
    for batch in batches:
        for at, to in slices(batch["text"], COUNTED_BYTES):
            rows = batch.slice(at, to - at)
            lang, source = rows["lang"].dictionary_encode(), rows["source"].dictionary_encode()
            lang_of, source_of = (x.indices.to_numpy(zero_copy_only=False).astype(np.int64) for x in (lang, source))
            found, owner = terms_of(rows["text"])
            coded = found.dictionary_encode()
            names, size = coded.dictionary, max(len(coded.dictionary), 1)
            codes = owner * size + coded.indices.to_numpy(zero_copy_only=False)
            codes, times = _summed(codes, np.ones(len(codes), np.int64))
            owner, ids = np.divmod(codes, size)

            def counted(group, keys, width, prefix, terms, times=None):
                """Rows for each group and key; a document is in ``keys`` once for each of its own."""
                sums = _summed(group * width + keys, np.ones(len(keys), np.int64), *([] if times is None else [times]))
                group, key = np.divmod(sums[0], width)
                of_lang, of_source = (group, None) if prefix else np.divmod(group, len(source.dictionary))
                columns = [
                    lang.dictionary.take(pa.array(of_lang)),
                    pa.nulls(len(key), pa.string()) if prefix else source.dictionary.take(pa.array(of_source)),
                    pa.array(np.full(len(key), prefix, np.int32)),
                    terms.take(pa.array(key)).cast(pa.binary()),
                    pa.array(sums[1]),
                    pa.nulls(len(key), pa.int64()) if prefix else pa.array(sums[2]),
                ]
                return pa.RecordBatch.from_arrays(columns, ["lang", "source", "prefix", "term", "docs", "occurrences"])

            for length in PREFIXES:
                short = pc.binary_slice(names, 0, length).dictionary_encode()
                width = max(len(short.dictionary), 1)
                of_term = short.indices.to_numpy(zero_copy_only=False).astype(np.int64)
                doc, key = np.divmod(np.unique(owner * width + of_term[ids]), width)
                yield counted(lang_of[doc], key, width, length, short.dictionary)
            group = lang_of[owner] * len(source.dictionary) + source_of[owner]
            yield counted(group, ids, size, 0, names, times)


def kept_terms(documents: DataFrame, least_documents: int = 3) -> DataFrame:
    """The terms found in at least ``least_documents`` documents of their language.

    Columns: ``lang``, ``term`` and ``counts``, which maps each source that has the term to its occurrences there.
    Null texts have no terms; a null language or source is the empty one.
    """
    read = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = saved(read.mapInArrow(_count_terms, _COUNTS), "term-counts")
    known = None
    for length in (*PREFIXES, 0):
        # The prefix stays in the grouping key, so rows dealt by it for the join need no second shuffle.
        rows = counts.filter(F.col("prefix") == length)
        keys = ["lang", "term"]
        if known is not None:
            rows = rows.withColumn("known", F.substring("term", 1, known[0])).join(known[1], ["lang", "known"], "left_semi")
            keys = ["lang", "known", "term"]
        if length:
            frequent = rows.groupBy(*keys).agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= least_documents)
            known = length, saved(frequent.select("lang", F.col("term").alias("known")), "term-prefixes")
    by_source = rows.groupBy(*keys, "source").agg(F.sum("docs").alias("docs"), F.sum("occurrences").alias("occurrences"))
    counts = F.map_from_entries(F.collect_list(F.struct("source", "occurrences")))
    terms = by_source.groupBy(*keys).agg(F.sum("docs").alias("docs"), counts.alias("counts"))
    return terms.filter(F.col("docs") >= least_documents).select("lang", F.col("term").cast("string").alias("term"), "counts")


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Divergence of every two sources of a language, summed over the terms of a task.

    Each row holds a term's chance in every source. Sums are kept by pair, so no rows are made for a term's pairs.
    """
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        coded = batch["lang"].dictionary_encode()
        for code, lang in enumerate(coded.dictionary.to_pylist()):
            rows = batch["chances"].filter(pc.equal(coded.indices, code))
            for at in range(0, len(rows), 1024):
                some = rows.slice(at, 1024)
                p = pc.list_flatten(some).to_numpy(zero_copy_only=False).reshape(len(some), -1)
                total = sums.setdefault(lang, np.zeros((p.shape[1], p.shape[1]), np.int64))
                for i in range(p.shape[1]):
                    total[i] += ((p[:, i : i + 1] - p) ** 2 // p).sum(axis=0)
    for lang, total in sums.items():
        for i, row in enumerate(total):
            n = len(row)
            columns = [pa.array([lang] * n), pa.array(np.full(n, i, np.int32)), pa.array(np.arange(n, dtype=np.int32)), pa.array(row)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "i", "j", "value"])


def audit_sources(documents: DataFrame, least_documents: int = 3, top: int = 200) -> DataFrame:
    """How far each source of a language lies from the others, and the terms that set it apart.

    One row per finding: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair`` the
    item is another source of the language and the value their divergence over all kept terms. In part ``term`` it is
    one of the ``top`` terms that are likelier in the source than in the whole language.

    Null texts have no terms; null languages and sources are empty ones. Sources without terms are compared too. Equal
    values are ranked by item. An empty table gives no rows; other columns of the documents play no part.
    """
    kept = saved(kept_terms(documents, least_documents), "kept-terms")
    each = kept.select("lang", F.explode("counts").alias("source", "occurrences"))
    sizes = each.groupBy("lang", "source").agg(F.sum("occurrences").alias("n"))
    blank = F.lit("")
    occurring = documents.select(F.coalesce("lang", blank).alias("lang"), F.coalesce("source", blank).alias("source")).distinct()
    groups = occurring.join(sizes, ["lang", "source"], "left").fillna(0, ["n"])
    listed = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("sources"), F.sum("n").alias("all_n"))
    vocabulary = kept.groupBy("lang").agg(F.count("*").alias("v"))
    langs = saved(listed.join(vocabulary, "lang", "left").fillna(0, ["v"]), "source-sizes")

    def chance(count: str, n: str) -> str:
        """A billionth each; as decimals, since a large corpus exceeds 64 bits here."""
        return f"1 + CAST({BILLION} AS DECIMAL(10, 0)) * CAST({count} + 1 AS DECIMAL(20, 0)) DIV ({n} + v)"

    in_source = "coalesce(element_at(counts, s.source), 0)"
    chances = kept.join(langs, "lang").select("lang", F.expr(f"transform(sources, s -> {chance(in_source, 's.n')})").alias("chances"))
    summed = chances.mapInArrow(_pair_sums, "lang string, i int, j int, value long")
    summed = summed.groupBy("lang", "i", "j").agg(F.sum("value").alias("value"))
    one = langs.select("lang", F.posexplode("sources").alias("i", "of"), "sources")
    two = one.select("lang", "i", F.col("of.source").alias("source"), F.posexplode("sources").alias("j", "other")).filter("i <> j")
    pairs = two.join(summed, ["lang", "i", "j"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), F.col("other.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value")
    )

    own = langs.select("lang", "all_n", "v", F.explode("sources").alias("of")).select("lang", "all_n", "v", "of.*")
    everywhere = F.expr("aggregate(map_values(counts), 0L, (a, c) -> a + c)").alias("all_count")
    found = kept.select("lang", "term", everywhere, F.explode("counts").alias("source", "occurrences"))
    ratio = found.join(own, ["lang", "source"]).selectExpr("lang", "source", "term", f"{chance('occurrences', 'n')} AS p", f"{chance('all_count', 'all_n')} AS q")
    terms = ratio.filter("p > q").selectExpr("lang", "source", "'term' AS part", "term AS item", "(p - q) * (p - q) DIV q AS value")

    def ranked(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.withColumn("rank", F.row_number().over(order))

    return ranked(pairs).unionByName(ranked(terms).filter(F.col("rank") <= top))
