"""Nearest vectors by randomly rotated one-bit codes with exact reranking.

Each vector is turned by a random rotation and kept as one sign bit per dimension,
with two correction scalars: its length, and how well the signs match its direction
(RaBitQ; Gao and Long, 2024). Queries are rounded to four bits per dimension, so inner
products are counts of common bits. The estimate has a known error bound: after the
best estimates are measured exactly, only vectors that could still be nearer are.

Vectors and queries are cut into blocks of bounded size. Every pair of blocks is one
group, which searches its own vectors and returns at most k rows per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries of a block.
BLOCK_ROWS = 8192
#: Width of the error bound in standard deviations.
DEVIATIONS = 4.0
QUERY_BITS = 4


def usable(vector: Column) -> Column:
    """False for null, empty and zero vectors and those with null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(dimensions: int, seed: int = 0) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sign codes packed in 64-bit words, lengths, and the match of signs and direction."""
    length = np.sqrt((vectors**2).sum(axis=1))
    turned = (vectors / length[:, None]) @ rotation_of(vectors.shape[1]).T
    bits = np.pad(turned > 0, ((0, 0), (0, -vectors.shape[1] % 64)))
    codes = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
    return codes, length, np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def search(vectors, codes, length, match, ids, query, query_id, k) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of the k vectors nearest to one query, its own id excepted."""
    size = len(query)
    norm = np.sqrt((query**2).sum())
    turned = rotation_of(size) @ (query / norm)
    low, step = turned.min(), max(np.ptp(turned), 1e-12) / (2**QUERY_BITS - 1)
    levels = np.rint((turned - low) / step).astype(np.int64)
    common = np.bitwise_count(codes).sum(axis=1) * low
    for bit in range(QUERY_BITS):
        plane = np.packbits(np.pad((levels >> bit) & 1, (0, -size % 64)).astype(bool), bitorder="little").view(np.uint64)
        common += np.bitwise_count(codes & plane).sum(axis=1) * (step * 2**bit)
    cosine = (2 * common - (low * size + step * levels.sum())) / np.sqrt(size) / match
    error = DEVIATIONS * (np.sqrt(np.maximum(1 - match**2, 0) / max(size - 1, 1)) + step / np.sqrt(12)) / match
    squared = length**2 + norm**2
    estimate = squared - 2 * length * norm * cosine
    lowest = estimate - 2 * length * norm * error
    estimate[ids == query_id] = lowest[ids == query_id] = np.inf

    def distances(places: np.ndarray) -> np.ndarray:
        return np.sqrt(((vectors[places] - query) ** 2).sum(axis=1))

    others = int(np.isfinite(estimate).sum())
    if not others:
        return np.zeros(0, np.int64), np.zeros(0)
    best = np.argpartition(estimate, min(k, others) - 1)[: min(k, others)]
    reach = distances(best).max() ** 2 if others > k else np.inf
    places = np.flatnonzero((lowest <= reach * (1 + 1e-9)) & np.isfinite(estimate))
    places = np.union1d(places, best)
    exact = distances(places)
    order = np.lexsort((ids[places], exact))[:k]
    return places[order], exact[order]


_rotations: dict[int, np.ndarray] = {}


def rotation_of(dimensions: int) -> np.ndarray:
    """The rotation shared by codes and queries, made once per worker."""
    if dimensions not in _rotations:
        _rotations[dimensions] = rotation(dimensions)
    return _rotations[dimensions]


def index_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id``, ``vector``, ``code``, ``length`` and ``match`` of every usable vector with a key."""
    rows = vectors.filter(usable(F.col(vector)) & F.col(key).isNotNull())
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))

    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows: list = [None] * len(batch)
            sizes = np.asarray(batch.value_lengths())
            for size in np.unique(sizes):
                places = np.flatnonzero(sizes == size)
                parts = encode(as_matrix(batch.take(pa.array(places))))
                for place, code, length, match in zip(places, *parts, strict=True):
                    rows[place] = {"code": code.tobytes(), "length": length, "match": match}
            yield pa.array(rows, pa.struct({"code": pa.binary(), "length": pa.float64(), "match": pa.float64()}))

    code = F.arrow_udf(coded, "code binary, length double, match double")("vector")
    return rows.withColumn("coded", code).select("id", "vector", "coded.*")


def nearest(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``id`` and Euclidean ``distance`` of each query's k nearest vectors.

    ``index`` comes from ``index_vectors``; ``queries`` has ``id`` and ``vector``. A query's own id is
    no candidate. Ties go to the smaller id. Vectors are compared with those of the same length
    only. Of rows that share an id, the vector that sorts first counts. Queries without candidates
    have no rows.
    """
    of_vectors, of_queries = (max(1, -(-df.count() // BLOCK_ROWS)) for df in (index, queries))

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    vectors = index.withColumn("vector_block", block(of_vectors)).withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(of_queries - 1)))
    )
    wanted = queries.select(
        "id",
        "vector",
        block(of_queries).alias("query_block"),
        F.explode(F.sequence(F.lit(0), F.lit(of_vectors - 1))).alias("vector_block"),
    )
    keys = ["size", "vector_block", "query_block"]

    def first_of_each(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = rows["id"].to_numpy()
        matrix = as_matrix(rows["vector"].combine_chunks())
        order = np.lexsort((*matrix.T[::-1], ids)) if len(np.unique(ids)) < len(ids) else np.argsort(ids)
        order = order[np.unique(ids[order], return_index=True)[1]]
        return order, ids[order], matrix[order]

    def search_block(have: pa.Table, want: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if have.num_rows and want.num_rows:
            order, ids, matrix = first_of_each(have)
            codes = np.frombuffer(b"".join(have["code"].take(order).to_pylist()), np.uint64).reshape(len(ids), -1)
            length, match = (have[c].to_numpy()[order] for c in ("length", "match"))
            for query_id, query in zip(*first_of_each(want)[1:], strict=True):
                places, exact = search(matrix, codes, length, match, ids, query, query_id, k)
                found += [(query_id, i, d) for i, d in zip(ids[places], exact, strict=True)]
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["query_id", "id", "distance"])

    blocks = [df.withColumn("size", F.size("vector")).groupBy(*keys) for df in (vectors, wanted)]
    found = blocks[0].cogroup(blocks[1]).applyInArrow(search_block, "query_id long, id long, distance double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "distance")
