"""Nearest neighbours by inner product through randomly rotated one-bit codes.

A random orthogonal frame turns each unit vector into many coordinates of which only the
signs are kept, packed into bits, with two correction scalars: the vector's length and how
well its signs align with it.  The codes estimate every inner product with a known error.  A
vector is scored exactly only if its upper bound reaches the k-th best lower bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.storage import checkpointed

TOP = 20
CODE_BITS_PER_DIMENSION = 4
ERROR_WIDTH = 2.5
QUERIES_AT_ONCE = 20_000
COMPARED_AT_ONCE = 256


def frame(dimension: int, seed: int = 3) -> np.ndarray:
    """Random orthonormal rows from ``dimension`` into several times as many coordinates."""
    bits = -(-dimension * CODE_BITS_PER_DIMENSION // 8) * 8
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, dimension)))
    return q.T


@dataclass
class Codes:
    """Packed signs of rotated vectors, their lengths and how well the signs align with them."""

    bits: np.ndarray
    lengths: np.ndarray
    aligned: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, rotation: np.ndarray) -> Codes:
        lengths = np.linalg.norm(vectors, axis=1)
        rotated = (vectors / lengths[:, None]) @ rotation
        return cls(np.packbits(rotated > 0, axis=1), lengths, np.abs(rotated).sum(axis=1) / np.sqrt(rotation.shape[1]))

    def bounds(self, queries: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of the inner products of all ``queries`` with the coded vectors."""
        n_bits = rotation.shape[1]
        signs = np.unpackbits(self.bits, axis=1, count=n_bits).astype(np.float32) * 2 - 1
        raw = (queries @ rotation).astype(np.float32) @ signs.T / np.sqrt(n_bits)
        scale = self.lengths / self.aligned
        error = ERROR_WIDTH * np.sqrt(np.maximum(1 - self.aligned**2, 0) / (n_bits - 1)) * scale
        slack = np.linalg.norm(queries, axis=1)[:, None] * error
        return raw * scale - slack, raw * scale + slack


def nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
            ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its ``k`` best ids here, other than its own, with exact scores; ties to smaller ids."""
    rotation = frame(vectors.shape[1])
    codes = Codes.of(vectors, rotation)
    for start in range(0, len(queries), COMPARED_AT_ONCE):
        part = slice(start, start + COMPARED_AT_ONCE)
        low, high = codes.bounds(queries[part], rotation)
        own = query_ids[part, None] == ids
        low[own] = high[own] = -np.inf
        if len(ids) > k:
            reach = np.partition(low, len(ids) - k, axis=1)[:, len(ids) - k]
        else:
            reach = np.full(len(low), -np.inf)
        for query_id, query, upper, least in zip(query_ids[part], queries[part], high, reach):
            chosen = np.flatnonzero((upper >= least) & (upper > -np.inf))
            # One row's products are always summed in the same order, so equal vectors tie exactly.
            scores = (vectors[chosen] * query).sum(axis=1)
            best = np.lexsort((ids[chosen], -scores))[:k]
            yield int(query_id), ids[chosen][best], scores[best]


def _usable(ids: pa.Array, lists: pa.Array, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the right length without null, non-finite or only zero components."""
    fits = np.asarray(lists.value_lengths().fill_null(-1)) == dimension
    kept = lists.filter(pa.array(fits))
    values = kept.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dimension)
    good = np.isfinite(values).all(axis=1) & values.any(axis=1)
    return ids.to_numpy(zero_copy_only=False)[fits][good], np.ascontiguousarray(values[good])


def nearest_neighbours(vectors: DataFrame, is_query: str, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = TOP) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products for each query vector.

    ``is_query`` is a condition on ``vec_id``; a query is no neighbour of itself.  Rows without an id
    and vectors that are null, zero, of an unusual dimension or hold null or non-finite components
    take no part.  Queries go to all vectors in blocks of some ``QUERIES_AT_ONCE``.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")).where("vec_id is not null")
    dimension, asked = rows.agg(F.mode(F.size("vector"), True), F.count_if(F.expr(is_query))).first()
    dimension, blocks = max(1, dimension or 1), asked // QUERIES_AT_ONCE + 1
    found = None
    for number in range(blocks):
        table = rows.where(is_query).where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow()
        query_ids, queries = _usable(table.column(0).combine_chunks(), table.column(1).combine_chunks(), dimension)
        sent = vectors.sparkSession.sparkContext.broadcast((query_ids, queries))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            query_ids, queries = sent.value
            for batch in batches:
                ids, here = _usable(batch.column(0), batch.column(1), dimension)
                if not len(ids) or not len(queries):
                    continue
                best = list(nearest(ids, here, query_ids, queries, k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([q for q, _, _ in best], [len(i) for _, i, _ in best]).astype(np.int64)),
                     pa.array(np.concatenate([i for _, i, _ in best])), pa.array(np.concatenate([s for _, _, s in best]))],
                    ["query_id", "vec_id", "score"])

        part = rows.mapInArrow(search, "query_id long, vec_id long, score double")
        found = part if found is None else found.union(part)
    line = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (checkpointed(found).withColumn("rank", F.row_number().over(line)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
