"""Near-duplicate documents by min-max hashing.

Every hash permutation gives two signature values, the smallest and the largest hash
of a document's shingles, so half as many permutations fill a signature.  Bands of
signature values put similar documents into common buckets.  Candidates from buckets
are confirmed on the full shingle sets, so a reported link is always true.

Large groups of copies stay cheap.  Equal shingle sets are folded into one document
first.  Each bucket then links its members to one centre; only members that this
leaves in another component are compared with the rest of their bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from ratewise.llm.components import connected_components
from ratewise.llm.shingles import share_of_shingles_is_at_least, shingle_set
from ratewise.llm.storage import checkpointed, rows_with_ids

SIMILAR_PERCENT = 75

# 48 bands of 5 values: two documents with similarity 0.75 share a bucket with probability 1 - 2e-6.
PERMUTATIONS = 120
BAND_VALUES = 5
BANDS = 2 * PERMUTATIONS // BAND_VALUES
# A sketch keeps 4 bits of each signature value.  Two bits differ, on average, where values differ:
# 120 bits at similarity 0.75, with a standard deviation of 15.5.  Pairs over 4.5 deviations more
# can't be links.
SKETCH_WORDS = 2 * PERMUTATIONS * 4 // 64
MOST_DIFFERENT_BITS = 190
# An odd sketch flips one of 1,024 bits for each shingle.  Two of them differ in no more bits than the
# sets differ in shingles, which rules out pairs for certain.
PARITY_WORDS = 16

_ODD = (np.random.default_rng(7).integers(0, 2**32, PERMUTATIONS, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)
_BAND_FACTORS = np.random.default_rng(8).integers(0, 2**63, (BANDS, BAND_VALUES), dtype=np.uint64) | np.uint64(1)

SIGNED = "id long, n_shingles long, fingerprint binary, bands array<long>, sketch array<long>, parity array<long>"


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest, then the largest hash of the shingles under each permutation."""
    low, high = np.full(PERMUTATIONS, 2**32 - 1, np.uint32), np.zeros(PERMUTATIONS, np.uint32)
    values = (shingles >> np.uint64(16)).astype(np.uint32)
    for start in range(0, len(values), 512):
        hashed = values[start:start + 512, None] * _ODD
        np.minimum(low, hashed.min(axis=0), out=low)
        np.maximum(high, hashed.max(axis=0), out=high)
    return np.concatenate((low, high))


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One bucket key per band for each row of ``signatures``."""
    grouped = signatures.reshape(-1, BANDS, BAND_VALUES).astype(np.uint64)
    keys = (grouped * _BAND_FACTORS).sum(axis=2, dtype=np.uint64)
    return (keys ^ (keys >> np.uint64(32))).view(np.int64)


def sketches(signatures: np.ndarray) -> np.ndarray:
    """Four mixed bits of each signature value, packed into 64-bit words."""
    bits = ((signatures * np.uint32(2654435769)) >> np.uint32(28)).astype(np.uint8)
    return np.ascontiguousarray(bits[:, ::2] << 4 | bits[:, 1::2]).view(np.int64)


def odd_sketch(shingles: np.ndarray) -> np.ndarray:
    """Which of the bits an odd number of shingles falls on."""
    counts = np.bincount((shingles & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64), minlength=64 * PARITY_WORDS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _lists(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * width), pa.array(values.ravel()))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            counts, prints, rows = [], [], np.zeros((part.num_rows, 2 * PERMUTATIONS), np.uint32)
            parity = np.zeros((part.num_rows, PARITY_WORDS), np.int64)
            for i, text in enumerate(part.column(1)):
                shingles = shingle_set(text.as_py())
                counts.append(len(shingles))
                prints.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                rows[i] = signature(shingles)
                parity[i] = odd_sketch(shingles)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(counts, pa.int64()), pa.array(prints, pa.binary()),
                 _lists(band_keys(rows)), _lists(sketches(rows)), _lists(parity)],
                ["id", "n_shingles", "fingerprint", "bands", "sketch", "parity"])


@lru_cache(maxsize=256)
def _cached_set(text: str) -> np.ndarray:
    return shingle_set(text)


@F.pandas_udf(BooleanType())
def _linked(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([share_of_shingles_is_at_least(_cached_set(x), _cached_set(y), SIMILAR_PERCENT)
                      for x, y in zip(a, b)], dtype=bool)


def _different_bits(column: str, words: int) -> Column:
    return F.expr(" + ".join(f"bit_count(l.{column}[{i}] ^ r.{column}[{i}])" for i in range(words)))


def _may_link() -> Column:
    """Whether the sketches of documents ``l`` and ``r`` leave room for a link."""
    different = (100 - SIMILAR_PERCENT) * (F.col("l.n_shingles") + F.col("r.n_shingles"))
    return (((100 + SIMILAR_PERCENT) * _different_bits("parity", PARITY_WORDS) <= different)
            & (_different_bits("sketch", SKETCH_WORDS) <= MOST_DIFFERENT_BITS))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs(a, b)`` whose full shingle sets are similar enough."""
    pairs = checkpointed(pairs)
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    texts = rows_with_ids(texts, ids, "id")
    sides = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
             .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    return checkpointed(sides.where(_linked("text_a", "text_b")).select("a", "b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by a shingle similarity of at least 0.75.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row with an id:
    ``component_id`` is the smallest id that links reach and ``kept`` marks that document.
    Null and empty texts have no shingles and stand alone.  Rows repeated under one id
    get the same group.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    signed = checkpointed(texts.mapInArrow(_sign, SIGNED))
    folded = signed.where("n_shingles > 0").groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    members = checkpointed(signed.select("id", "n_shingles", "fingerprint").join(folded, "fingerprint", "left")
                           .select("id", "n_shingles", F.coalesce("first_id", "id").alias("first_id")))
    firsts = members.where("n_shingles > 0 and id = first_id").select("id").distinct()
    distinct = signed.join(firsts, "id", "left_semi").dropDuplicates(["id"])

    placed = distinct.select("id", F.explode("bands").alias("bucket"))
    centres = placed.groupBy("bucket").agg(F.min("id").alias("centre"), F.count("*").alias("size")).where("size > 1")
    shared = checkpointed(placed.join(centres.drop("size"), "bucket"))

    drawn = distinct.select("id", "n_shingles", "sketch", "parity")
    spokes = (shared.where("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
              .join(drawn.alias("l"), F.col("a") == F.col("l.id")).join(drawn.alias("r"), F.col("b") == F.col("r.id"))
              .where(_may_link()).select("a", "b"))
    links = _confirmed(spokes, texts)
    components = connected_components(links)

    # Members of a bucket that its centre's component doesn't hold meet the whole bucket, once for each pair.
    labelled = (shared.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
                .join(components.toDF("centre", "core"), "centre", "left")
                .withColumn("core", F.coalesce("core", "centre")))
    mixed = labelled.where("component <> core").select("bucket").distinct()
    open_members = checkpointed(
        labelled.join(mixed, "bucket", "left_semi")
        .join(distinct.drop("fingerprint"), "id")
        .select("bucket", "id", "component", (F.col("component") != F.col("core")).alias("outside"),
                "n_shingles", "bands", "sketch", "parity"))
    left, right = open_members.where("outside").alias("l"), open_members.alias("r")
    rest = (left.join(right, (F.col("l.bucket") == F.col("r.bucket")) & (F.col("l.component") != F.col("r.component"))
                      & (~F.col("r.outside") | (F.col("l.id") < F.col("r.id")))
                      & _may_link()
                      & (F.array_min(F.array_intersect("l.bands", "r.bands")) == F.col("l.bucket")))
            .select(F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b")))
    more = _confirmed(rest, texts)
    components = connected_components(components.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))

    return (members.join(components.toDF("first_id", "component"), "first_id", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles",
                    F.coalesce("component", "first_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group; rows without an id stay."""
    extra = near_duplicate_groups(docs, id_col, text_col).where(~F.col("kept")).select(F.col("doc_id").alias(id_col))
    return docs.join(extra.distinct(), id_col, "left_anti").select(docs.columns)
