"""Token ids of a corpus in compressed binary form.

Ids are stored in ascending order of the documents.  A row of the files is a chunk of whole
documents.  Its ids are cut into blocks of fixed size, every block is transposed into four byte
planes (all lowest bytes, then all second ones, ...), and each plane is compressed by zstandard:
the high planes of small ids are nearly constant and vanish.  A chunk carries the lengths of its
documents and of its compressed planes, so that any block can be read by itself.

The files are Parquet, whose writer leaves complete files only, also when executors are lost.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK_IDS = 65_536
CHUNK_IDS = 4 * BLOCK_IDS
KNOWN_WORDS = 1_000_000
PLANES = 4

CHUNKS = ("part int, part_start long, n_ids long, doc_ids array<long>, lengths array<long>, "
          "plane_sizes array<int>, planes binary")


class WordIds(dict):
    """Ids of words as bytes, encoded on first use.

    For tokenizers that drop white space and never join what it separates.  They lower-case,
    and a letter or digit followed by a full stop or comma always ends a token, so that parts
    common to many words are encoded once.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer, self.parts = tokenizer, {}

    def part(self, text: str) -> bytes:
        ids = self.parts.get(text)
        if ids is None:
            ids = self.parts[text] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return ids

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
            self.parts.clear()
        text = word.decode()
        if text.isascii() and "<" not in text:
            text = text.lower()
            body = text.rstrip(".,")
            plain = body != text and body[-1:].isalnum()
            ids = self.part(body) + self.part(text[len(body):]) if plain else self.part(text)
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False)
            ids = np.array(ids.ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode().split()))


@lru_cache(maxsize=1)
def _word_ids(tokenizer: str) -> WordIds:
    return WordIds(Tokenizer.from_str(tokenizer))


def to_planes(ids: np.ndarray) -> tuple[list[int], bytes]:
    """The compressed byte planes of all blocks of ``ids``, and the size of each."""
    packer = zstandard.ZstdCompressor(level=1)
    planes = [packer.compress(np.ascontiguousarray(plane).tobytes())
              for start in range(0, len(ids), BLOCK_IDS)
              for plane in ids[start:start + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, PLANES).T]
    return [len(p) for p in planes], b"".join(planes)


def from_planes(sizes: list[int], planes: bytes) -> np.ndarray:
    """The ids whose blocks ``to_planes`` compressed."""
    unpacker, blocks, at, read = zstandard.ZstdDecompressor(), [], 0, []
    for size in sizes:
        read.append(np.frombuffer(unpacker.decompress(planes[at:at + size]), np.uint8))
        at += size
        if len(read) == PLANES:
            blocks.append(np.ascontiguousarray(np.stack(read, axis=1)).view("<u4").ravel())
            read = []
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def _chunk(part: int, start: int, doc_ids: list, lengths: list[int], texts: list[bytes]) -> pa.RecordBatch:
    sizes, planes = to_planes(np.frombuffer(b"".join(texts), "<u4"))
    return pa.RecordBatch.from_pylist(
        [{"part": part, "part_start": start, "n_ids": sum(lengths), "doc_ids": doc_ids, "lengths": lengths,
          "plane_sizes": sizes, "planes": planes}],
        schema=pa.schema([("part", pa.int32()), ("part_start", pa.int64()), ("n_ids", pa.int64()),
                          ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                          ("plane_sizes", pa.list_(pa.int32())), ("planes", pa.binary())]))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every text with a word-level tokenizer file and write the ids to ``path``.

    Each document ends with ``end_id``; null and empty texts are that id alone.  Repeated rows are
    all written; documents without an id come first.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer.value)
        part, start = TaskContext.get().partitionId(), 0
        doc_ids, lengths, texts, held = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = words.encode(text.as_py() or "") + end
                doc_ids.append(doc_id.as_py())
                lengths.append(len(ids) // 4)
                texts.append(ids)
                held += lengths[-1]
                if held >= CHUNK_IDS:
                    yield _chunk(part, start, doc_ids, lengths, texts)
                    doc_ids, lengths, texts, start, held = [], [], [], start + held, 0
        if doc_ids:
            yield _chunk(part, start, doc_ids, lengths, texts)

    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(encode, CHUNKS).write.option("compression", "none").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = from_planes(row["plane_sizes"], row["planes"])
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"], pa.int64()),
                 pa.array(row["lengths"], pa.int64()),
                 pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)], pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The chunks in ``path`` with ``start``, the number of ids before each in the whole corpus."""
    chunks = spark.read.parquet(path)
    line = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (chunks.groupBy("part").agg(F.sum("n_ids").alias("ids"))
             .select("part", F.coalesce(F.sum("ids").over(line), F.lit(0)).alias("before")))
    return (chunks.join(F.broadcast(parts), "part")
            .select("doc_ids", "lengths", "plane_sizes", "planes", (F.col("before") + F.col("part_start")).alias("start")))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in ``path``, from its decoded ids."""
    return read_token_files(spark, path).mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def default_tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
