"""Repeated strings of at least 100 bytes across all texts, found by longest-previous-factor arrays.

A byte is repeated if a string of 100 bytes that covers it also starts earlier: in a document
with a smaller id, or earlier in the same one.  The first copy of every string stays.

Suffixes of one collection of texts can't be sorted in one task, so they are dealt out by content.
Every window of 100 bytes has an anchor, the string of 32 bytes in it with the smallest hash.
Equal windows have equal anchors, so only windows whose anchor occurs again elsewhere can be repeated, and all
copies of a window meet in the task that holds its anchor.  There the windows are sorted as
suffixes; the nearest ones before and after in that order that have a smaller position are the
candidates for an earlier match, and the longer of both matches is the longest previous factor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ratewise.llm.storage import checkpointed, rows_with_ids

MATCH = 100
ANCHOR = 32
# Anchors that occur more often are too frequent to meet in one task; their windows are dealt by a hash of their own.
FREQUENT = 2_000

BLOCK = 1 << 20
WINDOWS_AT_ONCE = 200_000
REMEMBERED = 200_000
CHUNK_BYTES = 4 << 20

# ``run`` holds where a run of windows starts and, in its last byte, how many there are.
ANCHORS = "anchor long, id long, run long"
PIECES = "anchor long, id long, start long, end long, piece binary"
SPANS = "id long, start long, end long"

_BYTE_CODES = np.random.default_rng(5).integers(0, 2**63, 256, dtype=np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def string_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of every string of ``width`` bytes in ``data``."""
    hashes, size = _BYTE_CODES[data], 1
    while size < width:
        step = min(size, width - size)
        mixed = hashes[:-step] ^ (hashes[:-step] >> np.uint64(29))
        mixed *= _FACTOR
        mixed += hashes[step:]
        hashes, size = mixed, size + step
    return hashes ^ (hashes >> np.uint64(32))


def window_anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``MATCH`` bytes, the smallest hash of its ``ANCHOR``-byte strings and where the first such starts."""
    low = string_hashes(data, ANCHOR)
    at, size, strings = np.arange(len(low), dtype=np.int32), 1, MATCH - ANCHOR + 1
    while size < strings:
        step = min(size, strings - size)
        right = low[step:] < low[:-step]
        low = np.where(right, low[step:], low[:-step])
        at = np.where(right, at[step:], at[:-step])
        size += step
    return low, at


def _texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a batch (ids, texts) one after another, and where each ends."""
    texts = batch.column(1).cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[ends[0]:ends[-1]], ends[1:] - ends[0]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for every run of windows in a text that share an anchor."""
    for batch in batches:
        data, ends = _texts(batch)
        ids, starts = batch.column(0).to_numpy(), np.r_[0, ends[:-1]]
        for first in range(0, len(data) - MATCH + 1, BLOCK):
            low, at = window_anchors(data[first:first + BLOCK + MATCH - 1])
            place = np.arange(first, first + len(low))
            of = np.searchsorted(ends, place, side="right")
            inside = place + MATCH <= ends[of]
            new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (of[1:] != of[:-1]) | (inside[1:] != inside[:-1])])
            windows = np.diff(np.r_[new, len(low)])[inside[new]]
            new = new[inside[new]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(low[new].view(np.int64)), pa.array(ids[of[new]]),
                 pa.array((place[new] - starts[of[new]]) * 256 + windows)], ["anchor", "id", "run"])


class _FirstCopies:
    """Keeps the first copy of every piece of text that a task sees, so that a piece with many copies leaves the task once."""

    def __init__(self):
        self.first: dict[bytes, tuple[int, int, int]] = {}
        self.later: list[list[int]] = []

    def add(self, piece: bytes, anchor: int, id_: int, start: int) -> None:
        known = self.first.get(piece)
        if known is None:
            self.first[piece] = (id_, start, anchor)
            return
        if (id_, start) < known[:2]:
            self.first[piece] = (id_, start, anchor)
            id_, start = known[:2]
        if self.later and self.later[-1][0] == id_ and self.later[-1][1] <= start <= self.later[-1][2]:
            self.later[-1][2] = max(self.later[-1][2], start + len(piece))
        else:
            self.later.append([id_, start, start + len(piece)])

    def __len__(self) -> int:
        return len(self.first) + len(self.later)

    def taken(self) -> pa.RecordBatch:
        """First copies with their text, and later ones, which are repeated for certain, without it and spread evenly."""
        rows = [(anchor, id_, start, start + len(piece), piece) for piece, (id_, start, anchor) in self.first.items()]
        rows += [(hash((id_, start)), id_, start, end, None) for id_, start, end in self.later]
        self.first, self.later = {}, []
        names = ["anchor", "id", "start", "end", "piece"]
        return pa.RecordBatch.from_arrays(
            [pa.array(values, pa.binary() if name == "piece" else pa.int64())
             for name, values in zip(names, zip(*rows) if rows else ((),) * len(names))], names)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around the anchors that occur again: all their windows."""
    copies = _FirstCopies()
    for batch in batches:
        for id_, text, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            data = text.as_buffer().to_pybytes()
            for run, anchor in zip(*(runs.values.field(i).to_pylist() for i in range(2))):
                start, windows = divmod(run, 256)
                if anchor is None:
                    for at in range(start, start + windows):
                        window = data[at:at + MATCH]
                        copies.add(window, xxhash.xxh3_64_intdigest(window) - 2**63, id_, at)
                else:
                    copies.add(data[start:start + windows + MATCH - 1], anchor, id_, start)
                if len(copies) > REMEMBERED:
                    yield copies.taken()
    yield copies.taken()


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For every value the index of the nearest smaller one before it, or -1; values are distinct."""
    before = np.arange(-1, len(values) - 1)
    open_ = np.arange(len(values))
    while len(open_):
        open_ = open_[(before[open_] >= 0) & (values[before[open_]] > values[open_])]
        before[open_] = before[before[open_]]
    return before


def longest_previous_factors(suffixes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """How much each row of bytes shares with one of smaller position, at the most; positions are distinct."""
    order = np.argsort(suffixes.view(f"S{suffixes.shape[1]}").ravel(), kind="stable")
    placed = positions[order]
    before = previous_smaller(placed)
    after = len(order) - 1 - previous_smaller(placed[::-1])[::-1]
    longest = np.zeros(len(order), np.int64)
    for other in (before, after):
        some = np.flatnonzero((other >= 0) & (other < len(order)))
        different = suffixes[order[some]] != suffixes[order[other[some]]]
        length = np.where(different.any(axis=1), np.argmax(different, axis=1), suffixes.shape[1])
        longest[some] = np.maximum(longest[some], length)
    out = np.empty_like(longest)
    out[order] = longest
    return out


def _repeated(chunk: pa.Table) -> pa.RecordBatch:
    """Spans of the pieces in ``chunk``, which holds all pieces of its anchors, that occur earlier."""
    certain = chunk.filter(pc.is_null(chunk.column("piece")))
    chunk = chunk.filter(pc.is_valid(chunk.column("piece")))
    ids, starts = chunk.column("id").to_numpy(), chunk.column("start").to_numpy()
    data, ends = _texts(pa.RecordBatch.from_arrays([pa.nulls(len(chunk)), chunk.column("piece").combine_chunks()], ["id", "text"]))
    place = np.arange(max(0, len(data) - MATCH + 1))
    of = np.searchsorted(ends, place, side="right")
    place = place[place + MATCH <= ends[of]]
    # A window whose hash stands alone has no earlier copy.
    hashes = string_hashes(data, MATCH)[place] if len(place) else place
    _, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
    by_hash = np.argsort(which[times[which] > 1], kind="stable")
    place, which = place[times[which] > 1][by_hash], which[times[which] > 1][by_hash]
    windows = np.lib.stride_tricks.sliding_window_view(data, MATCH) if len(place) else None
    found = []
    first = 0
    while first < len(place):
        last = np.searchsorted(which, which[min(first + WINDOWS_AT_ONCE, len(place)) - 1], side="right")
        part = place[first:last]
        of = np.searchsorted(ends, part, side="right")
        start = starts[of] + part - np.r_[0, ends[:-1]][of]
        position = np.empty(len(part), np.int64)
        position[np.lexsort((start, ids[of]))] = np.arange(len(part))
        again = longest_previous_factors(windows[part], position) >= MATCH
        found.append((ids[of][again], start[again]))
        first = last
    ids, starts = (np.concatenate([np.empty(0, np.int64), *x]) for x in (zip(*found) if found else ((), ())))
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    new = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (starts[1:] != starts[:-1] + 1)][:len(ids)])
    last = np.r_[new[1:], len(ids)][:len(new)] - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(np.r_[certain.column(name).to_numpy(), values])
         for name, values in (("id", ids[new]), ("start", starts[new]), ("end", starts[last] + MATCH))], ["id", "start", "end"])


def _in_whole_groups(judge: Callable[[pa.Table], pa.RecordBatch], most_bytes: int):
    """Applies ``judge`` to sorted rows in chunks that never split the rows of one anchor."""
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size < most_bytes:
                continue
            table = pa.Table.from_batches(held)
            cut = int(np.searchsorted(table.column(0).to_numpy(), batch.column(0)[-1].as_py()))
            if cut:
                yield judge(table.slice(0, cut))
                held = [pa.RecordBatch.from_pylist(table.slice(cut).to_pylist(), schema=batch.schema)]
                size = held[0].nbytes
        if held:
            yield judge(pa.Table.from_batches(held))
    return judged


def _merged(spans: Column) -> Column:
    """Sorted spans ``(start, end)`` with those that touch or overlap made one."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.concat(F.slice(done, 1, F.size(done) - 1),
                          F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))))
        return (F.when(F.size(done) == 0, F.array(span)).when(last["end"] >= span["start"], joined)
                .otherwise(F.concat(done, F.array(span))))
    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<start: bigint, end: bigint>>"), add)


def _one_text_each(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    if texts.groupBy("id").count().where("count > 1").limit(1).count():
        texts = texts.groupBy("id").agg(F.min("text").alias("text"))
    return texts


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, spans`` for documents with repeated strings; spans are sorted byte ranges ``(start, end)`` that don't touch.

    Null texts are empty, rows without an id are left out, and of several texts under one id the first in
    byte order stands for it.  Other columns don't count.
    """
    return _spans(_one_text_each(docs, id_col, text_col))


def _spans(texts: DataFrame) -> DataFrame:
    texts = texts.where(F.octet_length("text") >= MATCH)
    # Counted where they meet, so that anchors are found and shuffled once.
    times = F.count("*").over(Window.partitionBy("anchor"))
    again = texts.mapInArrow(_anchors, ANCHORS).withColumn("times", times).where("times > 1")
    # Frequent anchors are left out: each of their windows goes its own way.
    run = F.struct("run", F.when(F.col("times") <= FREQUENT, F.col("anchor")).alias("anchor"))
    runs = again.groupBy("id").agg(F.array_sort(F.collect_list(run)).alias("runs"))
    # In order, so that a task that runs again keeps the same first copies.
    pieces = (texts.join(runs, "id").sortWithinPartitions("id")
              .select("id", F.col("text").cast("binary"), "runs").mapInArrow(_pieces, PIECES))
    found = (pieces.repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_in_whole_groups(_repeated, CHUNK_BYTES), SPANS))
    return found.groupBy("id").agg(_merged(F.collect_list(F.struct("start", "end"))).alias("spans"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, spans, kept`` for documents with repeated strings: their spans and the bytes that remain.

    A cut may fall inside a character, so what remains is binary.  Odd rows are treated as in ``repeated_spans``.
    """
    texts = _one_text_each(docs, id_col, text_col)
    spans = checkpointed(_spans(texts))
    return (rows_with_ids(texts, spans.select("id"), "id").join(spans, "id")
            .select("id", "spans", remaining_bytes(F.col("text").cast("binary"), "spans").alias("kept")))


@F.pandas_udf(BinaryType())
def remaining_bytes(text: pd.Series, spans: pd.Series) -> pd.Series:
    """The bytes of a text outside its spans."""
    def cut(data: bytes, gone) -> bytes:
        kept, at = [], 0
        for span in gone:
            kept.append(data[at:span["start"]])
            at = span["end"]
        return b"".join([*kept, data[at:]])
    return pd.Series([cut(t, s) for t, s in zip(text, spans)], dtype=object)
