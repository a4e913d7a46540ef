"""Spelling variants: words that differ from a much more frequent word by one letter.

Words are arranged in a trie by their letter counts: one level for every letter of ``LETTERS``
and a last one for all others.  One inserted, deleted or replaced letter changes counts by one
surplus and one deficit at most, so a search goes down the trie depth-first with that budget, for many
words at once, and compares letters only with the words of the leaves that it reaches.

Tasks share the trie by its top: word length and the first counts.  Every word is stored
in one cell and sent to the few cells that one edit away can lead to, in one direction for each pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.storage import checkpointed

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 7
LEAST_COUNT = 2
FORM_TIMES = 10

# Frequent letters of languages in Latin script; the trie has a level for each, in this order.
LETTERS = "etnaiorshludcmgpfbqw"
LEVELS = len(LETTERS) + 1
# Counts are held up to this one, so that a cell fits in a long; equal and neighbouring counts stay so.
MOST = 13

# Cells are made so small that one holds about this many words.
CELL_WORDS = 50_000
CHUNK_ROWS = 100_000
PAIRS_AT_ONCE = 500_000
# Longer words are compared one by one.
WIDTH = 32

ROUTED = "cell long, word string, n long, surplus int, deficit int, shorter int"
NEAR = "word string, n_near long, best string, best_n long"


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, word`` for every run of letters in the texts, with A-Z in lower case; null texts have none."""
    lowered = F.translate(text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(F.split(lowered, LETTER_RUN.replace("[", "[^"))).alias("word")
                       ).where("word <> ''")


def _flat(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points of ``words`` in one array, and the length of each word."""
    return (np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32),
            np.fromiter(map(len, words), np.int64, len(words)))


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each word has each letter of ``LETTERS``, and any other, up to ``MOST``."""
    points, lengths = _flat(words)
    level = np.full(256, LEVELS - 1, np.int64)
    level[[ord(c) for c in LETTERS]] = np.arange(LEVELS - 1)
    levels = level[np.minimum(points, 255)]
    counts = np.bincount(np.repeat(np.arange(len(words)), lengths) * LEVELS + levels, minlength=len(words) * LEVELS)
    return np.minimum(counts.reshape(-1, LEVELS), MOST)


def _cells(lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One number for a word length and the first counts."""
    cell = np.minimum(lengths, 255)
    for column in counts.T:
        cell = cell * 16 + column
    return cell


def _route(depth: int):
    """Sends every word to its own cell and to those where a word one edit away may be."""
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            counts, lengths = letter_counts(words)[:, :depth], np.fromiter(map(len, words), np.int64, len(words))

            def rows(change: dict[int, int], surplus: int, deficit: int, shorter: int) -> pa.RecordBatch:
                new = counts.copy()
                for level, by in change.items():
                    new[:, level] += by
                fits = ((new >= 0) & (new <= MOST)).all(axis=1)
                part = batch.filter(pa.array(fits))
                return pa.RecordBatch.from_arrays(
                    [pa.array(_cells(lengths - shorter, new)[fits]), part.column(0), part.column(1),
                     *(pa.array(np.full(part.num_rows, x, np.int32)) for x in (surplus, deficit, shorter))],
                    ["cell", "word", "n", "surplus", "deficit", "shorter"])

            # What the first counts already spend is gone from the budget; -1 marks words in their own cell.
            yield rows({}, 1, 1, -1).set_column(0, "cell", pa.array(_cells(lengths, counts)))
            yield rows({}, 0, 1, 1)
            for i in range(depth):
                yield rows({i: 1}, 0, 1, 0)
                yield rows({i: -1}, 0, 0, 1)
                for j in range(i + 1, depth):
                    yield rows({i: 1, j: -1}, 0, 0, 0)
    return route


def one_edit_apart(long: str, short: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other; ``long`` isn't the shorter."""
    at = next((i for i, (a, b) in enumerate(zip(long, short)) if a != b), len(short))
    return long != short and long[at + 1:] == short[at + (len(long) == len(short)):]


class _Words:
    """The words of some cells, their trie, and the search in it."""

    def __init__(self, words: list[str], cells: np.ndarray, own: np.ndarray, depth: int):
        self.words, self.counts = words, letter_counts(words)
        points, self.lengths = _flat(words)
        alphabet, codes = np.unique(points, return_inverse=True)
        starts = np.cumsum(self.lengths) - self.lengths
        offset = np.arange(len(points)) - np.repeat(starts, self.lengths)
        seen = offset < WIDTH
        self.letters = np.zeros((len(words), WIDTH + 1), np.min_scalar_type(len(alphabet) + 1))
        self.letters[np.repeat(np.arange(len(words)), self.lengths)[seen], offset[seen]] = codes[seen] + 1

        self.roots = np.unique(cells[own])
        node = np.searchsorted(self.roots, cells[own])
        self.children, nodes = {}, len(self.roots)
        for level in range(depth, LEVELS):
            # A column for every count, with one more on each side for counts that nothing has.
            branches, node = np.unique(node * (MOST + 3) + self.counts[own, level] + 1, return_inverse=True)
            table = np.full(nodes * (MOST + 3), -1, np.int32)
            table[branches] = np.arange(len(branches), dtype=np.int32)
            self.children[level], nodes = table.reshape(-1, MOST + 3), len(branches)
        order = np.argsort(node, kind="stable")
        self.stored, self.leaf_ends = own[order], np.cumsum(np.bincount(node, minlength=nodes))

    def search(self, rows: np.ndarray, nodes: np.ndarray, surplus: int, deficit: int, level: int) -> Iterator[tuple]:
        """``(rows, leaves)`` that the budget lets rows at ``nodes`` reach."""
        if level == LEVELS:
            yield rows, nodes
            return
        counts = self.counts[rows, level] + 1
        for by, more, fewer in ((0, surplus, deficit), (1, surplus - 1, deficit), (-1, surplus, deficit - 1)):
            if more >= 0 and fewer >= 0:
                child = self.children[level][nodes, counts + by]
                alive = child >= 0
                if alive.any():
                    yield from self.search(rows[alive], child[alive], more, fewer, level + 1)

    def pairs(self, rows: np.ndarray, leaves: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Every row with every word of its leaf, some at a time."""
        sizes = np.diff(self.leaf_ends, prepend=0)[leaves]
        ends = np.cumsum(sizes)
        for start in range(0, int(ends[-1]) if len(ends) else 0, PAIRS_AT_ONCE):
            at = np.arange(start, min(start + PAIRS_AT_ONCE, ends[-1]))
            of = np.searchsorted(ends, at, side="right")
            yield rows[of], self.stored[self.leaf_ends[leaves[of]] - (ends[of] - at)]

    def verified(self, a: np.ndarray, b: np.ndarray, shorter: int) -> np.ndarray:
        """Which pairs are one edit apart, where words ``b`` are ``shorter`` by 0 or 1."""
        fits = self.lengths[a] - self.lengths[b] == shorter
        wide = fits & (self.lengths[a] > WIDTH)
        left, right = self.letters[a], self.letters[b]
        different = left != right
        if shorter:
            # From the first difference on, the longer word must go on as the shorter one does, one letter later.
            later = left[:, 1:] != right[:, :-1]
            last = np.where(later.any(axis=1), WIDTH - 1 - np.argmax(later[:, ::-1], axis=1), -1)
            near = last < np.argmax(different, axis=1)
        else:
            near = np.count_nonzero(different, axis=1) == 1
        near &= fits
        for i in np.flatnonzero(wide):
            near[i] = one_edit_apart(self.words[a[i]], self.words[b[i]])
        return near


def _near_words(chunk: pa.Table, depth: int) -> pa.RecordBatch:
    """For every row of whole cells, how many words near it were found and the most frequent of them."""
    cells, n, surplus, deficit, shorter = (chunk.column(c).to_numpy() for c in ("cell", "n", "surplus", "deficit", "shorter"))
    words = chunk.column("word").to_pylist()
    rank = np.empty(len(words), np.int64)
    rank[sorted(range(len(words)), key=lambda i: (-n[i], words[i]))] = np.arange(len(words))
    found, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    own = np.flatnonzero(shorter < 0)
    if len(own):
        trie = _Words(words, cells, own, depth)
        for kind in {(1, 1, -1), (0, 1, 1), (0, 1, 0), (0, 0, 1), (0, 0, 0)}:
            rows = np.flatnonzero((surplus == kind[0]) & (deficit == kind[1]) & (shorter == kind[2]))
            root = np.minimum(np.searchsorted(trie.roots, cells[rows]), len(trie.roots) - 1)
            held = trie.roots[root] == cells[rows]
            for hits, leaves in trie.search(rows[held], root[held], kind[0], kind[1], depth):
                for a, b in trie.pairs(hits, leaves):
                    if kind[2] < 0:
                        a, b = a[a < b], b[a < b]
                    near = trie.verified(a, b, max(kind[2], 0))
                    for x, y in ((a[near], b[near]), (b[near], a[near])):
                        found += np.bincount(x, minlength=len(words))
                        np.minimum.at(best, x, rank[y])
    some = np.flatnonzero(found)
    by_rank = np.argsort(rank)[best[some]]
    return pa.RecordBatch.from_arrays(
        [chunk.column("word").take(pa.array(some)).combine_chunks(), pa.array(found[some]),
         chunk.column("word").take(pa.array(by_rank)).combine_chunks(), pa.array(n[by_rank])],
        ["word", "n_near", "best", "best_n"])


def _search(depth: int):
    """Collects sorted rows to chunks of whole cells and searches each."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows < CHUNK_ROWS:
                continue
            table = pa.Table.from_batches(held)
            cut = int(np.searchsorted(table.column("cell").to_numpy(), batch.column(0)[-1].as_py()))
            if cut:
                yield _near_words(table.slice(0, cut), depth)
                held = table.slice(cut).to_batches()
                rows = table.num_rows - cut
        if rows:
            yield _near_words(pa.Table.from_batches(held), depth)
    return search


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, best, best_n`` for those of ``words(word, n)`` that have any word one edit away.

    ``words`` are distinct.  ``best`` is the near word of largest ``n``, the first in code-point order of several.
    """
    total = words.count()
    depth = min(10, max(2, math.ceil(math.log(max(total, 1) / CELL_WORDS, 3))))
    routed = words.select("word", "n").mapInArrow(_route(depth), ROUTED)
    found = routed.repartition("cell").sortWithinPartitions("cell").mapInArrow(_search(depth), NEAR)
    best = F.min(F.struct((-F.col("best_n")).alias("order"), "best"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("first"))
            .selectExpr("word", "n_near", "first.best", "-first.order as best_n"))


def spelling_variants(runs: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every frequent enough word among the rows of ``runs(word)``.

    Words have at least 7 letters and 2 occurrences ``n``.  ``form`` is the most frequent word one edit away
    if it occurs 10 times as often or more, else null; ``root`` is where forms of forms end, the word itself
    without one.  Null words don't count.  Repeated rows count as often as they occur.
    """
    words = checkpointed(runs.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
                         .where(F.col("n") >= LEAST_COUNT))
    near = near_words(words).withColumnRenamed("word", "near_word")
    form = F.when(F.col("best_n") >= FORM_TIMES * F.col("n"), F.col("best"))
    linked = checkpointed(words.join(near, F.col("word") == F.col("near_word"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("form"),
        F.when(form.isNotNull(), F.col("best_n")).alias("form_n")))
    # Every step multiplies the count by 10, which bounds the length of a chain; each pass doubles the steps taken.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = linked.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1, math.log(most, FORM_TIMES)))) + 1):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = checkpointed(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return linked.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
