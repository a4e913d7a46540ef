"""Billing FAQ retrieval: entries, term index, BM25 keyword search, exact vector search and fusion.

Keyword search deals documents over tasks by id, joins their words with the
terms of the queries, and scores each document where it lies.  Per-query top-k
uses ``row_number() <= k``, which Spark plans with a partial per-partition group
limit before the shuffle, so only the best k per query and task travel.  Exact
vector search compares blocks of vectors with numpy, without those pairs of blocks
that distances between their centres rule out.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.text import strip_space, tokens
from ratewise.session import checkpoint_root

BM25_K1 = 1.2
BM25_B = 0.75
RRF_K = 60
BROADCAST_TERMS = 1_000_000
TERM_BUCKETS = 32
DOCUMENTS_IN_TASK = 5_000
# Centres lie in the memory of every task, and so do the pairs of them.
MOST_CENTRES = 512
# Similarities held at once, pairs of vectors scored at once, and groups for each nearest vector asked for.
COMPARED_AT_ONCE = 4_000_000
SCORED_AT_ONCE = 100_000
GROUPS_FOR_EACH = 32
ENTRY = ["conv_id", "turn"]


def faq_entries(conversations: DataFrame) -> DataFrame:
    """A user turn followed by the assistant's next turn becomes one FAQ entry, split into
    question and answer at the first ``A:``."""
    turns = conversations.groupBy("conv_id", "turn", "role").agg(F.min("text").alias("text"))
    users = turns.where(F.col("role") == "user").select("conv_id", "turn", F.col("text").alias("q"))
    answers = turns.where(F.col("role") == "assistant").select(
        "conv_id", (F.col("turn") - 1).alias("turn"), F.col("text").alias("a")
    )
    pairs = users.join(answers, ["conv_id", "turn"], "inner")
    faq = F.concat(F.lit("Q: "), F.coalesce(F.col("q"), F.lit("")), F.lit(" A: "), F.coalesce(F.col("a"), F.lit("")))
    with_faq = pairs.select("conv_id", "turn", faq.alias("faq"))
    pos = F.locate("A:", F.col("faq"))
    before = F.expr("substring(faq, 1, locate('A:', faq) - 1)")
    after = F.expr("substring(faq, locate('A:', faq) + 2)")
    question = strip_space(F.regexp_replace(before, r"^Q:", ""))
    parsed = with_faq.select(
        "conv_id", "turn", "faq",
        F.when(pos > 0, question).otherwise(strip_space(F.regexp_replace("faq", r"^Q:", ""))).alias("_q"),
        F.when(pos > 0, strip_space(after)).otherwise(F.lit("")).alias("answer"),
    )
    fallback = F.concat(F.lit("FAQ "), F.col("conv_id").cast("string"), F.lit("-"), F.col("turn").cast("string"))
    out = parsed.withColumn("question", F.when(F.col("_q") == "", fallback).otherwise(F.col("_q")))
    return out.select(
        "conv_id", "turn", "faq", "question", "answer",
        F.to_json(F.struct(F.col("question").alias("request"), F.col("answer").alias("expected_response")))
        .alias("eval_example"),
    )


def encode_entries(entries: DataFrame) -> DataFrame:
    """Index rows: sorted distinct terms, token count and a content hash of each entry."""
    toks = tokens("faq")
    return entries.select(
        "conv_id", "turn",
        F.array_sort(F.array_distinct(toks)).alias("terms"),
        F.size(toks).cast("bigint").alias("term_count"),
        F.sha2(F.col("faq"), 256).alias("content_hash"),
    )


def index_changes(previous: DataFrame, entries: DataFrame) -> DataFrame:
    """Keys whose entry was inserted, changed or removed since the previous index."""
    current = entries.select("conv_id", "turn", F.sha2(F.col("faq"), 256).alias("new_hash"))
    old = previous.select("conv_id", "turn", F.col("content_hash").alias("old_hash"))
    joined = current.join(old, ["conv_id", "turn"], "full_outer")
    kind = (
        F.when(F.col("old_hash").isNull(), F.lit("insert"))
        .when(F.col("new_hash").isNull(), F.lit("delete"))
        .when(F.col("old_hash") != F.col("new_hash"), F.lit("update"))
    )
    return joined.select("conv_id", "turn", kind.alias("change_type")).where(F.col("change_type").isNotNull())


def sync_index(previous: DataFrame, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The new index and the change rows: unchanged rows are kept as they were, only inserted
    or updated entries are re-encoded, removed entries leave."""
    changes = index_changes(previous, entries)
    touched = changes.select("conv_id", "turn")
    kept = previous.join(touched, ["conv_id", "turn"], "left_anti")
    fresh = encode_entries(
        entries.join(changes.where(F.col("change_type") != "delete").select("conv_id", "turn"),
                     ["conv_id", "turn"], "left_semi")
    )
    return kept.unionByName(fresh), changes


def _dealt(rows: DataFrame, doc_ids: list[str], n_docs: int) -> DataFrame:
    """``rows`` dealt by document over so many tasks that each has some ``DOCUMENTS_IN_TASK`` documents.

    A document matches most queries, so that a task's memory follows the number of its documents.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, n_docs // DOCUMENTS_IN_TASK + 1)
    return rows.repartition(tasks, *doc_ids)


def _matches(queries: DataFrame, corpus: DataFrame, query_id: str, doc_ids: list[str]) -> DataFrame:
    """One row for every term that a query and a document share, with its BM25 ``part`` of the score
    and its counts in both (``query_tf``, ``tf``).

    idf(t) = ln(1 + (N - n(t) + 0.5) / (n(t) + 0.5)); each distinct query term counts once.
    Documents are dealt by id and tokenized once, so that their counts and scores form without another
    shuffle.  Only words of the queries are kept one by one; all others of a document share one row.
    Up to ``BROADCAST_TERMS`` terms of queries are broadcast; more meet the documents by a shuffle.
    """
    asked, sent = _asked_terms(queries, query_id)
    vocabulary = asked.select(F.col("term").alias("word"), "term").distinct()
    words = _dealt(corpus.select(*doc_ids, "text"), doc_ids, corpus.count()).select(*doc_ids, tokens("text").alias("_t")).select(
        *doc_ids, F.size("_t").alias("dl"), F.posexplode_outer("_t").alias("pos", "word"))
    counted = words.join(sent(vocabulary), "word", "left").groupBy(*doc_ids, "dl", "term").agg(
        F.count("word").alias("tf"), F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("first_words")).checkpoint()
    # Two corpus-wide numbers: every document has one first word, or one row without words.
    n_docs, n_words = counted.agg(F.sum("first_words"), F.sum("tf")).first()
    return _bm25_parts(counted.where(F.col("term").isNotNull()), asked, sent, query_id, doc_ids, n_docs, n_words)


def _asked_terms(queries: DataFrame, query_id: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """The counted terms of each query, and how tables of that size are sent to a join."""
    asked = queries.select(query_id, F.explode(tokens("text")).alias("term")).groupBy(query_id, "term").agg(
        F.count(F.lit(1)).alias("query_tf"))
    checkpoint_root(queries.sparkSession)
    asked = asked.checkpoint()
    few = asked.count() <= BROADCAST_TERMS
    return asked, lambda df: F.broadcast(df) if few else df


def _bm25_parts(found: DataFrame, asked: DataFrame, sent: Callable[[DataFrame], DataFrame], query_id: str,
                doc_ids: list[str], n_docs: int | None, n_words: int | None) -> DataFrame:
    """The score parts of ``found``: one row per document and asked term, with its count ``tf`` and length ``dl``."""
    mean_length = (n_words or 0) / max(1, n_docs or 0) or 1.0
    holding = found.groupBy("term").agg(F.count(F.lit(1)).alias("n_t"))
    idf = F.log(1.0 + (F.lit(float(n_docs or 0)) - F.col("n_t") + 0.5) / (F.col("n_t") + 0.5))
    norm = F.col("tf") + BM25_K1 * (1.0 - BM25_B + BM25_B * F.col("dl") / F.lit(mean_length))
    return _dealt(found, doc_ids, n_docs or 0).join(sent(asked.join(holding, "term")), "term").select(
        query_id, *doc_ids, "query_tf", "tf", (idf * F.col("tf") * (BM25_K1 + 1.0) / norm).alias("part"))


def _exact_sum(part: str) -> F.Column:
    """A sum of positive doubles in whole numbers, the same in any order, so that equal documents tie.

    Whole 2^-20ths and the rest in 2^-64ths are summed apart, which leaves room for half a million terms.
    """
    scaled = F.col(part) * float(1 << 20)
    rest = ((scaled - F.floor(scaled)) * float(1 << 44)).cast("long")
    return (F.sum(F.floor(scaled)) + F.sum(rest) / float(1 << 44)) / float(1 << 20)


def bm25_scores(queries: DataFrame, corpus: DataFrame, query_id: str, doc_ids: list[str]) -> DataFrame:
    """BM25 score of every (query, document) pair sharing at least one term."""
    return _matches(queries, corpus, query_id, doc_ids).groupBy(query_id, *doc_ids).agg(_exact_sum("part").alias("score"))


def top_k_per(df: DataFrame, group: str, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group under ``order``, ranked from 1."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def keyword_search(queries: DataFrame, documents: DataFrame, k: int = 5) -> DataFrame:
    """For each query (item_id, text), the k documents with the highest positive BM25 score."""
    scores = bm25_scores(queries, documents, "item_id", ["doc_id"]).where(F.col("score") > 0)
    top = top_k_per(scores, "item_id", [F.col("score").desc(), F.col("doc_id").asc()], k)
    return top.select("item_id", "rank", "doc_id", "score")


def entry_corpus(entries: DataFrame) -> DataFrame:
    """FAQ entries as search documents: question and answer joined by a space."""
    return entries.select("conv_id", "turn", F.concat_ws(" ", "question", "answer").alias("text"), "answer")


@dataclass(frozen=True)
class EntryIndex:
    """The words of FAQ entries, counted once for all searches.

    ``postings`` has a row for every word of every version of an entry, in buckets of words:
    ``bucket, term, conv_id, turn, content_hash, tf``.  ``versions`` has ``conv_id, turn, content_hash, length,
    norm`` and whether the version is ``live``.
    """

    postings: DataFrame
    versions: DataFrame


def count_entry_terms(entries: DataFrame) -> DataFrame:
    """The words of each entry with their counts; one row without a term for an entry without words."""
    words = entry_corpus(entries).select(*ENTRY, F.sha2("text", 256).alias("content_hash"), tokens("text").alias("_t"))
    return words.select(*ENTRY, "content_hash", F.size("_t").alias("length"), F.explode_outer("_t").alias("term")).groupBy(
        *ENTRY, "content_hash", "length", "term").agg(F.count("term").alias("tf"))


def _bucket(term: str) -> F.Column:
    return F.pmod(F.xxhash64(term), F.lit(TERM_BUCKETS)).cast("int")


def index_entries(counted: DataFrame) -> EntryIndex:
    """The index of the entries that ``count_entry_terms`` has counted."""
    postings = counted.where(F.col("term").isNotNull()).select(
        _bucket("term").alias("bucket"), "term", *ENTRY, "content_hash", "tf")
    versions = counted.groupBy(*ENTRY, "content_hash", "length").agg(
        F.sqrt(F.sum(F.col("tf") * F.col("tf"))).alias("norm")).withColumn("live", F.lit(True))
    return EntryIndex(postings, versions)


def _index_for_one_search(entries: DataFrame) -> EntryIndex:
    checkpoint_root(entries.sparkSession)
    return index_entries(count_entry_terms(entries).checkpoint())


def index_updates(versions: DataFrame, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Entries whose text the index has never held, and its versions with ``live`` as ``entries`` say."""
    key = [*ENTRY, "content_hash"]
    now = entries.withColumn("content_hash", F.sha2(F.concat_ws(" ", "question", "answer"), 256))
    fresh = now.join(versions.select(*key), key, "left_anti").select(entries.columns)
    known = versions.drop("live").join(now.select(*key, F.lit(True).alias("live")), key, "left")
    return fresh, known.withColumn("live", F.coalesce("live", F.lit(False))).select(versions.columns)


def _entry_matches(questions: DataFrame, index: EntryIndex) -> DataFrame:
    """Score parts of entries that share a word with a question; only the buckets of those words are read."""
    asked, sent = _asked_terms(questions, "item_id")
    buckets = [r[0] for r in asked.select(_bucket("term")).distinct().collect()]
    live = index.versions.where("live")
    n_docs, n_words = live.agg(F.count(F.lit(1)), F.sum("length")).first()
    found = (index.postings.where(F.col("bucket").isin(buckets)).join(sent(asked.select("term").distinct()), "term", "left_semi")
             .join(live.select(*ENTRY, "content_hash", F.col("length").alias("dl")), [*ENTRY, "content_hash"])
             .select("term", *ENTRY, "tf", "dl").distinct())
    return _bm25_parts(found, asked, sent, "item_id", ENTRY, n_docs, n_words)


def faq_answers(questions: DataFrame, entries: DataFrame, k: int = 1, index: EntryIndex | None = None) -> DataFrame:
    """The answers of the k best-scoring FAQ entries per question, joined by newlines.

    ``index`` holds the words of ``entries``; without one they are counted here.
    """
    corpus = entry_corpus(entries)
    index = index or _index_for_one_search(entries)
    scores = _entry_matches(questions, index).groupBy("item_id", *ENTRY).agg(
        _exact_sum("part").alias("score")).where(F.col("score") > 0)
    top = top_k_per(scores, "item_id", [F.col("score").desc(), F.col("conv_id"), F.col("turn")], k)
    with_text = top.join(corpus.select("conv_id", "turn", "answer"), ["conv_id", "turn"])
    agg = with_text.groupBy("item_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "answer"))).alias("_a"),
    )
    joined = questions.select("item_id").join(agg, "item_id", "left")
    found = F.col("_a").isNotNull()
    return joined.select(
        "item_id",
        F.when(found, F.concat_ws("\n", F.transform("_a", lambda s: s["answer"]))).alias("answer"),
        F.when(found, F.size("_a")).otherwise(F.lit(0)).cast("int").alias("matches"),
    )


# ---------------------------------------------------------------- vector search

def _norm_sq(col: str) -> F.Column:
    return F.aggregate(F.transform(F.col(col), lambda x: x.cast("double") * x.cast("double")), F.lit(0.0),
                       lambda acc, x: acc + x)


@dataclass(frozen=True)
class _Block:
    """Vectors in the order of their ids, with ``units`` of length 1 in single precision."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    units: np.ndarray
    centre: int

    @classmethod
    def of(cls, row: tuple) -> _Block:
        ids = np.asarray(row.ids, np.int64)
        order = np.argsort(ids, kind="stable")
        values = np.asarray(row.values, np.float64).reshape(len(ids), -1)[order]
        norms = np.sqrt((values * values).sum(axis=1))
        return cls(ids[order], np.asarray(row.labels, np.float64)[order], values, norms,
                   (values / norms[:, None]).astype(np.float32), row.centre)


def _may_be_nearest(queries: _Block, rows: slice, others: _Block, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query in ``rows`` and another vector that may be among its ``k`` nearest, by query.

    Similarities are rounded here.  The k-th highest of the best in each of many groups is a similarity that
    k vectors reach, and is found without ordering all of them.
    """
    rough = queries.units[rows] @ others.units.T
    starts, ends = (np.searchsorted(others.ids, queries.ids[rows], side) for side in ("left", "right"))
    for query in np.flatnonzero(ends > starts):
        rough[query, starts[query]:ends[query]] = -np.inf
    least = np.full(len(rough), -2.0, np.float32)
    n = rough.shape[1]
    if n > k:
        groups = min(n, GROUPS_FOR_EACH * k)
        best = rough[:, :n // groups * groups].reshape(len(rough), -1, groups).max(axis=1)
        rounding = (others.units.shape[1] + 8) * np.finfo(np.float32).eps
        least = np.maximum(np.partition(best, -k, axis=1)[:, -k] - rounding, least)
    query, other = np.divmod(np.flatnonzero(rough >= least[:, None]), n)
    return query + rows.start, other


def _nearest_in(queries: _Block, others: _Block, k: int) -> pd.DataFrame:
    """The ``k`` of ``others`` nearest to each query, ties to the smaller id.

    The last bits of a matrix product depend on a vector's place in the matrix.  All that may be among the
    nearest are therefore scored again, each in the same order of additions, so that equal vectors tie.
    """
    at_once = max(1, COMPARED_AT_ONCE // len(others.ids))
    found = []
    for start in range(0, len(queries.ids), at_once):
        query, other = _may_be_nearest(queries, slice(start, start + at_once), others, k)
        exact = np.empty(len(query))
        for first in range(0, len(query), SCORED_AT_ONCE):
            part = slice(first, first + SCORED_AT_ONCE)
            q, o = query[part], other[part]
            exact[part] = (others.values[o] * queries.values[q]).sum(axis=1) / (others.norms[o] * queries.norms[q])
        order = np.lexsort((other, -exact, query))
        query, other, exact = query[order], other[order], exact[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        found.append((queries.ids[query[best]], others.ids[other[best]], exact[best], others.labels[other[best]]))
    columns = dict(zip(["query_vec_id", "vec_id", "similarity", "label"], map(np.concatenate, zip(*found))))
    return pd.DataFrame(columns | {"centre": queries.centre}).astype({"label": "Int32"})


def _compare(pair: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest in the other block, or in its own if there is one only, for every vector of two blocks."""
    sides = [_Block.of(row) for row in pair.itertuples(index=False)]
    ways = [(sides[0], sides[-1]), (sides[-1], sides[0])][:len(sides)]
    return pd.concat([_nearest_in(queries, others, k) for queries, others in ways])


def partner_centres(angles: np.ndarray, radius: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Which groups can hold a nearest neighbour of another's vectors.

    ``angles`` lie between centres, ``radius`` is the widest angle in a group, and every vector of it has its k
    nearest within the angle ``reach`` already.  Vectors of two groups are at least as far apart as
    their centres less both radii.
    """
    least = angles - radius[:, None] - radius[None, :]
    return least <= np.maximum(reach[:, None], reach[None, :]) + 1e-6


def vector_search(vectors: DataFrame, k: int = 5, block_size: int = 16_384) -> DataFrame:
    """Exact k nearest other vectors by cosine similarity, for every vector of norm > 0.

    Vectors are grouped around centres, and large groups cut into blocks of about ``block_size``.  A first pass
    inside the blocks shows how near the k nearest are at least, which rules out most pairs of groups
    if vectors are clustered.  Blocks of the other pairs meet in one task, where matrix products compare many
    vectors at once; the k best per query and pair leave the task, and the k best of those are the
    exact answer (ties by smaller vec_id).
    """
    checkpoint_root(vectors.sparkSession)
    live = vectors.where(_norm_sq("embedding") > 0).select("vec_id", "label", "embedding")
    wanted = min(MOST_CENTRES, max(1, -(-live.count() // block_size)))
    rows = live.select("embedding", F.xxhash64("vec_id").alias("h"), "vec_id").orderBy("h", "vec_id").limit(wanted).collect()
    centres = np.array([r["embedding"] for r in rows], np.float64)
    centres = centres / np.linalg.norm(centres, axis=1, keepdims=True) if len(rows) else np.ones((1, 1))

    def place(parts):
        for part in parts:
            values = np.array(part["embedding"].tolist(), np.float64)
            likeness = values @ centres.T / np.linalg.norm(values, axis=1, keepdims=True)
            yield pd.DataFrame({"vec_id": part["vec_id"], "centre": likeness.argmax(axis=1),
                                "angle": np.arccos(np.clip(likeness.max(axis=1), -1, 1))})

    placed = live.select("vec_id", "embedding").mapInPandas(place, "vec_id long, centre int, angle double").checkpoint()
    groups = {r["centre"]: r for r in placed.groupBy("centre").agg(
        F.count(F.lit(1)).alias("n"), F.max("angle").alias("radius")).collect()}
    parts = [-(-groups[c]["n"] // block_size) if c in groups else 0 for c in range(len(centres))]
    sizes = F.array(*map(F.lit, parts))
    blocks = live.join(placed, "vec_id").withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), F.greatest(F.get(sizes, "centre"), F.lit(1))).cast("int")).groupBy("centre", "part").agg(
        F.collect_list(F.struct("vec_id", "label", "embedding")).alias("rows")).select(
        "centre", F.struct("centre", "part").alias("block"), F.col("rows.vec_id").alias("ids"),
        F.col("rows.label").alias("labels"), F.flatten("rows.embedding").alias("values"))
    found = "query_vec_id long, vec_id long, similarity double, label int, centre int"

    def compared(met: DataFrame) -> DataFrame:
        pairs = met.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        return pairs.groupBy("low", "high").applyInPandas(lambda pair: _compare(pair, k), found)

    own = compared(blocks.withColumn("other", F.col("block"))).checkpoint()
    kth = own.groupBy("centre", "query_vec_id").agg(
        F.when(F.count(F.lit(1)) >= k, F.min("similarity")).otherwise(-1.0).alias("kth")).groupBy("centre").agg(F.min("kth"))
    reach = np.full(len(centres), np.pi)
    for centre, similarity in kth.collect():
        reach[centre] = np.arccos(np.clip(similarity, -1, 1))
    radius = np.array([groups[c]["radius"] if c in groups else 0.0 for c in range(len(centres))])
    near = partner_centres(np.arccos(np.clip(centres @ centres.T, -1, 1)), radius, reach)
    partners = vectors.sparkSession.createDataFrame(
        [(c, [(int(d), parts[d]) for d in np.flatnonzero(near[c]) if parts[d]]) for c in range(len(centres))],
        "centre int, partners array<struct<centre: int, parts: int>>")
    met = blocks.join(F.broadcast(partners), "centre").select(
        *blocks.columns, F.explode("partners").alias("p")).select(
        *blocks.columns, F.explode(F.transform(F.sequence(F.lit(0), F.col("p.parts") - 1), lambda part: F.struct(
            F.col("p.centre").alias("centre"), part.alias("part")))).alias("other")).where("block <> other")
    top = top_k_per(own.union(compared(met)), "query_vec_id", [F.col("similarity").desc(), F.col("vec_id").asc()], k)
    return top.select("query_vec_id", "rank", "vec_id", "similarity", "label")


# ---------------------------------------------------------------- hybrid search

def _ranks(scored: DataFrame, chosen: DataFrame, score: str, name: str) -> DataFrame:
    """The place of each ``chosen`` entry among all entries ``scored`` for its question, from 1.

    Every scored entry is counted under the first chosen one that it doesn't come after, so that only
    as many counts as chosen entries meet for a question, however many entries match it.
    """
    key = F.struct((-F.col(score)).alias("order"), *ENTRY)
    keys = chosen.groupBy("item_id").agg(F.array_sort(F.collect_set(key)).alias("keys"))
    before = F.size(F.filter("keys", lambda other: other < F.col("key")))
    counts = scored.select("item_id", key.alias("key")).join(keys, "item_id").groupBy(
        "item_id", before.alias("place")).agg(F.count(F.lit(1)).alias("n"))
    running = F.sum("n").over(Window.partitionBy("item_id").orderBy("place"))
    listed = keys.select("item_id", F.posexplode("keys").alias("place", "key"))
    return listed.join(counts.withColumn(name, running.cast("int")), ["item_id", "place"]).select(
        "item_id", "key.conv_id", "key.turn", name)


def hybrid_search(questions: DataFrame, entries: DataFrame, k: int = 5, index: EntryIndex | None = None) -> DataFrame:
    """Reciprocal rank fusion of two rankings of the FAQ entries that share a term with a question: by BM25
    and by the cosine of term counts.  score = sum over both rankings of 1 / (60 + rank).

    An entry that neither ranking has among its first 60 + 2k scores less than the first k of either, so
    the best k are found among those; their ranks count all entries.  ``index`` holds the words of
    ``entries``; without one they are counted here.
    """
    corpus = entry_corpus(entries)
    index = index or _index_for_one_search(entries)
    asked = questions.select("item_id", F.explode(tokens("text")).alias("term")).groupBy("item_id", "term").count()
    lengths = asked.groupBy("item_id").agg(F.sqrt(F.sum(F.col("count") * F.col("count"))).alias("qn"))
    norms = index.versions.where("live").select(*ENTRY, F.col("norm").alias("dn"))
    pairs = _entry_matches(questions, index).groupBy("item_id", *ENTRY).agg(
        _exact_sum("part").alias("keyword"), F.sum(F.col("query_tf") * F.col("tf")).alias("dot"))
    scored = pairs.join(lengths, "item_id").join(norms, ENTRY).select(
        "item_id", *ENTRY, "keyword", (F.col("dot") / (F.col("qn") * F.col("dn"))).alias("cosine")).checkpoint()
    depth = RRF_K + 2 * k
    first = [top_k_per(scored, "item_id", [F.col(c).desc(), *ENTRY], depth, f"{c}_rank")
             .select("item_id", *ENTRY, "keyword", "cosine", F.lit(1.0) / (RRF_K + F.col(f"{c}_rank")))
             .toDF("item_id", *ENTRY, "keyword", "cosine", "known") for c in ("keyword", "cosine")]
    # An entry that one list lacks gets less from that ranking than the first place after the list gives.
    listed = first[0].union(first[1]).groupBy("item_id", *ENTRY, "keyword", "cosine").agg(
        F.sum("known").alias("least"), ((2 - F.count("known")) / F.lit(float(RRF_K + depth))).alias("more"))
    bar = F.get(F.sort_array(F.collect_list("least").over(Window.partitionBy("item_id")), False), F.lit(k - 1))
    chosen = listed.withColumn("bar", F.coalesce(bar, F.lit(0.0))).where(F.col("least") + F.col("more") >= F.col("bar"))
    rrf = 1.0 / (RRF_K + F.col("keyword_rank")) + 1.0 / (RRF_K + F.col("vector_rank"))
    fused = _ranks(scored, chosen, "keyword", "keyword_rank").join(
        _ranks(scored, chosen, "cosine", "vector_rank"), ["item_id", *ENTRY]).withColumn("rrf_score", rrf)
    top = top_k_per(fused, "item_id", [F.col("rrf_score").desc(), *ENTRY], k)
    return top.join(corpus.select(*ENTRY, "answer"), ENTRY).select(
        "item_id", "rank", *ENTRY, "rrf_score", "keyword_rank", "vector_rank", "answer")
