"""FAQ parsing, the term index, BM25 and exact vector search against brute-force answers."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratewise.operators import retrieval as rv


def _tokens(text):
    return [t for t in re.split(r"[\W_]+", text.lower()) if t]


def _bm25(queries, docs, k=5):
    toks = {d: _tokens(t) for d, t in docs.items()}
    n = len(toks)
    avgdl = sum(len(t) for t in toks.values()) / n
    df = {}
    for t in toks.values():
        for term in set(t):
            df[term] = df.get(term, 0) + 1
    out = {}
    for q, text in queries.items():
        scores = {}
        for term in set(_tokens(text)):
            if term not in df:
                continue
            idf = math.log(1 + (n - df[term] + 0.5) / (df[term] + 0.5))
            for d, t in toks.items():
                f = t.count(term)
                if f:
                    scores[d] = scores.get(d, 0.0) + idf * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len(t) / avgdl))
        ranked = sorted(((round(s, 9), d) for d, s in scores.items() if s > 0), key=lambda x: (-x[0], x[1]))
        out[q] = [d for _, d in ranked[:k]]
    return out


def test_bm25_matches_brute_force(spark):
    # Made-up support texts for the test, with repeats, accents, punctuation and an empty document.
    docs = {1: "Roaming charges on my bill", 2: "roaming ROAMING data abroad", 3: "", 4: "Café crème, billing! 2024",
            5: "Roaming charges on my bill", 6: "data data data plan limit", 7: "international calls cost"}
    queries = {10: "roaming bill", 11: "data plan", 12: "café 2024", 13: "nothing matches zzz"}
    docs_df = spark.createDataFrame(list(docs.items()), "doc_id bigint, text string")
    q_df = spark.createDataFrame(list(queries.items()), "item_id bigint, text string")
    got = {}
    for r in rv.keyword_search(q_df, docs_df).orderBy("item_id", "rank").collect():
        got.setdefault(r["item_id"], []).append(r["doc_id"])
    expected = {q: d for q, d in _bm25(queries, docs).items() if d}
    assert got == expected


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    vecs = rng.normal(size=(60, 8)).astype(np.float32)
    vecs[5] = 0.0
    vecs[9] = vecs[8]
    rows = [(i, None if i == 7 else i % 3, [float(x) for x in v]) for i, v in enumerate(vecs)]
    df = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<float>")
    got = {}
    for r in rv.vector_search(df, k=5, block_size=16).collect():
        got.setdefault(r["query_vec_id"], []).append((r["rank"], r["vec_id"]))
    live = [i for i in range(60) if np.linalg.norm(vecs[i]) > 0]
    unit = {i: vecs[i].astype(np.float64) / np.linalg.norm(vecs[i].astype(np.float64)) for i in live}
    for q in live:
        cands = sorted(((-(unit[q] @ unit[c]), c) for c in live if c != q))
        assert [c for _, c in cands[:5]] == [v for _, v in sorted(got[q])]
    assert 5 not in got


def test_faq_entries_split_at_first_answer_marker(spark):
    # Made-up conversation turns for the test.
    rows = [
        (1, 0, "user", "  What is A: roaming?  "), (1, 1, "assistant", "It costs extra."),
        (2, 0, "user", "   "), (2, 1, "assistant", "Answer only"),
        (3, 0, "user", "b"), (3, 0, "user", "a"), (3, 1, "assistant", "x"),
        (4, 0, "assistant", "no question"), (4, 2, "user", "dangling"),
    ]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    out = {(r["conv_id"], r["turn"]): r for r in rv.faq_entries(df).collect()}
    assert set(out) == {(1, 0), (2, 0), (3, 0)}
    assert out[(1, 0)]["question"] == "What is" and out[(1, 0)]["answer"].startswith("roaming?")
    assert out[(2, 0)]["question"] == "FAQ 2-0" and out[(2, 0)]["answer"] == "Answer only"
    assert out[(3, 0)]["faq"] == "Q: a A: x"


def test_index_sync_reencodes_only_changes(spark):
    entries = spark.createDataFrame([(1, 0, "Q: a b b A: c"), (2, 0, "Q: d A: e")], "conv_id bigint, turn bigint, faq string")
    empty = spark.createDataFrame([], "conv_id bigint, turn bigint, terms array<string>, term_count bigint, "
                                      "content_hash string")
    index, changes = rv.sync_index(empty, entries)
    index = index.cache()
    assert changes.count() == 2
    row = {r["conv_id"]: r for r in index.collect()}[1]
    assert list(row["terms"]) == ["a", "b", "c", "q"] and row["term_count"] == 6
    changed = spark.createDataFrame([(1, 0, "Q: a b b A: c"), (3, 0, "Q: new A: one")],
                                    "conv_id bigint, turn bigint, faq string")
    index2, changes2 = rv.sync_index(index, changed)
    kinds = {(r["conv_id"], r["change_type"]) for r in changes2.collect()}
    assert kinds == {(2, "delete"), (3, "insert")}
    assert {r["conv_id"] for r in index2.collect()} == {1, 3}
    _, none = rv.sync_index(index2, changed)
    assert none.count() == 0


@pytest.mark.parametrize("k", [1, 2])
def test_faq_answers_join_in_rank_order(spark, k):
    entries = spark.createDataFrame(
        [(1, 0, "roaming fees", "Fees apply."), (2, 0, "roaming abroad roaming", "Abroad costs.")],
        "conv_id bigint, turn bigint, question string, answer string")
    questions = spark.createDataFrame([(1, "roaming"), (2, "unrelated")], "item_id bigint, text string")
    rows = {r["item_id"]: r for r in rv.faq_answers(questions, entries, k).collect()}
    assert rows[2]["answer"] is None and rows[2]["matches"] == 0
    assert rows[1]["matches"] == k
    assert rows[1]["answer"].split("\n")[0] == "Abroad costs."


def test_index_sync_job_writes_nothing_without_changes(spark, sf0001, scratch):
    from ratewise.plans import retrieval
    from ratewise.sources.store import VERSION_LOG, TableStore

    store = TableStore(spark, scratch)
    first = retrieval.faq_index_sync(spark, sf0001, store=store)
    n = first.count()
    again = retrieval.faq_index_sync(spark, sf0001, store=store)
    assert again.count() == n
    versions = spark.read.parquet(f"{store.path(retrieval.INDEX_TABLE)}/{VERSION_LOG}").count()
    assert versions == 1


def test_equal_vectors_rank_by_id_across_blocks(spark):
    rng = np.random.default_rng(9)
    vecs = rng.normal(size=(90, 24)).astype(np.float32)
    vecs[30:60] = vecs[3]
    rows = [(i, None, v.tolist()) for i, v in enumerate(vecs)]
    df = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<float>")
    got = rv.vector_search(df, k=5, block_size=8).where("query_vec_id in (3, 31, 59)").orderBy("query_vec_id", "rank")
    assert [r["vec_id"] for r in got.collect()] == [30, 31, 32, 33, 34, 3, 30, 32, 33, 34, 3, 30, 31, 32, 33]


def test_hybrid_search_fuses_whole_rankings(spark):
    rng = np.random.default_rng(11)
    words = [f"w{i}" for i in range(30)]
    entries = [(i, 0, " ".join(rng.choice(words, rng.integers(1, 25))), f"answer {i}") for i in range(300)]
    questions = {i: " ".join(rng.choice(words, 6)) for i in range(4)}
    found = {}
    for r in rv.hybrid_search(spark.createDataFrame(list(questions.items()), "item_id bigint, text string"),
                              spark.createDataFrame(entries, "conv_id bigint, turn bigint, question string, answer string"),
                              k=3).orderBy("item_id", "rank").collect():
        found.setdefault(r["item_id"], []).append((r["conv_id"], r["keyword_rank"], r["vector_rank"]))

    docs = [_tokens(f"{q} {a}") for _, _, q, a in entries]
    mean = sum(map(len, docs)) / len(docs)
    holding = {w: sum(w in d for d in docs) for w in words}
    for item, text in questions.items():
        asked = _tokens(text)
        keyword, cosine = {}, {}
        for i, doc in enumerate(docs):
            common = set(asked) & set(doc)
            if common:
                idf = {w: math.log(1 + (len(docs) - holding[w] + 0.5) / (holding[w] + 0.5)) for w in common}
                keyword[i] = sum(idf[w] * doc.count(w) * 2.2 / (doc.count(w) + 1.2 * (0.25 + 0.75 * len(doc) / mean))
                                 for w in common)
                cosine[i] = sum(asked.count(w) * doc.count(w) for w in common) / math.sqrt(
                    sum(asked.count(w) ** 2 for w in set(asked)) * sum(doc.count(w) ** 2 for w in set(doc)))
        places = [{i: at for at, i in enumerate(sorted(s, key=lambda i: (-round(s[i], 12), i)), 1)} for s in (keyword, cosine)]
        best = sorted(keyword, key=lambda i: (-sum(1 / (60 + p[i]) for p in places), i))[:3]
        assert found[item] == [(i, places[0][i], places[1][i]) for i in best]


def test_searches_read_a_stored_index_that_follows_changes(spark, scratch):
    from ratewise.plans import retrieval
    from ratewise.sources.store import TableStore

    columns = "conv_id bigint, turn bigint, question string, answer string"
    store = TableStore(spark, scratch)
    rows = [(i, 0, f"word{i % 7} fee{i}", "the answer") for i in range(40)] + [(99, 0, "", "")]
    questions = spark.createDataFrame([(1, "word3 fee3 roaming"), (2, "fee5"), (3, "nothing")], "item_id bigint, text string")

    def search(rows):
        entries = spark.createDataFrame(rows, columns)
        index = retrieval.synced_search_index(entries, store)
        for operator in (rv.faq_answers, rv.hybrid_search):
            stored, fresh = (sorted(map(tuple, operator(questions, entries, 3, i).collect())) for i in (index, None))
            assert stored == fresh
        return index.postings.count()

    first = search(rows)
    changed = [(3, 0, "roaming roaming", "new"), *(r for r in rows if r[0] not in (3, 4))]
    # One changed entry adds its own two words, one removed entry none.
    assert search(changed) == first + 2
    # The old text comes back: its words are still there.
    assert search(rows) == first + 2
    few = store.read(retrieval.POSTINGS_TABLE).where(F.col("bucket").isin([1, 2]))
    assert 0 < len(few.inputFiles()) and few.count() < first


def test_clustered_vectors_meet_few_groups(spark):
    rng = np.random.default_rng(5)
    centres = np.eye(12)
    vecs = np.repeat(centres, 25, axis=0) + rng.normal(scale=0.02, size=(300, 12))
    df = spark.createDataFrame([(i, None, v.tolist()) for i, v in enumerate(vecs)], "vec_id bigint, label int, embedding array<double>")
    got = {}
    for r in rv.vector_search(df, k=4, block_size=10).orderBy("query_vec_id", "rank").collect():
        got.setdefault(r["query_vec_id"], []).append(r["vec_id"])
    unit = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
    likeness = unit @ unit.T - 9 * np.eye(300)
    assert got == {i: np.argsort(-likeness[i], kind="stable")[:4].tolist() for i in range(300)}
    angles = np.arccos(np.clip(centres @ centres.T, -1, 1))
    assert (rv.partner_centres(angles, np.full(12, 0.2), np.full(12, 0.3)) == np.eye(12, dtype=bool)).all()
    assert rv.partner_centres(angles, np.full(12, 0.7), np.full(12, 0.3)).all()


def test_blocks_are_compared_in_parts_and_few_pairs_scored_exactly(monkeypatch):
    rng = np.random.default_rng(5)
    first, other = rng.normal(size=(2, 600, 16)).astype(np.float32)
    other[100:140] = other[100]  # copies tie
    pair = pd.DataFrame({"ids": [np.arange(600)[::-1], np.arange(595, 1195)], "labels": [np.full(600, 1)] * 2,
                         "values": [first.ravel(), other.ravel()], "centre": [0, 1]})
    blocks = [rv._Block.of(row) for row in pair.itertuples(index=False)]
    queries, _ = rv._may_be_nearest(blocks[0], slice(0, 600), blocks[1], 4)
    assert len(queries) < 600 * 60
    monkeypatch.setattr(rv, "COMPARED_AT_ONCE", 7_000)
    monkeypatch.setattr(rv, "SCORED_AT_ONCE", 50)
    found = rv._nearest_in(*blocks, 4)
    a, b = (block.values / block.norms[:, None] for block in blocks)
    expected = []
    for query_id, row in zip(blocks[0].ids, np.round(a @ b.T, 12)):
        order = [i for i in np.lexsort((blocks[1].ids, -row)) if blocks[1].ids[i] != query_id]
        expected += [(query_id, blocks[1].ids[i]) for i in order[:4]]
    assert list(zip(found["query_vec_id"], found["vec_id"])) == expected
