"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up tables."""

from __future__ import annotations

import gzip
import math
import os
import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratewise.llm import (
    jobs,
    licenses,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality,
    secret_scan,
    token_files,
    warc,
)
from ratewise.llm.components import connected_components
from ratewise.llm.shingles import shingle_set

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts, sources=None, first=0):
    rows = [(first + i, t, "en", sources[i] if sources else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def words():
    rng = random.Random(1)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(400)]


@pytest.fixture(scope="module")
def texts(words):
    """Random texts with exact and near copies, and odd rows."""
    rng = random.Random(2)
    made = [" ".join(rng.choices(words, k=rng.randint(3, 120))) for _ in range(60)]
    for i in range(20):
        near = made[i].split()
        near[rng.randrange(len(near))] = "changed"
        made += [made[i], " ".join(near), made[i].upper() + " tail"]
    return [*made, None, "", " \n\t", "one", "ONE", "é ü x", "x" * 200_000]


def test_near_duplicates_equal_brute_force(spark, texts):
    sets = [set(shingle_set(t).tolist()) for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    rows = near_duplicates.near_duplicate_groups(table(spark, texts)).collect()
    assert {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in rows} == {
        i: (root[i], len(sets[i])) for i in range(len(texts))}
    kept = near_duplicates.without_near_duplicates(table(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root)) and kept.columns == table(spark, ["a"]).columns


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 50), (60, 61), (61, 60)], "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 61: 60}


def test_few_edges_lie_in_few_partitions(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long").repartition(16)
    assert connected_components(edges).rdd.getNumPartitions() == 1


def test_known_secrets_and_random_strings():
    rng = random.Random(3)
    # All keys here are made up for the test.
    key = "".join(rng.choices(string.ascii_letters + string.digits, k=64))
    text = f"é Password = 'hunter22' token=abc AKIA{'Q7' * 8} {'0a1f' * 8} {key} and/so/on/through/ordinary/words"
    spans = secret_scan.find_spans(text)
    assert [(k, text[s:e]) for k, s, e in spans] == [
        ("assign", "Password = 'hunter22"), ("access", "AKIA" + "Q7" * 8), ("hex", "0a1f" * 8), ("random", key)]
    assert secret_scan.masked(text) == f"é <assign>' token=abc <access> <hex> <random> and/so/on/through/ordinary/words"
    assert secret_scan.find_spans(None) == secret_scan.find_spans("") == []
    for ordinary in ("abcdefghijklmnopqrstuvwxyz0123456789", "-" * 60, "internationalization" * 3):
        assert not secret_scan.random_runs([ordinary])[0]


@pytest.mark.parametrize("alphabet", [string.ascii_letters + string.digits, string.digits + string.ascii_lowercase])
@pytest.mark.parametrize("size", [20, 24, 32, 40])
def test_random_keys_are_found_among_many_other_runs(alphabet, size):
    rng = random.Random(size)
    parts = ["documents", "Reports", "2026", "customerAccount", "billing_history", "index", "Library", "summary-table", "v2"]
    found = 0
    for _ in range(100):
        # Keys and paths are made up for the test.
        key = "".join(rng.choices(alphabet, k=size))
        paths = ["/".join(rng.sample(parts, 4)) for _ in range(20)]
        flags = secret_scan.random_runs([*paths, key])
        assert not any(flags[:-1])
        found += flags[-1]
    assert found >= 95


def test_token_files_round_trip(spark, texts, scratch):
    name = token_files.default_tokenizer_file("word_bpe_49k.json")
    odd = ["It's, U.S. <|endoftext|> a.b,, 12.5 naïve—yes.", "DON'T\x0bstop. Now,", "é, x̂. ́a", "a<b A<B."]
    docs, path = table(spark, texts + odd), os.path.join(scratch, "ids")
    token_files.write_token_files(docs.orderBy(F.rand(1)), path, name, end_id=2)
    tokenizer, start = Tokenizer.from_file(name), 0
    rows = sorted(token_files.token_index(spark, path).collect())
    for row, text in zip(rows, texts + odd, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_byte_planes_round_trip():
    for n in (0, 1, token_files.BLOCK_IDS, token_files.BLOCK_IDS + 7):
        ids = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint64).astype("<u4")
        assert np.array_equal(token_files.from_planes(*token_files.to_planes(ids)), ids)


def test_quality_on_held_out_labels(spark, words):
    rng = random.Random(4)
    good = [" ".join(rng.choices(words, k=80)) for _ in range(150)]
    junk = [" ".join(w + "###" for w in rng.choices(words, k=80)) for _ in range(150)]
    docs = table(spark, [t for pair in zip(good, junk) for t in pair])
    labels = docs.where("doc_id < 200").select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    scored = quality.score_quality(docs, quality.train_quality(docs, labels)).where("doc_id >= 200").collect()
    assert all((r["quality_score"] >= quality.REJECT_BELOW) == (r["doc_id"] % 2 == 0) for r in scored)


def test_views_teach_each_other_from_all_unlabelled_documents(spark, words, monkeypatch):
    rng = random.Random(5)
    docs = table(spark, [" ".join(w + "###" * (i % 2) for w in rng.choices(words, k=40)) for i in range(400)],
                 ["ab"[i % 2] for i in range(400)])
    labels = docs.where("doc_id < 60").select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    sizes = []
    teach = quality._sure_documents

    def watched(*args):
        taught = teach(*args)
        sizes.append(len(taught[2]))
        return taught

    monkeypatch.setattr(quality, "_sure_documents", watched)
    monkeypatch.setattr(quality, "TAUGHT", 200)
    quality.train_quality(docs, labels)
    assert sizes == [50, 50, 100, 100, 150, 150, 200, 200]


def test_packing_is_complete_and_free_of_conflicts(spark, texts):
    docs = table(spark, texts)
    rows = packing.pack_documents(docs, capacity=64).toPandas()
    sizes = {i: len((t or "").encode().split()) for i, t in enumerate(texts)}
    assert rows.groupby("doc_id")["size"].sum().to_dict() == {i: n for i, n in sizes.items() if n}
    assert rows.groupby("sequence")["size"].sum().max() <= 64
    copies = rows.assign(text=[(texts[i].strip(" ").lower(), p) for i, p in zip(rows["doc_id"], rows["piece"])])
    assert not copies.duplicated(["sequence", "text"]).any()


def test_near_copies_are_packed_apart(spark, words, scratch):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(12)]
    texts += [t + " changed" for t in texts]
    table(spark, texts, [f"s{i % 4}" for i in range(24)]).write.parquet(f"{scratch}/documents.parquet")
    rows = jobs.packing_report(spark, scratch).toPandas()
    assert sorted(rows["doc_id"]) == list(range(24)) and rows["sequence"].nunique() < 24
    assert not rows.assign(text=rows["doc_id"] % 12).duplicated(["sequence", "text"]).any()


def test_best_fit_takes_the_tightest_compatible_bin():
    # The first two bins keep 3 and 4 words free; the copy can't join its twin in the tighter one.
    assert packing.best_fit([7, 6, 3], ["a", "b", "c"], ["x", None, "x"], 10) == [0, 1, 1]
    assert packing.best_fit([7, 6, 3], ["a", "b", "c"], [None, None, None], 10) == [0, 1, 0]


def test_nearest_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((1500, 32)).astype("float32")
    vectors[100:140] = vectors[0]  # equal vectors tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 32), (2040, [float("nan")] * 32), (2060, [None] * 32), (2080, [1.0]), (None, [1.0] * 32)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(4)
    found = neighbours.nearest_neighbours(df, "vec_id % 20 = 0", k=20).toPandas()
    exact = vectors.astype(float)
    hits = 0
    for query, rows in found.groupby("query_id"):
        scores = (exact * exact[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:20]
        hits += len(set(order) & set(rows["vec_id"]))
        assert np.allclose(rows["score"], scores[rows["vec_id"]], rtol=1e-12)
    assert sorted(found["query_id"].unique()) == list(range(0, 1500, 20)) and hits >= 0.98 * 75 * 20
    assert found[found["query_id"] == 0].sort_values("rank")["vec_id"].tolist() == list(range(100, 120))


def test_mix_meets_targets(spark, words):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(900)]
    docs = table(spark, texts, ["a" if i < 600 else ("b", "c", None)[i % 3] for i in range(900)])
    plan = mixing.plan_mix(docs).toPandas().sort_values("doc_id")
    assert plan["copies"].between(0, 3).all()
    sizes = {s: sum(len(t.split()) for i, t in enumerate(texts) if (i < 600, i % 3) in k) for s, k in {
        "a": [(True, 0), (True, 1), (True, 2)], "b": [(False, 0)], "c": [(False, 1)], None: [(False, 2)]}.items()}
    total = sum(sizes.values())
    targets, open_sources = {}, {"a": 5, "b": 2, "c": 1, None: 5}
    while open_sources:
        left = total - sum(targets.values())
        full = [s for s, w in open_sources.items() if left * w / sum(open_sources.values()) > 3 * sizes[s]]
        if not full:
            targets |= {s: left * w / sum(open_sources.values()) for s, w in open_sources.items()}
            break
        targets |= {s: 3 * sizes[s] for s in full}
        open_sources = {s: w for s, w in open_sources.items() if s not in full}
    taken = plan.assign(taken=plan["size"] * plan["copies"]).groupby("source_size").agg({"taken": "sum", "target": "first"})
    assert np.allclose(sorted(taken["target"]), sorted(targets.values()))
    assert (abs(taken["taken"] - taken["target"]) <= 60).all()
    assert mixing.mix_sources(docs).count() == plan["copies"].sum()
    assert plan.equals(mixing.plan_mix(docs.orderBy(F.rand())).toPandas().sort_values("doc_id").reset_index(drop=True).set_index(plan.index))


def test_mix_of_repeated_ids_and_clashing_columns(spark, words):
    rng = random.Random(9)
    docs = table(spark, [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(300)], [None if i % 3 else "a" for i in range(300)])
    docs = docs.withColumn("doc_id", F.col("doc_id") % 200).union(docs.where("doc_id < 9")).withColumns(
        {"copies": F.lit("x"), "row": F.lit(1), "__copies": F.lit(2), "a.b": F.lit(3)})
    plan, mixed = mixing.plan_mix(docs), mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    counted = mixed.groupBy("doc_id", F.size(F.split("text", " ")).cast("long").alias("size")).count()
    expected = plan.where("copies > 0").groupBy("doc_id", "size").agg(F.sum("copies"))
    assert sorted(map(tuple, counted.collect())) == sorted(map(tuple, expected.collect()))


def test_licenses(spark):
    texts = ["Released under the MIT License. mit-license!", "Licensed under CC BY-NC 4.0.", "the general public", None,
             "licence of mit", "This is licensed under the GNU General Public License, version 3.", "nc by cc under licensed 4 0"]
    rows = {r["doc_id"]: r for r in licenses.scan_licenses(table(spark, texts)).collect()}
    assert [(p["start"], p["label"]) for p in rows[0]["found"]] == [(3, "mit"), (5, "mit")] and rows[0]["n_words"] == 7
    assert rows[1]["notices"] == ["cc-by-nc"] and rows[1]["found"] == [] and rows[1]["score"] > 0
    assert [p["start"] for p in rows[5]["found"]] == [6] and rows[5]["notices"] == ["gpl"]
    assert all(rows[i]["notices"] == [] and rows[i]["score"] == 0 for i in (2, 3, 4, 6))


def test_license_phrases_count_whatever_stands_around_them(spark):
    texts = ["Licensed under the GNU Lesser General Public License", "Mozilla Public License applies", "GNU public license",
             "see the BSD text: redistribution and use in source and binary forms is fine", "the under and licensed in"]
    docs = table(spark, texts)
    rows = {r["doc_id"]: r["notices"] for r in licenses.scan_licenses(docs.union(docs.where("doc_id = 1"))).collect()}
    assert rows == {0: ["lgpl"], 1: ["mpl"], 2: [], 3: ["bsd"], 4: []}


def test_warc_derivatives(spark):
    page = "<html lang=en><head><title>A &amp; B</title></head><body><p>One<br>two</p><script>no</script>3 < 4</body></html>".encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + page
    source = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:made-up>", "WARC-Date": "2026-01-01T00:00:00Z",
              "WARC-Target-URI": "http://example.com/"}
    response = warc.write_record(source, http)
    request = warc.write_record(source | {"WARC-Type": "request"}, b"GET /")
    df = spark.createDataFrame([(response,), (request,), (response[:150],), (b"",), (None,)], "record binary")
    rows = {r["type"]: r for r in warc.derived_records(df).collect()}
    assert set(rows) == {"metadata", "conversion"}
    for row in rows.values():
        headers, block = warc.read_record(bytes(row["record"]))
        assert headers["warc-refers-to"] == "<urn:uuid:made-up>" and headers["warc-date"] == source["WARC-Date"]
        assert headers["warc-block-digest"] == warc.digest(block) == row["digest"]
        assert headers["warc-source-payload-digest"] == warc.digest(page)
    assert warc.read_record(bytes(rows["conversion"]["record"]))[1].decode() == "One\ntwo\n3 < 4"
    assert b"title: A & B\r\n" in bytes(rows["metadata"]["record"])


def test_pages_with_an_unclosed_head_keep_their_text():
    assert warc.plain_text("<html><head><title>A</title><body><p>Hello there</p>") == "Hello there"
    assert warc.plain_text("<head><meta charset=utf-8><title>A</title><style>p {}</style><p>Hello<p>there") == "Hello\nthere"
    assert warc.plain_text("<head><title>A</title><script>1</script></head><h1>Hello</h1>") == "Hello"


def test_encoded_bodies_are_read():
    page = b"<html lang=en><title>A</title><p>" + b" ".join(b"word%d" % i for i in range(3000))
    text = warc.plain_text(page.decode())

    def chunked(body):
        return b"".join(b"%x\r\n%s\r\n" % (len(body[i:i + 999]), body[i:i + 999]) for i in range(0, len(body), 999)) + b"0\r\n\r\n"

    def derived(body, headers):
        http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n" + headers + b"\r\n\r\n" + body
        rows = {r["type"]: warc.read_record(r["record"]) for r in warc.derive(
            warc.write_record({"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:made-up>"}, http))}
        assert rows["metadata"][0]["warc-source-payload-digest"] == warc.digest(body)
        return rows["conversion"][1].decode() if "conversion" in rows else None

    raw = zlib.compressobj(wbits=-15)
    packed = {b"gzip": gzip.compress(page), b"deflate": zlib.compress(page), b"Deflate": raw.compress(page) + raw.flush()}
    for name, codec in ((b"br", "brotli"), (b"zstd", "zstd")):
        sink = pa.BufferOutputStream()
        with pa.CompressedOutputStream(sink, codec) as stream:
            stream.write(page)
        packed[name] = sink.getvalue().to_pybytes()
    assert derived(chunked(page), b"Transfer-Encoding: chunked") == text
    for name, body in packed.items():
        assert derived(body, b"Content-Encoding: " + name) == text
        assert derived(chunked(body), b"Transfer-Encoding: chunked\r\nContent-Encoding: " + name) == text
        assert derived(page, b"Transfer-Encoding: chunked\r\nContent-Encoding: " + name) == text  # stored decoded
    # Damaged on purpose: cut short, and unreadable from the start.
    part = derived(packed[b"gzip"][:4000], b"Content-Encoding: gzip")
    assert len(part) > 1000 and text.startswith(part)
    assert derived(b"\x00\x01" * 50, b"Content-Encoding: gzip") is None
    assert derived(packed[b"gzip"], b"Content-Encoding: unheard-of") is None
