"""Repeated strings, spelling variants and the dataset manifest against brute force, on small made-up tables."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.llm import manifest, repeats, spelling

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def table(spark, texts, sources=("a", "b", None)):
    return spark.createDataFrame([(i, sources[i % len(sources)], "en", len(t or ""), t) for i, t in enumerate(texts)], SCHEMA)


# ---------------------------------------------------------------- repeated strings

def repeated(texts: list[bytes]) -> list[list[tuple[int, int]]]:
    """Spans covered by 100-byte strings that start earlier, found one by one."""
    seen, out = set(), []
    for data in texts:
        gone = np.zeros(len(data) + 2, bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i + 1:i + 101] = True
            seen.add(data[i:i + 100])
        edges = np.flatnonzero(gone[1:] != gone[:-1])
        out.append([(int(a), int(b)) for a, b in zip(edges[::2], edges[1::2])])
    return out


@pytest.fixture(scope="module")
def passages():
    rng = random.Random(4)

    def text(n):
        return "".join(rng.choices("abcde é\0\n", k=n))

    shared = [text(n) for n in (90, 99, 100, 101, 180, 400)]
    made = [text(rng.randint(0, 300)) + rng.choice(shared) + text(rng.randint(0, 200)) for _ in range(60)]
    return [*made, *made[:9], None, "", "x" * 5000, "xy" * 70, "ab" * 60 + "c", "y" + "x" * 150, text(99),
            # One passage lies across the border of two blocks of windows.
            text(repeats.BLOCK - 100) + shared[-1] + text(50)]


@pytest.mark.parametrize("frequent", [repeats.FREQUENT, 1])
def test_repeats_equal_brute_force(spark, passages, monkeypatch, frequent):
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    found = {r["id"]: [tuple(s) for s in r["spans"]] for r in repeats.repeated_spans(table(spark, passages)).collect()}
    want = repeated([(t or "").encode() for t in passages])
    assert found == {i: s for i, s in enumerate(want) if s}
    kept = {r["id"]: r["kept"] for r in repeats.without_repeats(table(spark, passages[:70])).collect()}
    for i, spans in enumerate(repeated([(t or "").encode() for t in passages[:70]])):
        data = (passages[i] or "").encode()
        if spans:
            assert kept[i] == b"".join(data[a:b] for a, b in zip([0, *(s[1] for s in spans)], [*(s[0] for s in spans), len(data)]))


def test_anchors_are_found_and_shuffled_once(spark, passages):
    plan = repeats.repeated_spans(table(spark, passages[:70]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("_anchors(") == 1


def test_longest_previous_factors_equal_brute_force():
    rng = np.random.default_rng(1)
    rows, positions = rng.integers(0, 2, (80, 9)).astype(np.uint8), rng.permutation(80)
    for i, length in enumerate(repeats.longest_previous_factors(rows, positions)):
        shared = [int(np.argmin(np.r_[rows[i] == rows[j], False])) for j in range(80) if positions[j] < positions[i]]
        assert length == max(shared, default=0)


def test_odd_rows_of_repeats(spark):
    long = "0123456789" * 10 + "abc"
    rows = [(None, long), (5, long), (5, long), (7, long), (8, "a"), (8, None), (9, "b" + long), (9, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"anchor": F.lit(1), "id": F.lit(2), "start": F.lit(3)})
    # Of the texts of document 9 the first in byte order counts.
    assert {r["id"]: [tuple(s) for s in r["spans"]] for r in repeats.repeated_spans(docs).collect()} == {
        7: [(0, 103)], 9: [(1, 104)]}
    assert repeats.without_repeats(docs.limit(0)).count() == 0


# ---------------------------------------------------------------- spelling variants

def distance_is_one(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL_WORDS", 3)
    rng = random.Random(3)
    words = {"".join(rng.choices("etnaz", k=rng.randint(7, 9))) for _ in range(300)}
    for word in list(words)[:80]:
        at = rng.randrange(len(word))
        words |= {word[:at] + word[at + 1:], word[:at] + "é" + word[at:], word[:at] + "Ā" + word[at + 1:]}
    # Words with more equal letters than are counted, and words longer than are compared at once.
    words |= {"e" * n for n in (7, 8, 12, 13, 14, 15, 16, 300)} | {"e" * 13 + "t", "e" * 14 + "t", "t" * 14 + "e" * 14, "t" * 13 + "e" * 15}
    words |= {"n" * 40 + "a" * 5, "n" * 40 + "a" * 4, "n" * 39 + "z" + "a" * 5}
    counts = {w: rng.choice([1, 2, 3, 25, 40, 600]) for w in words} | {"shorts": 9}
    runs = spark.createDataFrame([(w, n) for w, n in counts.items()] + [(None, 5)], "word string, n int").selectExpr(
        "word", "explode(sequence(1, n)) as near_word")
    got = {r["word"]: r for r in spelling.spelling_variants(runs).collect()}

    kept = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [] for w in kept}
    for a, b in itertools.combinations(kept, 2):
        if distance_is_one(a, b):
            near[a].append(b)
            near[b].append(a)
    forms = {w: min(others, key=lambda x: (-kept[x], x)) for w, others in near.items() if others}
    forms = {w: f for w, f in forms.items() if kept[f] >= 10 * kept[w]}
    assert len(forms) > 20 and set(got) == set(kept)
    for word, n in kept.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        assert tuple(got[word]) == (word, form, root, n, len(near[word]), kept.get(form)), word


def test_letter_runs_of_odd_texts(spark):
    texts = ["Don't STOP Éa-b", None, "", "123", "x" * 100_000]
    runs = spelling.letter_runs(table(spark, texts)).groupBy("doc_id").agg(F.collect_list("word").alias("w")).collect()
    assert {r["doc_id"]: r["w"] for r in runs} == {0: ["don", "t", "stop", "Éa", "b"], 4: ["x" * 100_000]}
    assert spelling.spelling_variants(spelling.letter_runs(table(spark, []))).count() == 0


# ---------------------------------------------------------------- manifest

def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.mark.parametrize("count", [1, 3, 4, 31])
def test_manifest_equals_brute_force_and_shows_changes(spark, count):
    rows = [(i, ("a", "é", None, "B")[i % 4 if i % 5 else 0], None if i % 3 else "en", i, ("line\n" * i) or None) for i in range(count)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"tree": F.lit(1), "digest": F.lit("x"), "low": F.lit(2)})
    built = manifest.build_manifest(docs)
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: root_of([leaf(r) for r in rows if r[1] == s]) for s in sources}
    root = root_of([subroots[s] for s in sources])

    changed = docs.withColumn("text", F.when(F.col("doc_id") == 2, "other").otherwise(F.col("text"))).where("doc_id <> 3")
    got = {r["id"]: r for r in manifest.check_rows(changed, built).collect()}
    assert set(got) == set(range(count))
    for row in rows:
        r = got[row[0]]
        assert (r["leaf"], r["subroot"], r["root"]) == (leaf(row), subroots[row[1]], root)
        assert r["verified"] == (row[0] not in (2, 3))
        now = leaf((*row[:4], "other") if row[0] == 2 else row)
        for step in r["proof"]:
            now = digest(step["before"], now, step["after"])
        assert r["folded_root"] == (None if row[0] == 3 else now)


def test_odd_rows_of_the_manifest(spark):
    rows = [(1, "a", None, None, "x"), (1, "a", None, None, "x"), (1, "b", None, None, "y"), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert [r["verified"] for r in manifest.check_rows(docs, manifest.build_manifest(docs)).collect()] == [True] * 4
    empty = docs.limit(0)
    assert manifest.check_rows(docs, manifest.build_manifest(empty)).count() == 0
