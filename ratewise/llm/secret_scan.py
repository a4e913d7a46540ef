"""Secrets in texts: known forms, and strings that are too random to be writing.

Known forms are assignments to names like ``password``, access key ids and long hex
strings.  Beyond those, every unbroken run of 20 or more key characters is tested:

* The encoding is inferred as the smallest usual alphabet that holds all its characters.
* A battery checks whether the run looks drawn at random from that alphabet: chi-squared
  uniformity of the characters, number of runs above and below the middle of the
  alphabet, and correlation between neighbours.  A run that fails is structured, not a key.
* What passes is tested against a model of ordinary writing, paths and names: which letter follows
  which, and how often case changes or digits stand among letters.  Longer runs can show a
  difference more clearly, so the Benjamini-Hochberg procedure that limits false discoveries
  among these runs of a text weighs each by its length.
"""

from __future__ import annotations

import math
import re
import string

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

KNOWN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
SHORTEST_VALUE = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_STRING = re.compile(r"[0-9a-f]{24,}")
KEY_LIKE = re.compile(r"[A-Za-z0-9+/_-]{20,}")

ALPHABETS = (
    string.digits,
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_uppercase + string.ascii_lowercase,
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
)

# How rarely a letter (a to z) starts a word, then how rarely it follows each of a to z: a digit d stands for
# a chance of about exp(-(d + 1) / 2).  Counted in English, French, German and Spanish words.
LETTER_COSTS = (
    "46554676498665468543777899", "77567978598452779443588889", "59782999659299589779599949",
    "59894992395589399784799999", "47861997399797399656698989", "48646788599473778245788688",
    "48875588299598289466599989", "47891985499585589636588998", "37891986598796499665887999",
    "78574579899662379744979898", "19791999898999489989499999", "69870989599596779758795999",
    "49872499499499589956699939", "36981999499869449968699999", "47633846698786489753788999",
    "87658489698762869355387999", "29883598699499459474689969", "99999999999998999899999999",
    "47781967598775489555788979", "68582984598788669852698979", "58883991399898589566698977",
    "67782788699453659354989499", "29991999399989599999999999", "39985991399896599579999999",
    "48384899499679647682979789", "67883896599665539633996999", "67792977588779788877189998",
)
# The chance that a lower-case letter, capital, digit or sign comes first, then after each of these.
KIND_CHANCES = ((0.60, 0.20, 0.15, 0.05), (0.90, 0.03, 0.02, 0.05), (0.24, 0.70, 0.03, 0.03), (0.06, 0.03, 0.75, 0.16),
                (0.65, 0.13, 0.17, 0.05))
STRUCTURED_BELOW = 0.001
FALSE_DISCOVERY_RATE = 0.01

SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                              StructField("end", IntegerType())]))


def _upper_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(run: str) -> float:
    """How well ``run`` fits random draws from its inferred encoding: the least p-value of the three
    tests, corrected for their number; 0 if no usual alphabet holds it."""
    alphabet = next((a for a in ALPHABETS if not set(run) - set(a)), None)
    if alphabet is None:
        return 0.0
    n, k = len(run), len(alphabet)
    counts = [run.count(c) for c in set(run)]
    chi2, free = k / n * sum(c * c for c in counts) - n, k - 1
    # Wilson and Hilferty's cube root makes chi-squared nearly normal.
    spread = 2 / (9 * free)
    uniform = _upper_tail(((max(chi2, 0) / free) ** (1 / 3) - (1 - spread)) / math.sqrt(spread))

    values = [alphabet.index(c) for c in run]
    high = [v >= k / 2 for v in values]
    up, down = sum(high), n - sum(high)
    if not up or not down:
        return 0.0
    expected = 1 + 2 * up * down / n
    spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    alternating = 2 * _upper_tail(max(0.0, abs(runs - expected) - 0.5) / spread)

    mean = sum(values) / n
    power = sum((v - mean) ** 2 for v in values)
    serial = sum((a - mean) * (b - mean) for a, b in zip(values, values[1:])) / power if power else 1.0
    correlated = 2 * _upper_tail(abs(serial + 1 / n) * math.sqrt(n))
    return min(1.0, 3 * min(uniform, alternating, correlated))


def _writing_costs() -> dict[str, float]:
    """The negative log chance of every key character after each other one, and of a first one."""
    letters, signs = string.ascii_lowercase, "+/_-"
    chances = [[math.exp(-(int(d) + 1) / 2) for d in row] for row in LETTER_COSTS]
    follows = {before: dict(zip(letters, (c / sum(row) for c in row))) for before, row in zip(" " + letters, chances)}
    kinds = (letters, letters.upper(), string.digits, signs)
    costs = {}
    for before, row in zip(("", *kinds), KIND_CHANCES):
        for a in before or [""]:
            for kind, chance in zip(kinds, row):
                for b in kind:
                    within = follows[a.lower() if a.isalpha() else " "][b.lower()] if b.isalpha() else 1 / len(kind)
                    costs[a + b] = -math.log(chance * within)
    return costs


WRITING_COSTS = _writing_costs()


def writing_p_value(run: str) -> float:
    """A bound on the chance that ordinary writing looks as much like random draws as ``run``.

    It is the likelihood of ``run`` as writing over that as random draws from its encoding.  By Markov's
    inequality, writing gets a ratio of at most p with a chance of at most p.  Digits alone are a number.
    """
    alphabet = next((a for a in ALPHABETS if not set(run) - set(a)), None)
    if alphabet is None or run.isdigit():
        return 1.0
    cost = WRITING_COSTS[run[0]] + sum(WRITING_COSTS[a + b] for a, b in zip(run, run[1:]))
    return math.exp(min(0.0, len(run) * math.log(len(alphabet)) - cost))


def random_runs(runs: list[str]) -> list[bool]:
    """Which of a text's key-like runs are random strings, at a false discovery rate of 1%."""
    tested = [r for r in runs if randomness(r) >= STRUCTURED_BELOW]
    if not tested:
        return [False] * len(runs)
    mean = sum(map(len, tested)) / len(tested)
    weighed = {r: writing_p_value(r) * mean / len(r) for r in tested}
    limit = -1.0
    for rank, p in enumerate(sorted(weighed[r] for r in tested), 1):
        if p <= FALSE_DISCOVERY_RATE * rank / len(tested):
            limit = p
    return [weighed.get(r, 1.0) <= limit for r in runs]


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret in code points, ordered by start, then kind."""
    if not text:
        return []
    known = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m.group(2)) >= SHORTEST_VALUE]
    known += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    known += [("hex", *m.span()) for m in HEX_STRING.finditer(text)]
    others = [m for m in KEY_LIKE.finditer(text) if all(m.end() <= s or e <= m.start() for _, s, e in known)]
    found = random_runs([m.group() for m in others])
    known += [(RANDOM_KIND, *m.span()) for m, is_random in zip(others, found) if is_random]
    kinds = (*KNOWN_KINDS, RANDOM_KIND)
    return sorted(known, key=lambda s: (s[1], kinds.index(s[0])))


@F.pandas_udf(SPANS)
def secret_spans(texts: pd.Series) -> pd.Series:
    """The spans of ``find_spans`` for each text; none for a null."""
    return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find_spans(t)] for t in texts], dtype=object)


def masked(text: str | None) -> str | None:
    """``text`` with every secret replaced by the name of its kind; overlapping spans become one."""
    spans = find_spans(text)
    if not spans:
        return text
    parts, end = [], 0
    for kind, start, stop in spans:
        if start >= end:
            parts += [text[end:start], f"<{kind}>"]
        end = max(end, stop)
    return "".join(parts) + text[end:]


@F.arrow_udf(StringType())
def _masked(texts: pa.Array) -> pa.Array:
    # One text at a time: a batch of long texts is never held as Python strings.
    return pa.array((masked(text.as_py()) for text in texts), pa.string(), size=len(texts))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, secrets`` for every row, ``secrets`` an array of ``kind, start, end``.

    Null and empty texts hold none.  Rows repeated or without an id are scanned like any other.
    """
    return docs.select(F.col(id_col).alias("doc_id"), secret_spans(F.col(text_col)).alias("secrets"))


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with the secrets in its texts masked."""
    return docs.withColumn(text_col, _masked(F.col(text_col)))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
