"""Word shingles of a text as 64-bit numbers.

Words are runs of anything but ASCII white space, with A-Z lower-cased.  A text's
shingle set holds every run of ``width`` consecutive words once; a text with fewer
words has its whole word sequence as its one shingle, and a text without words (or
a null) has none.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    if len(values) < 2:
        return values
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]]


def shingle_set(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of ``text``, hashed to uint64 and sorted."""
    words = text.encode().lower().split() if text else []
    if not words:
        return np.empty(0, dtype=np.uint64)
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    n = len(words) - width + 1
    mixed = hashes[:n].copy()
    for i in range(1, width):
        mixed ^= mixed >> np.uint64(31)
        mixed *= _FACTOR
        mixed += hashes[i:i + n]
    mixed ^= mixed >> np.uint64(32)
    return distinct_sorted(mixed)


def share_of_shingles_is_at_least(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether ``100 * |a & b| >= percent * |a | b|`` for two non-empty shingle sets."""
    total = len(a) + len(b)
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate((a, b))
    both.sort(kind="stable")
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return common > 0 and 100 * common >= percent * (total - common)
