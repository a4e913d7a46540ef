"""Word columns built from Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def split_words(text: Column, separators: str) -> Column:
    """The words of ``text`` between runs of separators, an empty array for a null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def word_count(text: Column) -> Column:
    """How many words of ``text`` white space separates; 0 for a null."""
    return F.size(split_words(text, WHITE_SPACE)).cast("long")
