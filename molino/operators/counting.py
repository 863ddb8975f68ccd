"""Counting operators over token rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_words(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each word (per ``by`` group): ``*by, word, count``.

    A hash aggregate with a map-side partial step: frequent words collapse to
    one row per map task before the shuffle, so no salting is needed for them.
    """
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def by_count_then_word(count_col: str = "count", word_col: str = "word"):
    """Frequency order: count descending, then word ascending (code point order)."""
    return [F.col(count_col).desc(), F.col(word_col).asc()]
