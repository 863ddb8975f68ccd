"""Token operators: from lines to word occurrences, and stop-word removal."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molino.functions.text import tokenize

# Spanish stop words of the word count, in the order the original list gives
# them ("su" appears twice there; matching is exact and case-sensitive).
DEFAULT_STOP_WORDS = (
    "sus", "o", "al", "con", "lo", "le", "me", "mi", "su", "de",
    "la", "que", "el", "en", "y", "a", "los", "del", "se", "las",
    "por", "un", "una", "es", "no", "más", "como", "dijo", "su",
)


def distinct_stop_words(words: Iterable[str] = DEFAULT_STOP_WORDS) -> list[str]:
    """The stop list without repeats, first occurrence kept."""
    return list(dict.fromkeys(words))


def line_words(lines: DataFrame, charset: str = "ascii", value_col: str = "value") -> DataFrame:
    """Add ``words``: the line's token list (empty for blank or NULL lines)."""
    return lines.withColumn(
        "words", F.coalesce(tokenize(F.col(value_col), charset), F.array().cast("array<string>"))
    )


def token_rows(
    lines: DataFrame,
    charset: str = "ascii",
    keep: Iterable[str] = ("file_path", "line_no"),
    value_col: str = "value",
    with_position: bool = True,
) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, token_index (1-based) and word.

    A NULL line yields no rows.  Stop words are kept.
    """
    keep = list(keep)
    words = tokenize(F.col(value_col), charset)
    if with_position:
        exploded = lines.select(*keep, F.posexplode(words).alias("_pos", "word"))
        return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias("token_index"), "word")
    return lines.select(*keep, F.explode(words).alias("word"))


def is_stop_word(word: Column, stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> Column:
    """True when ``word`` equals a stop word exactly (the list becomes a hash set)."""
    return word.isin(distinct_stop_words(stop_words))


def drop_stop_words(tokens: DataFrame, stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """Keep tokens that are not in a literal stop list."""
    return tokens.where(~is_stop_word(F.col("word"), stop_words))


def drop_listed_words(tokens: DataFrame, stop_table: DataFrame) -> DataFrame:
    """Keep tokens that match no word of a stop-word table (column ``word``).

    The list is read from data, so its size is not known in advance: this is a
    left anti join, which Spark broadcasts only when the list is small enough.
    Entries are used exactly as stored; repeats act once.
    """
    return tokens.join(stop_table.select("word").distinct(), on="word", how="left_anti")
