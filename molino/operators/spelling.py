"""Words that are one character away from a more frequent one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longer words meet by halves, since they have as many shorter forms as characters.
LONG = 20


def _forms(word: Column) -> Column:
    """Keys that a word shares with every word one character away."""
    length = F.char_length(word)
    shorter = F.transform(F.sequence(F.lit(1), length), lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, length)))
    # one changed character leaves the first or the last half of the shorter word as it is
    halves = [F.floor(n / 2).cast("int") for n in (length - 1, length)]
    same_half = F.array(*[F.concat(F.lit("<"), F.substring(word, F.lit(1), n)) for n in halves], *[F.concat(F.lit(">"), F.substring(word, length - n + 1, n)) for n in halves])
    by_character = F.when(length <= LONG + 1, F.concat(F.array(word), shorter)).otherwise(F.array())
    return F.array_distinct(F.concat(by_character, F.when(length > LONG, same_half).otherwise(F.array())))


def likely_misspellings(counts: DataFrame, times: int = 10) -> DataFrame:
    """``word``, ``count``, ``suggestion``, ``suggestion_count`` from ``counts`` (``word``, ``count``; distinct words).

    The suggestion is the most frequent word that inserting, deleting or
    replacing one character leads to, ties by code point; words without one
    that is at least ``times`` as frequent are left out.  Such words become
    equal if the right character is deleted from one or both, so words meet by
    an equi-join on themselves and their forms with one character less, and few
    words share a form.  Long words meet by the half that stays the same.
    """
    forms = counts.select("word", "count", F.explode(_forms(F.col("word"))).alias("form"))
    frequent = forms.select("form", F.col("word").alias("suggestion"), F.col("count").alias("suggestion_count"))
    near = forms.join(frequent, "form").where((F.col("suggestion_count") >= times * F.col("count")) & (F.levenshtein("word", "suggestion", 1) == 1))
    best = F.min(F.struct((-F.col("suggestion_count")).alias("less"), "suggestion")).alias("best")
    return near.groupBy("word", "count").agg(best).select("word", "count", F.col("best.suggestion"), (-F.col("best.less")).alias("suggestion_count"))
