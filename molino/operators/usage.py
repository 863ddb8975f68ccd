"""Words that came into use or fell out of it, from how often each day uses them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usage_changes(counts: DataFrame, least_gain: float = 30.0) -> DataFrame:
    """The day from which each word of ``counts`` (``day``, ``word``, ``count``) is used more or less often than before.

    Each word's days are cut in two where a rate of its own for either part
    explains the counts best.  ``gain`` is the likelihood ratio (G) against one
    rate for all days; words below ``least_gain`` are left out, which hardly
    ever lets chance through.  Rates are per million words of those days.  Of
    equally good days the earliest counts.  Rows without a day are ignored.
    ``counts`` is read twice.
    """
    counts = counts.where("day is not null")
    # one row per calendar day, whatever the size of the corpus
    in_order, all_days = Window.orderBy("day"), Window.partitionBy()
    days = counts.groupBy("day").agg(F.sum("count").alias("words")).select(
        "day",
        F.lead("day").over(in_order).alias("next_day"),
        F.sum("words").over(in_order).alias("words_so_far"),
        "words",
        F.sum("words").over(all_days).alias("all_words"),
    )
    by_word = Window.partitionBy("word")
    known = counts.join(F.broadcast(days), "day").select(
        "*", F.sum("count").over(by_word.orderBy("day")).alias("so_far"), F.sum("count").over(by_word).alias("total")
    )
    # between two days that use a word, the best cut is right after the first or right before the second
    cut = lambda day, count, words: F.struct(F.col(day).alias("changed_on"), count.alias("count_before"), words.alias("words_before"))
    cuts = F.array(
        cut("day", F.col("so_far") - F.col("count"), F.col("words_so_far") - F.col("words")),
        cut("next_day", F.col("so_far"), F.col("words_so_far")),
    )
    parts = known.select("word", "total", "all_words", F.inline(cuts)).where("changed_on is not null and words_before > 0")
    parts = parts.withColumn("count_after", F.col("total") - F.col("count_before")).withColumn("words_after", F.col("all_words") - F.col("words_before"))

    def term(count: str, words: str) -> Column:
        expected = F.col("total") * F.col(words) / F.col("all_words")
        return F.when(F.col(count) > 0, F.col(count) * F.log(F.col(count) / expected)).otherwise(0.0)

    gain = 2 * (term("count_before", "words_before") + term("count_after", "words_after"))
    best = F.min(F.struct((-gain).alias("loss"), "changed_on", "count_before", "words_before", "count_after", "words_after"))
    return (
        parts.groupBy("word")
        .agg(best.alias("best"))
        .select("word", "best.*")
        .where(F.col("loss") <= -least_gain)
        .select(
            "word",
            "changed_on",
            "count_before",
            "count_after",
            (1e6 * F.col("count_before") / F.col("words_before")).alias("per_million_before"),
            (1e6 * F.col("count_after") / F.col("words_after")).alias("per_million_after"),
            (-F.col("loss")).alias("gain"),
        )
    )
