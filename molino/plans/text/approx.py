"""Approximate answers about the corpus from bounded-memory summaries.

These trade a stated error for memory that does not grow with the data:
HyperLogLog for distinct words, a frequent-items sketch for heavy hitters, a
quantile sketch for line lengths, a count-min sketch for per-word counts, and
a Bernoulli sample of lines for scaled-up counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molino.functions.text import code_points
from molino.operators.counting import count_words
from molino.operators.lines import LINE_KEY, distinct_lines
from molino.operators.sketches import count_min_sketch, heavy_hitters, sketch_estimates
from molino.operators.tokens import drop_stop_words, token_rows
from molino.sources.tables import corpus_lines

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def _kept_tokens(lines: DataFrame) -> DataFrame:
    return drop_stop_words(token_rows(lines, keep=(), with_position=False))


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct kept words (HyperLogLog++, relative error ``rsd``).

    A repeated line adds no new word, so the raw lines are used as stored and
    the de-duplicating shuffle is skipped.
    """
    toks = _kept_tokens(corpus_lines(spark, data_dir, ["value"]))
    return toks.agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("n_words_estimate"))


def approx_top_words(spark: SparkSession, data_dir: str, share: float = 0.005) -> DataFrame:
    """Words above ``share`` of kept tokens, with approximate counts, from one sketch pass.

    The sketch's error is about 0.0002 of the token total, so words are
    returned when their estimate exceeds ``0.9 * share``: every word above
    ``share`` is found and none below ``0.8 * share`` is returned.
    """
    lines = distinct_lines(corpus_lines(spark, data_dir))
    return heavy_hitters(_kept_tokens(lines), share * 0.9)


def approx_line_length_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate line-length quantiles; rank error at most ``1 / accuracy`` of the lines."""
    lines = corpus_lines(spark, data_dir, [*LINE_KEY, "value"])
    lengths = lines.select(*LINE_KEY, code_points(F.col("value")).alias("length")).distinct()
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = lengths.agg(F.percentile_approx("length", qs, accuracy).alias("est"))
    pairs = est.select(F.arrays_zip(qs.alias("q"), F.col("est").alias("length_estimate")).alias("p"))
    return pairs.select(F.explode("p").alias("p")).select(
        F.col("p.q").cast("double").alias("q"), F.col("p.length_estimate").cast("int").alias("length_estimate")
    )


def sampled_word_counts(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Kept-word counts from a Bernoulli sample of lines, scaled up by ``1 / fraction``.

    Columns: word, sample_count, count_estimate.  A line is drawn by a hash of
    its file and number, so stored copies are drawn alike, every line has the
    same chance, and reruns draw the same lines.
    """
    draw = F.shiftrightunsigned(F.xxhash64(*LINE_KEY, F.lit(seed)), 11) / float(1 << 53)
    lines = distinct_lines(corpus_lines(spark, data_dir).where(draw < fraction))
    counts = count_words(_kept_tokens(lines)).withColumnRenamed("count", "sample_count")
    return counts.withColumn(
        "count_estimate", F.round(F.col("sample_count") / F.lit(fraction)).cast("bigint")
    )


def approx_word_frequency_sketch(
    spark: SparkSession, data_dir: str, depth: int = 5, width: int = 1 << 15
) -> DataFrame:
    """Per kept word, its count read back from a count-min sketch built in one pass.

    With ``width = 2**15`` each sketch row overestimates a word by more than
    1e-4 of the token total with probability under 0.31 (Markov), so all
    ``depth = 5`` rows do with probability under 0.3%.
    """
    toks = _kept_tokens(distinct_lines(corpus_lines(spark, data_dir)))
    sketch = count_min_sketch(toks, depth, width)
    words = toks.select("word").distinct()
    return sketch_estimates(words, sketch, depth, width)
