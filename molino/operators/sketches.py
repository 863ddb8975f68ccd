"""Bounded-memory summaries of word frequencies.

* ``heavy_hitters`` uses Spark's ``approx_top_k`` aggregate (a mergeable
  frequent-items sketch): each task keeps a fixed number of counters and the
  sketches merge like any partial aggregate.
* ``count_min_sketch`` builds a count-min sketch as an ordinary aggregate: each
  token adds one to ``depth`` cells (row i, bucket h_i(word)).  The result has
  at most ``depth * width`` rows whatever the data size, so joining queries to
  it may broadcast it.  The estimate of a word is the minimum of its cells and
  is never below the true count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def heavy_hitters(
    tokens: DataFrame, share: float, tracked: int = 16384, word_col: str = "word"
) -> DataFrame:
    """Words whose estimated count exceeds ``share`` of all tokens: word, count_estimate.

    ``tracked`` counters bound the count error by about ``3.5 / tracked`` of the
    token total.  At most ``1 / share`` words can pass the threshold, which sets
    the number of items the sketch is asked for.
    """
    k = int(1.0 / share) + 1
    summary = tokens.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k({word_col}, {k}, {tracked})").alias("top"),
    )
    items = summary.select("n", F.explode("top").alias("item"))
    items = items.select(
        F.col("item.item").alias("word"), F.col("item.count").cast("bigint").alias("count_estimate"), "n"
    )
    return items.where(F.col("count_estimate") > F.lit(share) * F.col("n")).select("word", "count_estimate")


def _cells(word: Column, depth: int, width: int) -> Column:
    """The ``depth`` (row, bucket) cells of a word as an array of structs."""
    return F.array(
        *[
            F.struct(F.lit(i).alias("row"), F.pmod(F.xxhash64(F.lit(i), word), F.lit(width)).alias("bucket"))
            for i in range(depth)
        ]
    )


def count_min_sketch(tokens: DataFrame, depth: int, width: int, word_col: str = "word") -> DataFrame:
    """The sketch table: one row per non-empty cell (row, bucket, count)."""
    cells = tokens.select(F.explode(_cells(F.col(word_col), depth, width)).alias("c"))
    return cells.groupBy(F.col("c.row").alias("row"), F.col("c.bucket").alias("bucket")).agg(
        F.count(F.lit(1)).alias("count")
    )


def sketch_estimates(words: DataFrame, sketch: DataFrame, depth: int, width: int, word_col: str = "word") -> DataFrame:
    """Estimated count of each word in ``words`` from a count-min ``sketch``.

    The sketch has at most ``depth * width`` rows, a bound fixed by its
    parameters rather than the data, so it is broadcast.
    """
    probes = words.select(word_col, F.explode(_cells(F.col(word_col), depth, width)).alias("c")).select(
        word_col, F.col("c.row").alias("row"), F.col("c.bucket").alias("bucket")
    )
    hits = probes.join(F.broadcast(sketch), ["row", "bucket"], "left")
    return hits.groupBy(word_col).agg(F.min(F.coalesce("count", F.lit(0))).cast("bigint").alias("count_estimate"))
