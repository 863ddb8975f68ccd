"""Mixing sources to target weights by repeating documents.

The words of each source are added up and give its repetition rate.  Each
document is then taken floor(rate) times, and once more if a hash of its id
falls below the fraction that is left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molino.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
#: Hash seeds tried for each source; the one whose draw lands nearest to the target is used.
SEEDS = 64


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source``, ``source_size``, ``target`` from ``sizes`` (``source``, ``size``).

    Sources in code-point order, null last, weigh ``weights`` in turn and
    share ``share`` times all words by weight.  No target exceeds ``most``
    times its source's words; what is over goes to the others by weight.
    Sources fill up in the order of words per weight, so one pass over the
    sources (one row each) finds which are full and what the rest get.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    totals = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    totals = totals.withColumn("limit", F.col("source_size") * float(most)).withColumn("fill", F.col("limit") / F.col("weight"))
    in_order = Window.orderBy("fill", F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    before, onward = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    totals = totals.withColumn("level", left / F.sum("weight").over(onward))
    # from the first source that stays below its limit on, "level" only falls
    level = F.max(F.when(F.col("fill") > F.col("level"), F.col("level"))).over(everything)
    target = F.least(F.col("limit"), F.coalesce(level * F.col("weight"), F.col("limit")))
    return totals.select("source", "source_size", target.alias("target"))


def source_rates(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 17
) -> DataFrame:
    """``source_targets`` of ``sizes`` (``doc_id``, ``source``, ``size``) with the ``seed`` of each source's draw.

    Of ``SEEDS`` seeds, the one is taken whose draw brings the source nearest
    to its target.
    """
    targets = source_targets(sizes, weights, share, most)
    rated = with_copies(sizes, written(targets.withColumn("seed", F.lit(seed).cast("bigint")), "source_targets"))
    tried = [F.sum(F.when(_draw(F.lit(seed + i)) < F.col("fraction"), F.col("size")).otherwise(0)) for i in range(SEEDS)]
    extras = rated.groupBy("source", "source_size", "target", "fraction").agg(F.array(*tried).alias("extras"))
    missed = F.transform("extras", lambda extra: F.abs(extra - F.col("fraction") * F.col("source_size")))
    best = F.array_position(missed, F.array_min(missed)) - 1 + seed
    return written(extras.select("source", "source_size", "target", best.alias("seed")), "source_rates")


def with_copies(sized: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target``, ``fraction`` and ``copies`` to rows with ``doc_id``, ``source`` and ``size``.

    ``rates`` has one row per source, so documents need not be shuffled.
    """
    rates = rates.withColumnRenamed("source", "rate_source")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    return (
        sized.join(rates, F.col("source").eqNullSafe(F.col("rate_source")))
        .withColumn("fraction", rate - F.floor(rate))
        .withColumn("copies", (F.floor(rate) + F.when(_draw(F.col("seed")) < F.col("fraction"), 1).otherwise(0)).cast("int"))
        .drop("rate_source", "seed")
    )


def _draw(seed: Column) -> Column:
    """A number in [0, 1) from the document and the seed."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "size", seed.cast("bigint")), 11) / float(1 << 53)


def _sized(docs: DataFrame, *more: Column) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        *more,
    )


def repetitions(docs: DataFrame, **options) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` for each row of ``docs``.

    Needs ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Takes the options of ``source_rates``.  ``size`` counts the runs of
    non-blank characters (null text: 0).  Null is a source of its own.  The
    draw depends on the doc_id and the text's size only, so reruns agree and
    repeated rows are drawn alike.  A source without words has target 0, and
    its documents are taken 0 times.  An empty table gives an empty result.
    """
    sizes = written(_sized(docs), "document_sizes")
    return with_copies(sizes, source_rates(sizes, **options)).drop("fraction")


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` with all their columns, each as often as ``repetitions`` says."""
    rates = source_rates(written(_sized(docs), "document_sizes"), **options)
    rows = with_copies(_sized(docs, F.struct("*").alias("row")), rates)
    return rows.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
