"""How well scores rank label-1 rows above label-0 rows, per group and with its uncertainty.

The measure is the area under the ROC curve: the chance that a random label-1
row scores higher than a random label-0 one, ties counting half.  Rows are
counted by score before they are sorted, so a score that very many rows share
is one row, and groups and scores are sorted across all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molino.operators.ranking import rank_with_running_totals


def _by_score(scored: DataFrame, *group: str) -> DataFrame:
    """``group``, ``score``, and how many rows with label 1 and 0 have it; -0.0 and 0.0 are one score."""
    ones = F.sum(F.col("label").cast("bigint")).alias("ones")
    return scored.groupBy(*group, (F.col("margin") + F.lit(0.0)).alias("score")).agg(ones, (F.count(F.lit(1)) - ones).alias("zeros"))


def auc_by_group(scored: DataFrame, group: str) -> DataFrame:
    """``group``, ``n_records``, ``n_positive``, ``auc`` from ``group``, ``margin`` and a 0/1 ``label``; null if a label is absent."""
    ranked = rank_with_running_totals(_by_score(scored, group), [F.col(group), F.col("score")], sums=["zeros"])
    below = F.col("running_zeros") - F.col("zeros")
    sums = ranked.groupBy(group).agg(
        F.sum("ones").alias("n_positive"),
        F.sum("zeros").alias("zeros"),
        F.min(below).alias("earlier_groups"),
        F.sum(F.col("ones") * (below + F.col("zeros") / 2)).alias("won"),
    )
    auc = F.try_divide(F.col("won") - F.col("n_positive") * F.col("earlier_groups"), F.col("n_positive") * F.col("zeros"))
    return sums.select(group, (F.col("n_positive") + F.col("zeros")).alias("n_records"), "n_positive", auc.alias("auc"))


def resampled_aucs(scored: DataFrame, resamples: int = 1000, seed: int = 42) -> np.ndarray:
    """The AUC of each of ``resamples`` draws of all rows with replacement, from ``margin`` and a 0/1 ``label``.

    How often a draw takes a row is a Poisson variate of mean 1, so that of n
    equal rows is one of mean n, and all draws are made in one pass over the
    sorted scores.  Each partition sends three sums per draw.  Draws without
    one of the labels are left out.
    """

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ones, zeros, won = np.zeros((3, resamples))
        lowest = rng = None
        for batch in batches:
            for at in range(0, len(batch), 1024):
                rows = batch.slice(at, 1024)
                if rng is None:
                    lowest = rows["score"][0].as_py()
                    rng = np.random.default_rng([seed, int(np.float64(lowest).view(np.uint64))])
                one, zero = (rng.poisson(rows[c].to_numpy()[:, None], (len(rows), resamples)) for c in ("ones", "zeros"))
                below = zeros + np.cumsum(zero, axis=0) - zero / 2
                won += (one * below).sum(axis=0)
                ones += one.sum(axis=0)
                zeros += zero.sum(axis=0)
        if rng is not None:
            yield pa.RecordBatch.from_pydict({"lowest": [lowest], "ones": [ones], "zeros": [zeros], "won": [won]})

    in_order = _by_score(scored).repartitionByRange("score").sortWithinPartitions("score")
    parts = in_order.mapInArrow(drawn, "lowest double, ones array<double>, zeros array<double>, won array<double>").collect()
    ones, zeros, won = np.zeros((3, resamples))
    for part in sorted(parts, key=lambda p: p["lowest"]):
        won += part["won"] + np.array(part["ones"]) * zeros
        ones += part["ones"]
        zeros += part["zeros"]
    both = (ones > 0) & (zeros > 0)
    return won[both] / (ones[both] * zeros[both])
