"""Ordering operators: top-k, top-k per group, latest version per key, global ranks.

None of them funnels a whole table or a whole group through one task:

* ``top_k`` plans as ``TakeOrderedAndProject``: each partition keeps its best
  k rows and only those meet on one task.
* ``top_k_per_group`` filters ``row_number() <= k``; Spark inserts a partial
  ``WindowGroupLimit`` before the shuffle, so even a group holding a third of
  all rows sends at most k rows per map partition.
* ``latest_per_key`` is an aggregate (``max_by`` per column) with a map-side
  partial step, not a sort of each group.
* ``rank_with_running_totals`` numbers rows in a global order with running
  sums by range-partitioning, checkpointing, and adding per-partition offsets
  (a prefix sum over partitions), instead of a window without a partition key.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from molino.sources.storage import reliable_checkpoint


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with a 1-based ``rank`` (int).

    ``order`` must be a total order (end it with a unique column) so the answer
    is deterministic.  The limit is the feature here: a top-k report.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    # At most k rows reach this window, so a single partition is fine.
    return best.select(F.row_number().over(w).cast("int").alias(rank_col), *df.columns)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    k: int,
    order: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """For every group, its first ``k`` rows in ``order``, ranked 1..k (int)."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("int"))


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], payload: Sequence[str]
) -> DataFrame:
    """For each ``key``, the row with the greatest ``order`` tuple.

    Returns key + order + payload columns.  Rows tied on key and the whole
    order tuple must be equal in the payload (stored copies of one record);
    then the result never depends on row order or partitioning.

    With one order column this is ``max_by`` per payload column, which keeps
    fixed-width buffers and so runs as a hash aggregate with a map-side
    partial step.  Several order columns compare as a struct, which Spark
    aggregates by sorting; that form is meant for small tables such as one
    row per run or per model version.
    """
    payload = [c for c in payload if c not in order]
    if len(order) == 1:
        o = order[0]
        aggs = [F.max(o).alias(o)] + [F.max_by(c, o).alias(c) for c in payload]
        return df.groupBy(*key).agg(*aggs).select(*key, o, *payload)
    fields = list(order) + payload
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*key).agg(best).select(*key, *[F.col("_best")[c].alias(c) for c in fields])


def rank_with_running_totals(
    df: DataFrame,
    order: Sequence[Column],
    sums: Sequence[str] = (),
    maxes: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """Number rows 1..n in ``order`` and add running totals of ``sums`` and ``maxes``.

    For each column ``c`` in ``sums`` the output holds ``running_<c>``, the sum
    of ``c`` over this row and every earlier row, and ``total_<c>`` the sum over
    all rows; for ``c`` in ``maxes``,
    ``prior_max_<c>`` is the maximum of numeric ``c`` over the strictly earlier
    rows, as a double (NULL for the first row).  ``order`` must be a total order.

    The data is range-partitioned by ``order`` and checkpointed, so a second
    pass sees identical partitions.  One small aggregate gives each partition's
    row count, sums and maxima (one row per partition, so its size is bounded by
    the partition count, not the data); offsets are a prefix over those rows,
    and a vectorised pass adds them to the in-partition running values.
    """
    spark = df.sparkSession
    base_cols = list(df.columns)
    ordered = reliable_checkpoint(df.orderBy(*order).withColumn("_part", F.spark_partition_id()))

    part_aggs = [F.count(F.lit(1)).alias("_n")]
    part_aggs += [F.sum(c).alias(f"_sum_{i}") for i, c in enumerate(sums)]
    part_aggs += [F.max(c).alias(f"_max_{i}") for i, c in enumerate(maxes)]
    per_part = ordered.groupBy("_part").agg(*part_aggs).orderBy("_part").collect()

    offsets: dict[int, tuple] = {}
    run_n, run_sums, run_max = 0, [0] * len(sums), [None] * len(maxes)
    for row in per_part:
        offsets[row["_part"]] = (run_n, tuple(run_sums), tuple(run_max))
        run_n += row["_n"]
        for i in range(len(sums)):
            run_sums[i] += row[f"_sum_{i}"] or 0
        for i in range(len(maxes)):
            m = row[f"_max_{i}"]
            if m is not None and (run_max[i] is None or m > run_max[i]):
                run_max[i] = m

    schema = T.StructType(
        [f for f in ordered.schema.fields if f.name != "_part"]
        + [T.StructField(rank_col, T.LongType(), False)]
        + [
            T.StructField(f"running_{c}", _sum_type(ordered.schema[c].dataType), True)
            for c in sums
        ]
        + [T.StructField(f"prior_max_{c}", T.DoubleType(), True) for c in maxes]
        + [T.StructField(f"total_{c}", _sum_type(ordered.schema[c].dataType), True) for c in sums]
    )
    sums, maxes = list(sums), list(maxes)

    def add_offsets(batches):
        start = None
        for pdf in batches:
            if pdf.empty:
                continue
            if start is None:
                start = offsets.get(int(pdf["_part"].iloc[0]), (0, (0,) * len(sums), (None,) * len(maxes)))
                seen_n, seen_sums, seen_max = start[0], list(start[1]), list(start[2])
            out = pdf[base_cols].copy()
            out[rank_col] = seen_n + np.arange(1, len(pdf) + 1, dtype="int64")
            seen_n += len(pdf)
            for i, c in enumerate(sums):
                running = pdf[c].fillna(0).cumsum() + seen_sums[i]
                out[f"running_{c}"] = running.to_numpy()
                seen_sums[i] = running.iloc[-1]
                out[f"total_{c}"] = run_sums[i]
            for i, c in enumerate(maxes):
                values = pdf[c].astype("float64").fillna(-np.inf)
                prior = values.cummax().shift(1)
                if seen_max[i] is not None:
                    prior = prior.fillna(seen_max[i]).clip(lower=seen_max[i])
                out[f"prior_max_{c}"] = prior.replace(-np.inf, np.nan).to_numpy()
                top = float(values.max())
                if top > -np.inf and (seen_max[i] is None or top > seen_max[i]):
                    seen_max[i] = top
            yield out

    return ordered.mapInPandas(add_offsets, schema)


def _sum_type(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return T.LongType()
    return T.DoubleType()
