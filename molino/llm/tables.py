"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molino.sources.storage import new_work_dir

#: Keys with more than this share of all rows are broadcast; there are fewer than 1,000 of them.
HOT_SHARE = 1 / 1000
#: Spark's limit for the bytes that a task hands to Python at once, and the one for texts.
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def limit_batches(spark: SparkSession) -> None:
    """Let tasks of this session hand rows to Python in batches of about ``BATCH_BYTES``, unless it has a limit of its own.

    By default only their number of rows is limited; 10,000 texts take a lot of
    memory, which each task needs several times over.
    """
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_KEY, str(BATCH_BYTES))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    Later steps then read only the columns they need, survive lost executors,
    and are planned with the table's true size.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def looked_up(rows: DataFrame, facts: DataFrame, key: str, spread: str) -> DataFrame:
    """``rows`` with the columns of ``facts`` for their ``key``, null where there are none.

    ``facts`` is a stored table with one row per key and, as ``n``, the number
    of rows that have it.  Hot keys are broadcast, and their rows are dealt out
    by the column ``spread``, as are rows whose key is null, so that no task
    gets all rows of one key.
    """
    names = [c for c in facts.columns if c != key]
    least = (facts.agg(F.sum("n")).first()[0] or 0) * HOT_SHARE
    fact = F.struct(*names)
    hot = facts.where(F.col("n") > least).select(F.col(key).alias("hot_key"), fact.alias("hot_fact"))
    others = facts.where(F.col("n") <= least).select(F.col(key).alias("other_key"), fact.alias("other_fact"), F.xxhash64(key).alias("other_deal"))
    deal = F.when(F.col("hot_key").isNotNull() | F.col(key).isNull(), F.xxhash64(spread)).otherwise(F.xxhash64(key))
    found = rows.join(F.broadcast(hot), F.col(key) == F.col("hot_key"), "left").withColumn("deal", deal)
    found = found.join(others, (F.col(key) == F.col("other_key")) & (F.col("deal") == F.col("other_deal")), "left")
    return found.withColumn("fact", F.coalesce("hot_fact", "other_fact")).select(*rows.columns, *[F.col("fact")[c].alias(c) for c in names])
