"""Reproducible train/test assignment by key.

A row is in train when the first 8 hex digits of ``md5('<seed>:<key>')``, read
as an unsigned integer, modulo 100 fall below the train percentage.  The
assignment depends only on the key and the seed: never on partitioning, row
order or other rows (unlike ``randomSplit``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(key: Column, seed: int = 42, buckets: int = 100) -> Column:
    """``int(md5('<seed>:<key>')[:8], 16) % buckets`` as a bigint expression."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)


def hash_split(key: Column, seed: int = 42, train_percent: int = 70) -> Column:
    """'train' or 'test' for ``key``."""
    return F.when(hash_bucket(key, seed) < F.lit(train_percent), F.lit("train")).otherwise(F.lit("test"))
