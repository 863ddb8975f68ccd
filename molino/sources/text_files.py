"""Raw text files as line tables.

``spark.read.text`` gives one row per line (LF, CRLF or CR endings; blank
lines kept; an unterminated last line counts).  Input must be UTF-8.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text file(s) at ``path`` (a file, folder or glob): file_path, value.

    Raises if nothing is readable there, so a wrong path fails the job instead
    of counting zero lines.
    """
    df = spark.read.text(path)
    return df.select(F.col("_metadata.file_path").alias("file_path"), "value")


def count_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Number of lines in the text file(s) at ``path``: one row ``n_lines``."""
    return spark.read.text(path).agg(F.count(F.lit(1)).alias("n_lines"))
