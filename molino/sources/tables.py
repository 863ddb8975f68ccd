"""Readers for the Parquet tables the queries work on.

Every table lives at ``<data_dir>/<name>.parquet``.  Callers pass the columns
they need so the scan's ReadSchema holds only those columns; filters applied
afterwards are pushed into the Parquet reader by Catalyst.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from molino.sources.storage import new_work_dir, reliable_checkpoint

CORPUS_LINES = "corpus_lines"
COUNT_TABLES = "count_tables"
BANK_CUSTOMERS = "bank_customers"
SAVED_MODELS = "saved_models"
STOP_LISTS = "stop_lists"
#: Most rows in a stored file of a batch, so that many tasks share the work on a batch.
FILE_ROWS = 50_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``, optionally projecting ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def corpus_lines(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Raw text lines: file_path, line_no, value, modified_at (copies possible)."""
    return read_table(spark, data_dir, CORPUS_LINES, columns)


def count_tables(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Stored word-count rows of earlier counting runs."""
    return read_table(spark, data_dir, COUNT_TABLES, columns)


def bank_customers(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Labelled customer records (several per customer, dirty values possible)."""
    return read_table(spark, data_dir, BANK_CUSTOMERS, columns)


def saved_models(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Data rows of saved logistic-regression model versions."""
    return read_table(spark, data_dir, SAVED_MODELS, columns)


def stop_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named stop-word lists: list_name, word."""
    return read_table(spark, data_dir, STOP_LISTS)


def arrival_batches(lines: DataFrame, n_batches: int) -> DataFrame:
    """Tag raw rows with ``arrival`` (0-based stored position) and ``batch`` 0..n-1.

    Stored order is file by file in path order, then row by row within a
    file; batches are equal-sized slices of it.  One aggregate counts the rows
    of each file, a prefix over those counts (one row per file, so its size
    is that of the file listing) gives each file's first position, and the
    row index is added to it.  Must be applied directly to a Parquet scan,
    whose file path and row index it reads.
    """
    tagged = lines.select("*", F.col("_metadata.file_path").alias("_src"), F.col("_metadata.row_index").alias("_row"))
    per_file = tagged.groupBy("_src").agg(F.count(F.lit(1)).alias("_n"))
    by_path = Window.orderBy("_src")
    offsets = reliable_checkpoint(
        per_file.select(
            "_src",
            F.coalesce(F.sum("_n").over(by_path.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"),
            F.sum("_n").over(by_path.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_total"),
        )
    )
    arrival = F.col("_start") + F.col("_row")
    size = F.greatest(F.lit(1), F.ceil(F.col("_total") / F.lit(n_batches)))
    return tagged.join(F.broadcast(offsets), "_src").select(
        *[F.col(c) for c in lines.columns],
        arrival.alias("arrival"),
        F.floor(arrival / size).cast("int").alias("batch"),
    )


def stored_batches(lines: DataFrame, n_batches: int) -> DataFrame:
    """``lines`` with their ``batch`` of :func:`arrival_batches`, stored by batch in the shared folder.

    A filter on ``batch`` then reads that batch alone, so working through all
    batches reads the table once.  An empty table gives no rows.
    """
    path = new_work_dir(lines.sparkSession, "arrivals")
    arrival_batches(lines, n_batches).drop("arrival").write.option("maxRecordsPerFile", FILE_ROWS).partitionBy("batch").parquet(path)
    # an empty table leaves no file to read the columns from
    return lines.sparkSession.read.schema(f"{lines.schema.toDDL()}, batch int").parquet(path)
