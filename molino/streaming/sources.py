"""Streaming sources: folders into which new Parquet files of rows arrive.

File streams need their schema up front; these are the schemas of the line,
customer and saved-model tables.  ``files_per_batch`` bounds how many new
files one micro-batch takes, so a backlog is worked off in steady batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "file_path string, line_no bigint, value string, modified_at timestamp"
CUSTOMER_SCHEMA = "cliente_id bigint, edad int, saldo double, comprara_producto int, recorded_at timestamp"
MODEL_SCHEMA = (
    "model_path string, saved_at timestamp, metadata string, numClasses int, numFeatures int, "
    "interceptVector struct<type:tinyint,size:int,indices:array<int>,values:array<double>>, "
    "coefficientMatrix struct<type:tinyint,numRows:int,numCols:int,colPtrs:array<int>,"
    "rowIndices:array<int>,values:array<double>,isTransposed:boolean>, "
    "isMultinomial boolean"
)


def parquet_stream(spark: SparkSession, folder: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of the rows of Parquet files arriving in ``folder`` (oldest file first)."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def line_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return parquet_stream(spark, folder, LINE_SCHEMA, files_per_batch)


def customer_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return parquet_stream(spark, folder, CUSTOMER_SCHEMA, files_per_batch)


def model_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return parquet_stream(spark, folder, MODEL_SCHEMA, files_per_batch)
