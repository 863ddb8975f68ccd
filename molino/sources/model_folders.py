"""Model folders written by MLlib, read as a table of model versions.

``LogisticRegressionModel.save(path)`` writes ``<path>/metadata`` (one JSON
line) and ``<path>/data`` (one Parquet row with the fitted vectors).  Reading
``<glob>/data`` with Spark gives one row per folder, however many folders the
glob matches; the folder name comes from each row's file path and the save
time from the data file's modification time.  The result has the layout of
the saved-model table (model_path, saved_at, metadata and the data columns),
so every saved-model query runs on it unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molino.operators.models import unwrap_model_data


def _folder_of(file_path, part: str):
    """The model folder of a file under ``<folder>/<part>/``."""
    return F.regexp_extract(file_path, rf"^(.*)/{part}/[^/]*$", 1)


def read_model_folders(spark: SparkSession, path: str) -> DataFrame:
    """Model versions saved at ``path`` (one folder, or a glob matching many).

    Returns model_path, saved_at, metadata, numClasses, numFeatures,
    interceptVector, coefficientMatrix, isMultinomial.  Vectors and matrices
    come back as plain structs (type, size/shape, indices, values).  Raises if
    nothing is readable at ``path``.
    """
    root = path.rstrip("/")
    raw = spark.read.parquet(f"{root}/data")
    # _metadata has to be taken from the scan itself, before the UDT unwrap.
    located = raw.select(
        "*",
        _folder_of(F.col("_metadata.file_path"), "data").alias("model_path"),
        F.col("_metadata.file_modification_time").alias("saved_at"),
    )
    data = unwrap_model_data(located)
    meta = spark.read.text(f"{root}/metadata").select(
        _folder_of(F.col("_metadata.file_path"), "metadata").alias("model_path"),
        F.col("value").alias("metadata"),
    ).where(F.trim(F.col("metadata")) != "")
    return data.join(meta, "model_path", "left").select("model_path", "saved_at", "metadata", *raw.columns)
