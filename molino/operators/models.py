"""Saved logistic-regression models as tables.

A saved model version is one row: model_path, saved_at, metadata (the JSON
document MLlib writes) and the data columns numClasses, numFeatures,
interceptVector, coefficientMatrix, isMultinomial.  A folder saved several
times has several versions; the latest saved_at is the live one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import UserDefinedType

from molino.functions.matrix import (
    DENSE,
    SPARSE,
    intercept_cells,
    non_decreasing,
    nonzero_count,
    weight_cells,
)
from molino.operators.ranking import latest_per_key

VERSION_KEY = ("model_path", "saved_at")
DATA_COLUMNS = ("numClasses", "numFeatures", "interceptVector", "coefficientMatrix", "isMultinomial")
NEEDED_COLUMNS = ("coefficientMatrix", "interceptVector")


def unwrap_model_data(df: DataFrame) -> DataFrame:
    """Turn MLlib vector/matrix columns (as read from a model's ``data`` folder) into plain structs."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, UserDefinedType):
            cols.append(F.unwrap_udt(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def distinct_versions(models: DataFrame) -> DataFrame:
    """One row per (model_path, saved_at); stored copies count once."""
    return models.dropDuplicates(list(VERSION_KEY))


def require_columns(models: DataFrame, needed=NEEDED_COLUMNS) -> list[str]:
    """The data columns found; raises ``ValueError`` if a needed one is missing."""
    found = [c for c in models.columns if c not in ("model_path", "saved_at", "metadata")]
    missing = [c for c in needed if c not in models.columns]
    if missing:
        raise ValueError(f"saved model data lacks {missing}; found {found}")
    return found


def decoded_weights(versions: DataFrame, key=VERSION_KEY) -> DataFrame:
    """*key, class_index, position (1-based), weight for every class row and feature."""
    key = [c for c in key if c in versions.columns]
    cells = weight_cells(F.col("coefficientMatrix"), F.col("numFeatures"))
    return versions.select(*key, F.explode(cells).alias("c")).select(
        *key,
        F.col("c.class_index").cast("int").alias("class_index"),
        F.col("c.position").cast("int").alias("position"),
        F.col("c.weight").alias("weight"),
    )


def decoded_intercepts(versions: DataFrame, key=VERSION_KEY) -> DataFrame:
    """*key, class_index, intercept for classes 0..numRows-1 of the weight matrix."""
    key = [c for c in key if c in versions.columns]
    cells = intercept_cells(F.col("interceptVector"), F.col("coefficientMatrix.numRows"))
    return versions.select(*key, F.explode(cells).alias("c")).select(
        *key, F.col("c.class_index").cast("int").alias("class_index"), F.col("c.intercept").alias("intercept")
    )


def latest_versions(models: DataFrame) -> DataFrame:
    """The live version of each model folder with n_versions (distinct saved_at)."""
    versions = distinct_versions(models)
    payload = ("metadata", "numClasses", "numFeatures", "isMultinomial")
    latest = latest_per_key(versions, key=("model_path",), order=("saved_at",), payload=payload)
    counts = versions.groupBy("model_path").agg(F.count(F.lit(1)).alias("n_versions"))
    return latest.join(counts, "model_path")


def live_model(models: DataFrame, model_path: str) -> DataFrame:
    """The latest saved version of one model folder (at most one row), all columns."""
    one = distinct_versions(models.where(F.col("model_path") == model_path))
    best = one.agg(F.max("saved_at").alias("saved_at"))
    return one.join(best, "saved_at").select(*models.columns)


def is_consistent(models_row_cols=None):
    """True when the stored arrays fit the model's stated shape (see module doc)."""
    m = F.col("coefficientMatrix")
    rows, cols_ = m["numRows"], m["numCols"]
    values, ptrs, idx = m["values"], m["colPtrs"], m["rowIndices"]
    shape_ok = (cols_ == F.col("numFeatures")) & F.when(
        F.col("isMultinomial"), rows == F.col("numClasses")
    ).otherwise(rows == F.lit(1))
    dense_ok = F.size(values) == rows * cols_
    n_outer = F.when(m["isTransposed"], rows).otherwise(cols_)
    n_inner = F.when(m["isTransposed"], cols_).otherwise(rows)
    sparse_ok = (
        (F.size(ptrs) == n_outer + F.lit(1))
        & (F.get(ptrs, 0) == F.lit(0))
        & non_decreasing(ptrs)
        & (F.element_at(ptrs, -1) == F.size(values))
        & (F.size(idx) == F.size(values))
        & F.forall(idx, lambda i: (i >= F.lit(0)) & (i < n_inner))
    )
    layout_ok = (
        F.when(m["type"] == F.lit(DENSE), dense_ok)
        .when(m["type"] == F.lit(SPARSE), sparse_ok)
        .otherwise(F.lit(False))
    )
    return F.coalesce(shape_ok & layout_ok, F.lit(False))


def inventory(versions: DataFrame) -> DataFrame:
    """Shape, layout, sparsity and training parameters of each version."""
    meta = F.col("metadata")
    return versions.select(
        "model_path",
        "saved_at",
        "numClasses",
        "numFeatures",
        (F.col("coefficientMatrix.type") == F.lit(SPARSE)).alias("is_sparse"),
        nonzero_count(F.col("coefficientMatrix.values")).alias("n_nonzero"),
        F.get_json_object(meta, "$.paramMap.labelCol").alias("label_col"),
        F.get_json_object(meta, "$.paramMap.maxIter").cast("int").alias("max_iter"),
        F.get_json_object(meta, "$.sparkVersion").alias("spark_version"),
    )
