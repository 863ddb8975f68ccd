"""Queries over saved logistic-regression model versions.

The input is a table of saved model data rows (see
:mod:`molino.operators.models`); stored copies of a version count once.  The
live purchase model is the latest version saved to ``/modelos/compras_clientes``;
its weight 1 is for age and weight 2 for balance.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molino.functions.matrix import intercept_value, paired_cells, weight_cells
from molino.operators import classifier
from molino.operators.customers import prepared_customers
from molino.operators.models import (
    DATA_COLUMNS,
    NEEDED_COLUMNS,
    decoded_intercepts,
    decoded_weights,
    distinct_versions,
    inventory,
    is_consistent,
    latest_versions,
    live_model,
    require_columns,
)
from molino.operators.ranking import rank_with_running_totals
from molino.sources.storage import new_work_dir
from molino.sources.tables import bank_customers, saved_models

log = logging.getLogger(__name__)

PURCHASE_MODEL = "/modelos/compras_clientes"


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_versions(saved_models(spark, data_dir))


def saved_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weight of every version: class row, 1-based feature position, weight (zeros too)."""
    return decoded_weights(_versions(spark, data_dir))


def saved_model_intercepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The intercept of every class of every version."""
    return decoded_intercepts(_versions(spark, data_dir))


def saved_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model data columns in table order, and whether each is one the reader needs."""
    schema = saved_models(spark, data_dir).schema
    names = [f.name for f in schema.fields if f.name not in ("model_path", "saved_at", "metadata")]
    rows = [(i + 1, name, name in NEEDED_COLUMNS) for i, name in enumerate(names)]
    return spark.createDataFrame(rows, "position int, name string, needed boolean")


def saved_model_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, storage layout, non-zero count and training parameters of each version."""
    return inventory(_versions(spark, data_dir))


def latest_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live (latest-saved) version of each model folder and its number of versions."""
    latest = latest_versions(saved_models(spark, data_dir))
    return latest.select(
        "model_path", "saved_at", "metadata", "numClasses", "numFeatures", "isMultinomial", "n_versions"
    )


def saved_model_validation(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Whether each version's stored arrays fit its stated shape; bad versions are quarantined.

    Inconsistent versions are written, whole, to ``quarantine_dir``.
    """
    checked = _versions(spark, data_dir).withColumn("ok", is_consistent())
    path = quarantine_dir or new_work_dir(spark, "saved_model_quarantine")
    checked.where(~F.col("ok")).drop("ok").write.mode("overwrite").parquet(path)
    return checked.select("model_path", "saved_at", "ok")


def model_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each weight changed between consecutive versions of the same folder (same shape)."""
    versions = _versions(spark, data_dir)
    shapes = versions.select(
        "model_path", F.unix_micros("saved_at").alias("saved_at"), F.col("coefficientMatrix.numRows").alias("rows"), "numFeatures"
    )
    # Versions are numbered in one global (model_path, saved_at) order by a
    # range sort, so a folder with very many versions is spread over many
    # tasks; each version then meets the one numbered just before it by an
    # equi-join on that unique number.
    ranked = rank_with_running_totals(shapes, [F.col("model_path"), F.col("saved_at")], rank_col="seq")
    cur = ranked.select("model_path", "saved_at", "seq", "rows", "numFeatures")
    prev = ranked.select(
        F.col("model_path").alias("prev_model_path"),
        F.col("saved_at").alias("prev_saved_at"),
        (F.col("seq") + 1).alias("seq"),
        F.col("rows").alias("prev_rows"),
        F.col("numFeatures").alias("prev_features"),
    )
    # times are numbers until here, as they pass through pandas, which would read them in the session's zone
    pairs = cur.join(prev, "seq").withColumns(
        {c: F.timestamp_micros(c) for c in ("saved_at", "prev_saved_at")}
    ).where(
        (F.col("model_path") == F.col("prev_model_path"))
        & (F.col("rows") == F.col("prev_rows"))
        & (F.col("numFeatures") == F.col("prev_features"))
    )
    # Whole matrices meet, not their cells, so the joins hold a row per version.
    cells = versions.select("model_path", "saved_at", weight_cells(F.col("coefficientMatrix"), F.col("numFeatures")).alias("cells"))
    old = cells.select("model_path", F.col("saved_at").alias("prev_saved_at"), F.col("cells").alias("old_cells"))
    both = pairs.select("model_path", "saved_at", "prev_saved_at", (F.col("rows").cast("bigint") * F.col("numFeatures")).alias("n_cells"))
    both = both.join(cells, ["model_path", "saved_at"]).join(old, ["model_path", "prev_saved_at"])
    return both.select("model_path", "saved_at", F.explode(paired_cells("cells", "old_cells", "n_cells")).alias("c")).select(
        "model_path",
        "saved_at",
        F.col("c.class_index").cast("int").alias("class_index"),
        F.col("c.position").cast("int").alias("position"),
        "c.old_weight",
        "c.new_weight",
        (F.col("c.new_weight") - F.col("c.old_weight")).alias("delta"),
    )


def saved_model_report_job(spark: SparkSession, data_dir: str, places: int = 6) -> DataFrame:
    """Weights (numbered from 1) and intercept of every version, rounded half away from zero.

    Lists the data columns found and fails if the weight matrix or the
    intercept vector is missing.
    """
    return model_report(saved_models(spark, data_dir), places)


def model_report(models: DataFrame, places: int = 6) -> DataFrame:
    """The report of :func:`saved_model_report_job` over any table of model versions."""
    found = require_columns(models)
    log.info("model data columns: %s", ", ".join(found))
    versions = distinct_versions(models)
    cells = decoded_weights(versions, key=("model_path", "saved_at", "interceptVector"))
    cells = cells.withColumn("intercept", intercept_value(F.col("interceptVector"), F.col("class_index")))
    return cells.select(
        "model_path",
        "saved_at",
        "class_index",
        "position",
        F.round("weight", places).alias("weight"),
        F.round("intercept", places).alias("intercept"),
    )


def _live_parameters(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """One row for the live model: model_path, saved_at, intercept, w1, w2."""
    live = live_model(saved_models(spark, data_dir), model_path)
    w = decoded_weights(live).where(F.col("class_index") == 0)
    params = w.groupBy("model_path", "saved_at").agg(
        F.max(F.when(F.col("position") == 1, F.col("weight"))).alias("w1"),
        F.max(F.when(F.col("position") == 2, F.col("weight"))).alias("w2"),
    )
    b = decoded_intercepts(live).where(F.col("class_index") == 0)
    return params.join(b.select("model_path", "saved_at", "intercept"), ["model_path", "saved_at"])


def live_parameters(spark: SparkSession, data_dir: str, model_path: str):
    """(saved_at, intercept, w1, w2) of the live version of ``model_path``.

    A model is a handful of numbers, so they are fetched once and scoring uses
    them as literals; raises ``LookupError`` when the folder has no version.
    """
    rows = _live_parameters(spark, data_dir, model_path).collect()
    if not rows:
        raise LookupError(f"no saved model at {model_path}")
    r = rows[0]
    return r["saved_at"], r["intercept"], r["w1"], r["w2"]


def score_with_saved_model(spark: SparkSession, data_dir: str, model_path: str = PURCHASE_MODEL) -> DataFrame:
    """Score every prepared customer with the live saved purchase model, without refitting."""
    _, intercept, w1, w2 = live_parameters(spark, data_dir, model_path)
    customers = prepared_customers(bank_customers(spark, data_dir))
    scored = classifier.score(customers, intercept, [w1, w2])
    return scored.select("cliente_id", "margin", "probability", "prediction")


def saved_model_auc(spark: SparkSession, data_dir: str, model_path: str = PURCHASE_MODEL) -> DataFrame:
    """Exact ROC AUC of the live saved purchase model over all prepared customers."""
    saved_at, intercept, w1, w2 = live_parameters(spark, data_dir, model_path)
    customers = prepared_customers(bank_customers(spark, data_dir))
    scored = classifier.score(customers, intercept, [w1, w2]).persist()
    try:
        n, pos, neg = classifier.label_counts(scored)
        auc = classifier.roc_auc(scored, counts=(pos, neg))
    finally:
        scored.unpersist()
    return spark.createDataFrame(
        [(model_path, saved_at, n, pos, auc)],
        "model_path string, saved_at timestamp, n bigint, n_positive bigint, auc double",
    )
