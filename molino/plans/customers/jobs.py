"""The purchase classifier as a job over any labelled table.

The input needs the features ``edad`` and ``saldo`` and the label
``comprara_producto``.  Two kinds of input are accepted:

* customer records keyed by ``cliente_id`` and ``recorded_at`` (several per
  customer): the latest usable record of each customer is used and the
  train/test split is the reproducible hash split of the customer id;
* a plain table of labelled rows with no key: every usable row is used and
  the split is ``randomSplit`` with the given seed, which (like any draw
  without a key) depends on how the rows are partitioned.

Unusable rows (a missing age or balance, a NaN balance, a label other than 0
or 1) are written to a quarantine table with their reason, never dropped
silently.  The fitted model is saved in MLlib's folder layout, replacing any
earlier model at that place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molino.functions.split import hash_split
from molino.operators import classifier
from molino.operators.customers import (
    FEATURES,
    LABEL,
    RECORD_KEY,
    prepared_customers,
    quarantined,
    rejection_reason,
)

SEED = 42
TRAIN_FRACTION = 0.7


@dataclass
class ClassifierRun:
    """What one classifier run produced."""

    n_train: int
    n_test: int
    auc: float | None
    intercept: float
    weights: list[float]
    model_path: str
    quarantine_path: str
    preview: list[dict]


def _keyed_split(records: DataFrame, seed: int) -> tuple[DataFrame, DataFrame, DataFrame, str | None]:
    customers = prepared_customers(records)
    split = customers.withColumn(
        "split", hash_split(F.col("cliente_id"), seed, int(round(TRAIN_FRACTION * 100)))
    )
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    return quarantined(records), train, test, "cliente_id"


def _plain_split(records: DataFrame, seed: int) -> tuple[DataFrame, DataFrame, DataFrame, str | None]:
    rows = records.select(*FEATURES, LABEL)
    tagged = rows.withColumn("reason", rejection_reason())
    rejected = tagged.where(F.col("reason").isNotNull())
    good = tagged.where(F.col("reason").isNull()).select(*FEATURES, F.col(LABEL).alias("label"))
    train, test = good.randomSplit([TRAIN_FRACTION, 1.0 - TRAIN_FRACTION], seed)
    return rejected, train, test, None


def classify_table(
    records: DataFrame,
    output_dir: str,
    preview_rows: int = 10,
    num_bins: int = 0,
    seed: int = SEED,
) -> ClassifierRun:
    """Train on about 70% of ``records``, evaluate on the rest and save the model.

    Writes ``<output_dir>/quarantine`` and ``<output_dir>/model``.  The AUC is
    exact for ``num_bins=0``; the preview holds ``preview_rows`` held-out rows
    (the smallest customer ids when the input is keyed).
    """
    keyed = all(c in records.columns for c in RECORD_KEY)
    split = _keyed_split if keyed else _plain_split
    rejected, train, test, key = split(records, seed)
    rejected.write.mode("overwrite").parquet(f"{output_dir}/quarantine")

    train = train.persist()
    try:
        model = classifier.fit(train)
        n_train = train.count()
    finally:
        train.unpersist()
    model.write().overwrite().save(f"{output_dir}/model")
    intercept, weights = classifier.weights_of(model)

    scored = classifier.score(test, intercept, weights)
    auc = classifier.roc_auc(scored, num_bins=num_bins)
    n_test = test.count()
    shown = scored.orderBy(key) if key else scored
    columns = ([key] if key else []) + [*FEATURES, "label", "probability", "prediction"]
    preview = [row.asDict() for row in shown.select(*columns).limit(preview_rows).collect()]
    return ClassifierRun(
        n_train=n_train,
        n_test=n_test,
        auc=auc,
        intercept=intercept,
        weights=weights,
        model_path=f"{output_dir}/model",
        quarantine_path=f"{output_dir}/quarantine",
        preview=preview,
    )
