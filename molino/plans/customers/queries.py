"""Queries over labelled bank customers and the purchase classifier.

Prepared customers are the latest usable record of each customer (see
:mod:`molino.operators.customers`).  Train and test sets come from the hash
split with seed 42 (70% train), so every query sees the same split.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molino.functions.split import hash_split as split_of
from molino.operators import classifier
from molino.operators.customers import prepared_customers, quarantined, upsert
from molino.operators.ranking import rank_with_running_totals
from molino.sources.storage import new_work_dir
from molino.sources.tables import BANK_CUSTOMERS, bank_customers, stored_batches, table_path
from molino.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

SEED = 42
TRAIN_PERCENT = 70


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared customers: cliente_id, edad, saldo, label, recorded_at."""
    return prepared_customers(bank_customers(spark, data_dir))


def with_split(customers: DataFrame) -> DataFrame:
    return customers.withColumn("split", split_of(F.col("cliente_id"), SEED, TRAIN_PERCENT))


def _train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    split = with_split(prepared(spark, data_dir))
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "test")


def _fitted(spark: SparkSession, data_dir: str):
    train, test = _train_test(spark, data_dir)
    model = classifier.fit(train)
    intercept, weights = classifier.weights_of(model)
    return model, intercept, weights, train, test


# --- preparation ---------------------------------------------------------------


def purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature vector [edad, saldo] (doubles, unscaled) and label of every prepared customer."""
    customers = prepared(spark, data_dir)
    return customers.select(
        "cliente_id",
        F.array(F.col("edad").cast("double"), F.col("saldo").cast("double")).alias("features"),
        F.col("label").cast("int").alias("label"),
    )


def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """'train' or 'test' per prepared customer, reproducible from the customer id alone."""
    return with_split(prepared(spark, data_dir)).select("cliente_id", "split")


def random_split(spark: SparkSession, data_dir: str, seed: int = SEED, train_fraction: float = 0.7) -> DataFrame:
    """'train' or 'test' per prepared customer drawn at random (seeded, no key).

    Like ``randomSplit`` the draw depends on how rows are partitioned; use
    :func:`hash_split` where a reproducible split is needed.
    """
    customers = prepared(spark, data_dir)
    draw = F.rand(seed)
    return customers.select(
        "cliente_id", F.when(draw < F.lit(train_fraction), "train").otherwise("test").alias("split")
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared customers per label 0 and 1, and their share of all."""
    counts = prepared(spark, data_dir).agg(
        F.count(F.when(F.col("label") == 0, 1)).alias("n0"),
        F.count(F.when(F.col("label") == 1, 1)).alias("n1"),
    )
    total = F.col("n0") + F.col("n1")
    rows = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("label"), F.col("n0").alias("n"), F.try_divide(F.col("n0"), total).alias("share")),
                F.struct(F.lit(1).alias("label"), F.col("n1").alias("n"), F.try_divide(F.col("n1"), total).alias("share")),
            )
        ).alias("r")
    )
    return rows.select(
        F.col("r.label").cast("int").alias("label"), F.col("r.n").cast("bigint").alias("n"), F.col("r.share").alias("share")
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample stddev, min and max of each feature over prepared customers."""
    customers = prepared(spark, data_dir)
    aggs = []
    for f in ("edad", "saldo"):
        x = F.col(f).cast("double")
        aggs.append(
            F.struct(
                F.lit(f).alias("feature"),
                F.count(x).alias("n"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("stddev"),
                F.min(x).alias("min"),
                F.max(x).alias("max"),
            ).alias(f)
        )
    row = customers.agg(*aggs)
    out = row.select(F.explode(F.array("edad", "saldo")).alias("s")).select("s.*")
    return out.select(
        "feature",
        F.col("n").cast("bigint").alias("n"),
        "mean",
        F.when(F.col("n") >= 2, F.col("stddev")).alias("stddev"),
        "min",
        "max",
    )


def purchase_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, buyers, purchase rate and mean balance per ten-year age band."""
    customers = prepared(spark, data_dir).withColumn(
        "band", (F.floor(F.col("edad") / F.lit(10)) * F.lit(10)).cast("int")
    )
    return customers.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("label") == 1, 1)).alias("n_bought"),
        (F.count(F.when(F.col("label") == 1, 1)) / F.count(F.lit(1))).alias("rate"),
        F.avg("saldo").alias("mean_saldo"),
    )


# --- fitting and scoring -------------------------------------------------------


def _weights_frame(spark: SparkSession, intercept: float, weights) -> DataFrame:
    rows = [("intercept", intercept), ("edad", weights[0]), ("saldo", weights[1])]
    return spark.createDataFrame(rows, "term string, weight double")


def fit_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training customers; three rows: intercept, edad and saldo weights."""
    _, intercept, weights, _, _ = _fitted(spark, data_dir)
    return _weights_frame(spark, intercept, weights)


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out customers with margin, probability and predicted class."""
    _, intercept, weights, _, test = _fitted(spark, data_dir)
    scored = classifier.score(test, intercept, weights)
    return scored.select(
        "cliente_id", F.col("label").cast("int").alias("label"), "margin", "probability", "prediction"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact held-out ROC AUC of the fitted classifier: n_test, n_positive, auc."""
    _, intercept, weights, _, test = _fitted(spark, data_dir)
    scored = classifier.score(test, intercept, weights).persist()
    try:
        n, pos, neg = classifier.label_counts(scored)
        auc = classifier.roc_auc(scored, counts=(pos, neg))
    finally:
        scored.unpersist()
    return spark.createDataFrame([(n, pos, auc)], "n_test bigint, n_positive bigint, auc double")


def approx_roc_auc(spark: SparkSession, data_dir: str, num_bins: int = 1000) -> DataFrame:
    """Held-out ROC AUC from scores down-sampled into ``num_bins`` curve points.

    This is what the stock evaluator computes by default; the exact value is
    :func:`roc_auc`.  Columns: n_test, num_bins, auc, auc_percent (two places).
    """
    _, intercept, weights, _, test = _fitted(spark, data_dir)
    scored = classifier.score(test, intercept, weights)
    auc = classifier.roc_auc(scored, num_bins=num_bins)
    return scored.agg(F.count(F.lit(1)).alias("n_test")).select(
        "n_test",
        F.lit(num_bins).alias("num_bins"),
        F.lit(auc).cast("double").alias("auc"),
        F.round(F.lit(auc).cast("double") * 100, 2).alias("auc_percent"),
    )


def purchase_gains_table(spark: SparkSession, data_dir: str, groups: int = 10) -> DataFrame:
    """Share of all buyers reached by contacting held-out customers in order of their score.

    Customers are cut into ``groups`` from the highest margin to the lowest,
    ties by id; sizes differ by one at most, larger groups first.
    ``buyer_share`` counts the buyers up to and including the group and is null
    without buyers.
    """
    _, intercept, weights, _, test = _fitted(spark, data_dir)
    scored = classifier.score(test, intercept, weights).select(
        "cliente_id", "margin", "probability", F.col("label").cast("int").alias("buyer"), F.lit(1).alias("customer")
    )
    ranked = rank_with_running_totals(scored, [F.col("margin").desc(), F.col("cliente_id")], sums=["buyer", "customer"])
    size = F.floor(F.col("total_customer") / groups)
    larger = F.col("total_customer") % groups
    in_larger = larger * (size + 1)
    tenth = F.when(F.col("rank") <= in_larger, F.ceil(F.col("rank") / (size + 1))).otherwise(
        larger + F.ceil((F.col("rank") - in_larger) / F.greatest(size, F.lit(1)))
    )
    return ranked.groupBy(tenth.cast("int").alias("tenth")).agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.try_divide(F.max("running_buyer"), F.max("total_buyer")).alias("buyer_share"),
        F.avg("probability").alias("mean_probability"),
    )


def prediction_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` held-out customers with the smallest ids, with label and predicted class."""
    _, intercept, weights, _, test = _fitted(spark, data_dir)
    preview = test.orderBy("cliente_id").limit(n)
    margin = classifier.margin_expr(intercept, weights)
    return preview.select(
        "cliente_id", "edad", "saldo", F.col("label").cast("int").alias("label"),
        (margin > F.lit(0.0)).cast("int").alias("prediction"),
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out customers by actual label and predicted class (margin > 0), all four cells."""
    _, intercept, weights, _, test = _fitted(spark, data_dir)
    pred = (classifier.margin_expr(intercept, weights) > F.lit(0.0)).cast("int")
    counts = test.agg(
        *[
            F.count(F.when((F.col("label") == a) & (pred == p), 1)).alias(f"n{a}{p}")
            for a in (0, 1)
            for p in (0, 1)
        ]
    )
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("label"), F.lit(p).alias("prediction"), F.col(f"n{a}{p}").alias("n"))
            for a in (0, 1)
            for p in (0, 1)
        ]
    )
    return counts.select(F.explode(cells).alias("c")).select(
        F.col("c.label").cast("int").alias("label"),
        F.col("c.prediction").cast("int").alias("prediction"),
        F.col("c.n").cast("bigint").alias("n"),
    )


def fit_iteration_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training objective (mean log-loss) after each optimiser iteration.

    Columns: iteration (0 is the starting point), objective.  The history has
    at most ``max_iter + 1`` entries, a bound set by the fit, not the data.
    """
    model, _, _, _, _ = _fitted(spark, data_dir)
    history = list(model.summary.objectiveHistory)
    return spark.createDataFrame(list(enumerate(history)), "iteration int, objective double")


def model_save_roundtrip(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Save the fitted classifier as a model folder and read its weights back from disk.

    Returns term, weight rows decoded from the saved ``data`` table.
    """
    from molino.operators.models import decoded_weights, decoded_intercepts, unwrap_model_data

    model, _, _, _, _ = _fitted(spark, data_dir)
    path = model_dir or new_work_dir(spark, "purchase_model")
    model.write().overwrite().save(path)
    data = unwrap_model_data(spark.read.parquet(f"{path}/data"))
    weights = decoded_weights(data).where(F.col("class_index") == 0)
    intercept = decoded_intercepts(data).where(F.col("class_index") == 0)
    names = F.element_at(F.array(F.lit("edad"), F.lit("saldo")), F.col("position"))
    return intercept.select(F.lit("intercept").alias("term"), F.col("intercept").alias("weight")).unionByName(
        weights.select(names.alias("term"), "weight")
    )


# --- record keeping ------------------------------------------------------------


def customer_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Unusable customer records with the first reason; written as the quarantine table."""
    path = output_dir or new_work_dir(spark, "customer_quarantine")
    quarantined(bank_customers(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def customer_upsert(
    spark: SparkSession, data_dir: str, n_batches: int = 3, table_root: str | None = None
) -> DataFrame:
    """Merge customer records batch by batch (arrival order) into the current customer table."""
    table = VersionedTable(spark, table_root or new_work_dir(spark, "customer_upsert"))
    raw = stored_batches(spark.read.parquet(table_path(data_dir, BANK_CUSTOMERS)), n_batches)
    for b in range(n_batches):
        if table.is_committed(b):
            continue
        previous = [v for v in table.committed_versions() if v < b]
        current = table.read(previous[-1]) if previous else None
        table.commit(upsert(current, raw.where(F.col("batch") == b).drop("batch")), b)
    return table.read()


def purchase_classifier_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, preview_rows: int = 10
) -> DataFrame:
    """Train, evaluate and save the purchase classifier; one summary row.

    Writes the quarantined records and the model (replacing an earlier one)
    under ``output_dir``; logs a preview of held-out predictions and the AUC as
    a percentage.  Returns n_train, n_test, auc, intercept, w_edad, w_saldo.
    """
    root = output_dir or new_work_dir(spark, "purchase_classifier")
    records = bank_customers(spark, data_dir)
    quarantined(records).write.mode("overwrite").parquet(f"{root}/quarantine")
    split = with_split(prepared_customers(records)).persist()
    try:
        train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
        model = classifier.fit(train)
        intercept, weights = classifier.weights_of(model)
        scored = classifier.score(test, intercept, weights)
        n_test, pos, neg = classifier.label_counts(scored)
        auc = classifier.roc_auc(scored, counts=(pos, neg))
        model.write().overwrite().save(f"{root}/model")
        for row in scored.orderBy("cliente_id").limit(preview_rows).collect():
            log.info("%s edad=%s saldo=%s label=%s prediction=%s", row["cliente_id"], row["edad"], row["saldo"], row["label"], row["prediction"])
        log.info("AUC: %s", "n/a" if auc is None else f"{auc * 100:.2f}%")
        n_train = train.count()
    finally:
        split.unpersist()
    return spark.createDataFrame(
        [(n_train, n_test, auc, intercept, weights[0], weights[1])],
        "n_train bigint, n_test bigint, auc double, intercept double, w_edad double, w_saldo double",
    )
