"""Purchase models judged: a new one against the live one, by feature, over time, and how far a figure can be trusted."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molino.functions.split import hash_bucket
from molino.operators import classifier
from molino.operators.customers import rejection_reason
from molino.operators.models import decoded_intercepts, decoded_weights, distinct_versions
from molino.operators.ranking import rank_with_running_totals
from molino.operators.ranking_quality import auc_by_group, resampled_aucs
from molino.plans.customers.queries import SEED, prepared, with_split
from molino.plans.models.queries import PURCHASE_MODEL, live_parameters
from molino.sources.live_model import LiveModel
from molino.sources.storage import new_work_dir, reliable_checkpoint
from molino.sources.tables import bank_customers, saved_models

FEATURE_SETS = (("edad",), ("saldo",), ("edad", "saldo"))


def _live_weights(spark: SparkSession, data_dir: str, store: LiveModel) -> tuple[float, list[float]] | None:
    """Intercept and weights of the published model, else of the latest one in the table of saved models."""
    model = store.load()
    if model is not None:
        return classifier.weights_of(model)
    try:
        _, intercept, *weights = live_parameters(spark, data_dir, PURCHASE_MODEL)
    except LookupError:
        return None
    return intercept, [w or 0.0 for w in weights]


def purchase_model_refresh_job(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """Fit a new purchase model and publish it if it ranks held-out customers better than the live one.

    The live model is the one published under ``model_root``, or else the latest
    version in the table of saved models.  Both are measured on the same
    customers.  The live one stays on a tie, if a label is missing among the
    held-out customers, and if there is nobody to learn from.  Returns ``model``
    ('new' or 'live'), ``auc`` and ``kept``.
    """
    store = LiveModel(spark, model_root or new_work_dir(spark, "live_purchase_model"))
    live = _live_weights(spark, data_dir, store)
    customers = with_split(prepared(spark, data_dir)).persist()
    try:
        train, test = (customers.where(F.col("split") == part) for part in ("train", "test"))
        new = None if train.isEmpty() else classifier.fit(train)
        _, *counts = classifier.label_counts(test)
        models = {"new": new and classifier.weights_of(new), "live": live}
        aucs = {name: classifier.roc_auc(classifier.score(test, *found), counts=counts) for name, found in models.items() if found}
    finally:
        customers.unpersist()
    better = "live" not in aucs or (aucs.get("new") or 0.0) > (aucs["live"] or 0.0)
    if new is not None and better:
        store.publish(new)
    rows = [(name, auc, (name == "new") == better) for name, auc in aucs.items()]
    return spark.createDataFrame(rows, "model string, auc double, kept boolean")


def purchase_feature_comparison_job(spark: SparkSession, data_dir: str, folds: int = 5, at_once: int = 4) -> DataFrame:
    """How well age, balance and both predict a purchase, by cross-validation.

    A customer's fold depends on the id alone.  Each fold is ranked by a model of
    the others; a fold is left out if it, or all others together, lack a label.
    ``at_once`` models are fitted at a time.  Returns ``features``,
    ``mean_auc``, ``min_auc`` and ``max_auc``, which are null without any fold.
    """
    fold = hash_bucket(F.col("cliente_id"), SEED, folds).alias("fold")
    customers = prepared(spark, data_dir).select(fold, "edad", "saldo", "label").persist()
    try:
        counts = {(r["fold"], r["label"]): r["count"] for r in customers.groupBy("fold", "label").count().collect()}
        own = {f: [counts.get((f, label), 0) for label in (1, 0)] for f in range(folds)}
        total = [sum(column) for column in zip(*own.values())]
        usable = [f for f, n in own.items() if all(0 < a < b for a, b in zip(n, total))]

        @inheritable_thread_target
        def auc(task: tuple[tuple[str, ...], int]) -> float | None:
            columns, f = task
            weights = classifier.weights_of(classifier.fit(customers.where(F.col("fold") != f), columns))
            scored = classifier.score(customers.where(F.col("fold") == f), *weights, columns)
            return classifier.roc_auc(scored, counts=own[f])

        tasks = [(columns, f) for columns in FEATURE_SETS for f in usable]
        with ThreadPool(at_once) as pool:
            found = list(zip(tasks, pool.map(auc, tasks, chunksize=1)))
    finally:
        customers.unpersist()
    rows = []
    for columns in FEATURE_SETS:
        aucs = [value for (names, _), value in found if names == columns]
        rows.append((",".join(columns), sum(aucs) / len(aucs), min(aucs), max(aucs)) if aucs else (",".join(columns), None, None, None))
    return spark.createDataFrame(rows, "features string, mean_auc double, min_auc double, max_auc double")


def auc_confidence_interval(spark: SparkSession, data_dir: str, percent: float = 95.0) -> DataFrame:
    """The AUC of a new model over held-out customers, and the interval that ``percent`` of all resamples fall into.

    Returns ``n_test``, ``auc``, ``auc_low``, ``auc_high``; the last three are
    null if a label is absent among the held-out customers.
    """
    customers = with_split(prepared(spark, data_dir)).persist()
    try:
        weights = classifier.weights_of(classifier.fit(customers.where("split = 'train'")))
        scored = classifier.score(customers.where("split = 'test'"), *weights)
        n, *counts = classifier.label_counts(scored)
        auc = classifier.roc_auc(scored, counts=counts)
        outside = (100 - percent) / 200
        low, high = (None, None) if auc is None else np.quantile(resampled_aucs(scored), [outside, 1 - outside]).tolist()
    finally:
        customers.unpersist()
    return spark.createDataFrame([(n, auc, low, high)], "n_test bigint, auc double, auc_low double, auc_high double")


def calibrated_purchase_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live saved model's purchase probability of each customer, corrected to how often such customers buy.

    The correction never falls as the margin rises and is the closest such
    function to the labels in least squares.  Returns ``cliente_id``,
    ``probability``, ``calibrated_probability``.
    """
    customers = prepared(spark, data_dir)
    if customers.isEmpty():
        return customers.select("cliente_id", F.lit(0.0).alias("probability"), F.lit(0.0).alias("calibrated_probability"))
    _, intercept, *weights = live_parameters(spark, data_dir, PURCHASE_MODEL)
    scored = classifier.score(customers, intercept, [w or 0.0 for w in weights])
    scored = scored.select("cliente_id", "probability", (F.col("margin") + F.lit(0.0)).alias("margin"), F.col("label").cast("double").alias("label"))
    fitted = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="calibrated_probability").fit(scored)
    return fitted.transform(scored).select("cliente_id", "probability", "calibrated_probability")


def purchase_model_monitoring_job(spark: SparkSession, data_dir: str, model_path: str = PURCHASE_MODEL) -> DataFrame:
    """How well each saved version of the purchase model ranked the customer records taken while it was live.

    Versions and records are sorted by time together, across all tasks, and each
    record belongs to the latest version before it; so neither many versions
    nor one that was live for long needs a task of its own.  Returns
    ``saved_at``, ``live_until`` (null for the last version), ``n_records``,
    ``n_positive`` and ``auc`` (null if a label is absent).
    """
    versions = distinct_versions(saved_models(spark, data_dir).where(F.col("model_path") == model_path))
    first_class = F.col("class_index") == 0
    weight = lambda i: F.coalesce(F.max(F.when(F.col("position") == i, F.col("weight"))), F.lit(0.0)).alias(f"w{i}")
    weights = decoded_weights(versions).where(first_class).groupBy("saved_at").agg(weight(1), weight(2))
    intercepts = decoded_intercepts(versions).where(first_class).select("saved_at", "intercept")
    models = reliable_checkpoint(intercepts.join(weights, "saved_at").withColumn("version", F.unix_micros("saved_at")))

    records = bank_customers(spark, data_dir).distinct().where(rejection_reason().isNull())
    numbers = [F.col(c).cast("double").alias(c) for c in ("edad", "saldo")]
    records = records.select(F.unix_micros("recorded_at").alias("at"), F.lit(None).cast("bigint").alias("version"), *numbers, F.col("comprara_producto").cast("double").alias("label"))
    saved = models.select(F.col("version").alias("at"), "version", *[F.lit(None).cast("double").alias(c) for c in ("edad", "saldo", "label")])
    # a version comes before records of the same moment; microseconds are exact as doubles
    in_time = rank_with_running_totals(records.union(saved), ["at", F.col("version").isNull(), "edad", "saldo", "label"], maxes=["version"])
    live = F.col("prior_max_version").cast("bigint")
    until = in_time.where("version is not null and prior_max_version is not null").select(live.alias("version"), F.timestamp_micros("at").alias("live_until"))
    judged = in_time.where("version is null and prior_max_version is not null").select(live.alias("version"), "edad", "saldo", "label").join(models, "version")
    margin = F.col("intercept") + F.col("w1") * F.col("edad") + F.col("w2") * F.col("saldo")
    quality = auc_by_group(judged.select("version", margin.alias("margin"), "label"), "version")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return models.join(until, "version", "left").join(quality, "version", "left").select("saved_at", "live_until", count("n_records"), count("n_positive"), "auc")
