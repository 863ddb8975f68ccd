"""Closed-form logistic regression, AUC cases, splits and saved-model decoding."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from molino.functions.split import hash_split
from molino.operators import classifier
from molino.operators.models import decoded_intercepts, decoded_weights, is_consistent
from molino.plans.customers import queries as customers

from .conftest import data_root

# Sixteen made-up customers, four per (age, balance) cell, with a known
# maximum-likelihood fit.
CELLS = [(20, 0.0, 1), (40, 0.0, 2), (20, 1000.0, 2), (40, 1000.0, 3)]


def _grid(spark):
    rows, i = [], 0
    for age, bal, ones in CELLS:
        for k in range(4):
            rows.append((i, age, bal, 1 if k < ones else 0))
            i += 1
    return spark.createDataFrame(rows, "id bigint, edad int, saldo double, label int")


def test_closed_form_fit(spark):
    model = classifier.fit(_grid(spark), settings=classifier.FitSettings(max_iter=200, tol=1e-12))
    b, w = classifier.weights_of(model)
    ln3 = math.log(3)
    assert b == pytest.approx(-2 * ln3, abs=1e-5)
    assert w[0] == pytest.approx(ln3 / 20, abs=1e-6)
    assert w[1] == pytest.approx(ln3 / 1000, abs=1e-8)
    scored = classifier.score(_grid(spark), b, w)
    assert classifier.roc_auc(scored) == pytest.approx(0.6875, abs=1e-9)
    probs = sorted({round(r["probability"], 4) for r in scored.collect()})
    assert probs == [0.25, 0.5, 0.75]


@pytest.mark.parametrize(
    "bad",
    [(99, None, 100.0, 1), (99, 30, float("nan"), 1), (99, 30, 100.0, 2)],
    ids=["null-feature", "nan-feature", "third-label"],
)
def test_invalid_training_rows_fail(spark, bad):
    df = _grid(spark).unionByName(spark.createDataFrame([bad], "id bigint, edad int, saldo double, label int"))
    with pytest.raises(Exception):
        classifier.fit(df)


@pytest.mark.parametrize(
    "pairs,auc",
    [
        ([(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)], 0.75),
        ([(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1)], 0.875),
        ([(0.5, 0), (0.5, 1)], 0.5),
        ([(0.5, 1), (0.7, 1)], None),
    ],
)
def test_auc_cases(spark, pairs, auc):
    df = spark.createDataFrame(pairs, "margin double, label int")
    got = classifier.roc_auc(df)
    assert got == (None if auc is None else pytest.approx(auc, abs=1e-12))


def test_negated_scores_give_one_minus_auc(spark):
    rng = np.random.default_rng(7)
    rows = [(float(s), int(l)) for s, l in zip(rng.normal(size=300).round(2), rng.integers(0, 2, 300))]
    df = spark.createDataFrame(rows, "margin double, label int")
    a = classifier.roc_auc(df)
    b = classifier.roc_auc(df.select((-F.col("margin")).alias("margin"), "label"))
    assert a + b == pytest.approx(1.0, abs=1e-12)


def test_hash_split_ignores_partitioning(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "cliente_id")
    a = df.select("cliente_id", hash_split(F.col("cliente_id")).alias("s"))
    b = df.repartition(7).select("cliente_id", hash_split(F.col("cliente_id")).alias("s"))
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where(F.col("s") == "train").count() / 2000
    assert 0.65 < share < 0.75


def _newton(spark, data_dir):
    prepared = customers.with_split(customers.prepared(spark, data_dir)).where(F.col("split") == "train")
    pdf = prepared.select("edad", "saldo", "label").toPandas()
    a = np.column_stack([np.ones(len(pdf)), pdf["edad"].astype(float), pdf["saldo"].astype(float)])
    y = pdf["label"].astype(float).to_numpy()
    beta = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-(a @ beta)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a, a.T @ (y - p))
        beta += step
        if np.abs(step).max() < 1e-13:
            break
    return beta


def test_fit_reaches_the_optimum(spark):
    d = os.path.join(data_root(), "sf0.01")
    beta = _newton(spark, d)
    got = {r["term"]: r["weight"] for r in customers.fit_purchase_model(spark, d).collect()}
    np.testing.assert_allclose([got["intercept"], got["edad"], got["saldo"]], beta, rtol=1e-6)
    saved = {r["term"]: r["weight"] for r in customers.model_save_roundtrip(spark, d).collect()}
    assert saved == pytest.approx(got, rel=1e-12)


def test_held_out_reports_agree(spark):
    d = os.path.join(data_root(), "sf0.01")
    scores = customers.score_customers(spark, d).toPandas()
    cm = {(r["label"], r["prediction"]): r["n"] for r in customers.confusion_matrix(spark, d).collect()}
    assert sum(cm.values()) == len(scores)
    assert len(cm) == 4
    pos = scores[scores.label == 1].margin.to_numpy()
    neg = scores[scores.label == 0].margin.to_numpy()
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    auc = customers.roc_auc(spark, d).first()
    assert auc["n_test"] == len(scores)
    assert auc["auc"] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
    preview = customers.prediction_preview(spark, d).collect()
    assert [r["cliente_id"] for r in preview] == sorted(scores.cliente_id)[:10]


def test_random_split_bounds(spark):
    d = os.path.join(data_root(), "sf0.01")
    df = customers.random_split(spark, d)
    n = df.count()
    assert df.select("cliente_id").distinct().count() == n
    train = df.where(F.col("split") == "train").count()
    assert abs(train - 0.7 * n) <= 4 * math.sqrt(0.21 * n)


MATRIX = (
    "struct<type:tinyint,numRows:int,numCols:int,colPtrs:array<int>,rowIndices:array<int>,"
    "values:array<double>,isTransposed:boolean>"
)
VECTOR = "struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"


def test_sparse_layouts_decode_the_same(spark):
    rows = [
        ("csc", 1, 4, (0, 1, 4, [0, 0, 0, 1, 1], [0], [7.0], False), (0, 1, [0], [0.5])),
        ("csr", 1, 4, (0, 1, 4, [0, 1], [2], [7.0], True), (1, 1, None, [0.5])),
        ("dense", 1, 4, (1, 1, 4, None, None, [0.0, 0.0, 7.0, 0.0], True), (1, 1, None, [0.5])),
    ]
    df = spark.createDataFrame(
        rows,
        f"model_path string, numClasses int, numFeatures int, coefficientMatrix {MATRIX}, interceptVector {VECTOR}",
    ).withColumn("numClasses", F.lit(2)).withColumn("isMultinomial", F.lit(False))
    weights = decoded_weights(df, key=("model_path",)).collect()
    for path in ("csc", "csr", "dense"):
        got = sorted((r["position"], r["weight"]) for r in weights if r["model_path"] == path)
        assert got == [(1, 0.0), (2, 0.0), (3, 7.0), (4, 0.0)], path
    intercepts = {r["model_path"]: r["intercept"] for r in decoded_intercepts(df, key=("model_path",)).collect()}
    assert intercepts == {"csc": 0.5, "csr": 0.5, "dense": 0.5}
    assert all(r["ok"] for r in df.select(is_consistent().alias("ok")).collect())


def test_wide_sparse_models_decode_in_linear_time(spark):
    n = 100_000
    stored = list(range(0, n, 2))
    m = (0, 1, n, [0, len(stored)], stored, [float(i + 1) for i in stored], True)
    df = spark.createDataFrame([("wide", n, m)], f"model_path string, numFeatures int, coefficientMatrix {MATRIX}")
    weights = decoded_weights(df, key=("model_path",))
    total = sum(i + 1 for i in stored)
    row = weights.agg(F.count_distinct("position"), F.count("*"), F.sum("weight"), F.sum(F.when(F.col("weight") == F.col("position"), 1))).first()
    assert tuple(row) == (n, n, float(total), len(stored))


def test_multinomial_dense_column_major(spark):
    # 2 classes x 3 features stored column-major: [[1, 2, 3], [4, 5, 6]].
    m = (1, 2, 3, None, None, [1.0, 4.0, 2.0, 5.0, 3.0, 6.0], False)
    df = spark.createDataFrame(
        [("m", 2, 3, m, (1, 2, None, [0.1, 0.2]), True)],
        f"model_path string, numClasses int, numFeatures int, coefficientMatrix {MATRIX}, "
        f"interceptVector {VECTOR}, isMultinomial boolean",
    )
    got = sorted((r["class_index"], r["position"], r["weight"]) for r in decoded_weights(df, key=("model_path",)).collect())
    assert got == [(0, 1, 1.0), (0, 2, 2.0), (0, 3, 3.0), (1, 1, 4.0), (1, 2, 5.0), (1, 3, 6.0)]
    assert df.select(is_consistent().alias("ok")).first()["ok"]


def test_inconsistent_shapes_are_flagged(spark):
    bad = [
        ("short-dense", 2, 4, (1, 1, 4, None, None, [1.0, 2.0], True)),
        ("bad-ptrs", 2, 4, (0, 1, 4, [0, 1, 0, 1, 1], [0], [7.0], False)),
        ("index-out-of-range", 2, 4, (0, 1, 4, [0, 1], [9], [7.0], True)),
        ("wrong-cols", 2, 3, (1, 1, 4, None, None, [1.0, 2.0, 3.0, 4.0], True)),
    ]
    df = spark.createDataFrame(
        bad, f"model_path string, numClasses int, numFeatures int, coefficientMatrix {MATRIX}"
    ).withColumn("isMultinomial", F.lit(False))
    assert [r["ok"] for r in df.select(is_consistent().alias("ok")).collect()] == [False] * 4
