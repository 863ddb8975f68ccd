"""Saved-model scoring, version diffs and the classifier job against brute force.

The brute force reads the Parquet tables with pandas, decodes the stored
matrices entry by entry, prepares customers row by row and counts AUC wins
over every (positive, negative) pair, sharing no code with the queries.
"""

from __future__ import annotations

import hashlib
import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from molino.operators import classifier
from molino.plans.customers import queries as customers
from molino.plans.models import queries as models

PURCHASE = "/modelos/compras_clientes"


def _table(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def _matrix(m):
    """{(row, col): value} of a stored matrix, zeros included."""
    rows, cols = int(m["numRows"]), int(m["numCols"])
    out = {(r, c): 0.0 for r in range(rows) for c in range(cols)}
    values = list(m["values"])
    if m["type"] == 1:
        for r in range(rows):
            for c in range(cols):
                out[(r, c)] = values[r * cols + c] if m["isTransposed"] else values[c * rows + r]
        return out
    ptrs, idx = list(m["colPtrs"]), list(m["rowIndices"])
    outer = rows if m["isTransposed"] else cols
    for o in range(outer):
        for k in range(ptrs[o], ptrs[o + 1]):
            key = (o, idx[k]) if m["isTransposed"] else (idx[k], o)
            out[key] = values[k]
    return out


def _intercepts(v, n):
    out = [0.0] * n
    if v["type"] == 1:
        return [float(x) for x in v["values"]]
    for i, x in zip(v["indices"], v["values"]):
        out[i] = float(x)
    return out


def _live(data_dir, path=PURCHASE):
    sm = _table(data_dir, "saved_models")
    live = sm[sm.model_path == path].sort_values("saved_at").iloc[-1]
    w = _matrix(live["coefficientMatrix"])
    b = _intercepts(live["interceptVector"], int(live["coefficientMatrix"]["numRows"]))
    return live["saved_at"], b[0], w[(0, 0)], w[(0, 1)]


def _prepared(data_dir):
    bc = _table(data_dir, "bank_customers")
    ok = bc.edad.notna() & bc.saldo.notna() & ~np.isnan(bc.saldo.astype(float)) & bc.comprara_producto.isin([0, 1])
    usable = bc[ok].sort_values(["cliente_id", "recorded_at"])
    return usable.groupby("cliente_id").tail(1).set_index("cliente_id")


def _auc(margins, labels):
    pos = margins[labels == 1]
    neg = margins[labels == 0]
    if len(pos) == 0 or len(neg) == 0:
        return None
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


def test_score_with_saved_model(spark, folder):
    _, b, w1, w2 = _live(folder)
    prep = _prepared(folder)
    got = models.score_with_saved_model(spark, folder).toPandas().set_index("cliente_id")
    assert list(got.columns) == ["margin", "probability", "prediction"]
    assert sorted(got.index) == sorted(prep.index)
    m = b + w1 * prep.edad.astype(float) + w2 * prep.saldo.astype(float)
    np.testing.assert_allclose(got.loc[prep.index, "margin"], m, rtol=1e-12, atol=1e-12)
    p = 1 / (1 + np.exp(-m))
    np.testing.assert_allclose(got.loc[prep.index, "probability"], p, rtol=1e-12)
    assert (got.loc[prep.index, "prediction"].to_numpy() == (p > 0.5).astype(int).to_numpy()).all()


def test_saved_model_auc(spark, folder):
    saved_at, b, w1, w2 = _live(folder)
    prep = _prepared(folder)
    m = (b + w1 * prep.edad.astype(float) + w2 * prep.saldo.astype(float)).to_numpy()
    labels = prep.comprara_producto.astype(int).to_numpy()
    row = models.saved_model_auc(spark, folder).first()
    assert row["model_path"] == PURCHASE
    assert pd.Timestamp(row["saved_at"]).tz_localize("UTC") == saved_at
    assert row["n"] == len(prep)
    assert row["n_positive"] == int(labels.sum())
    want = _auc(m, labels)
    assert row["auc"] == (None if want is None else pytest.approx(want, abs=1e-12))


def test_model_version_diff(spark, folder):
    sm = _table(folder, "saved_models").drop_duplicates(subset=["model_path", "saved_at"])
    want = set()
    for path, versions in sm.groupby("model_path"):
        versions = versions.sort_values("saved_at").to_dict("records")
        for old, new in zip(versions, versions[1:]):
            om, nm = old["coefficientMatrix"], new["coefficientMatrix"]
            if om["numRows"] != nm["numRows"] or old["numFeatures"] != new["numFeatures"]:
                continue
            ow, nw = _matrix(om), _matrix(nm)
            for (r, c), v in nw.items():
                delta = round(v - ow[(r, c)], 9)
                want.add((path, new["saved_at"].value // 1000, r, c + 1, round(ow[(r, c)], 9), round(v, 9), delta))
    got = models.model_version_diff(spark, folder)
    assert got.columns == ["model_path", "saved_at", "class_index", "position", "old_weight", "new_weight", "delta"]
    rows = set()
    for r in got.collect():
        micros = int(pd.Timestamp(r["saved_at"]).tz_localize("UTC").value // 1000)
        rows.add((r["model_path"], micros, r["class_index"], r["position"],
                  round(r["old_weight"], 9), round(r["new_weight"], 9), round(r["delta"], 9)))
    assert got.count() == len(rows)
    assert rows == want


def test_model_version_diff_joins_versions_not_weights(spark, scratch_dir):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = models.model_version_diff(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert joins and not any("position#" in line for line in joins)


def _split_of(cid):
    return int(hashlib.md5(f"42:{cid}".encode()).hexdigest()[:8], 16) % 100 < 70


def _newton(x, y):
    a = np.column_stack([np.ones(len(y)), x])
    beta = np.zeros(a.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-(a @ beta)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a, a.T @ (y - p))
        beta += step
        if np.abs(step).max() < 1e-13:
            break
    return beta


def test_purchase_classifier_job(spark, scratch_dir):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    prep = _prepared(folder)
    train_mask = np.array([_split_of(c) for c in prep.index])
    train, test = prep[train_mask], prep[~train_mask]
    x = lambda d: np.column_stack([d.edad.astype(float), d.saldo.astype(float)])
    beta = _newton(x(train), train.comprara_producto.astype(float).to_numpy())

    out = tempfile.mkdtemp(dir=scratch_dir)
    row = customers.purchase_classifier_job(spark, folder, output_dir=out).first()
    assert (row["n_train"], row["n_test"]) == (len(train), len(test))
    np.testing.assert_allclose([row["intercept"], row["w_edad"], row["w_saldo"]], beta, rtol=1e-6)
    m = np.column_stack([np.ones(len(test)), x(test)]) @ np.array([row["intercept"], row["w_edad"], row["w_saldo"]])
    assert row["auc"] == pytest.approx(_auc(m, test.comprara_producto.astype(int).to_numpy()), abs=1e-12)

    from pyspark.ml.classification import LogisticRegressionModel

    saved = LogisticRegressionModel.load(os.path.join(out, "model"))
    assert float(saved.intercept) == pytest.approx(row["intercept"], rel=1e-12)
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quarantine.where("reason IS NULL").count() == 0
    n_quarantined = quarantine.count()
    # A second run replaces the saved model and quarantine rather than failing.
    again = customers.purchase_classifier_job(spark, folder, output_dir=out).first()
    assert again["n_train"] == row["n_train"]
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == n_quarantined


def test_approx_roc_auc_is_near_exact(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    exact = customers.roc_auc(spark, folder).first()
    approx = customers.approx_roc_auc(spark, folder).first()
    assert approx["n_test"] == exact["n_test"]
    assert approx["num_bins"] == 1000
    assert approx["auc"] == pytest.approx(exact["auc"], abs=1e-3)
    assert approx["auc_percent"] == round(approx["auc"] * 100, 2)


def test_fit_iteration_history(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    prep = _prepared(folder)
    train = prep[np.array([_split_of(c) for c in prep.index])]
    y = train.comprara_producto.astype(float).to_numpy()
    hist = [(r["iteration"], r["objective"]) for r in customers.fit_iteration_history(spark, folder).orderBy("iteration").collect()]
    assert [i for i, _ in hist] == list(range(len(hist)))
    objectives = [o for _, o in hist]
    assert all(b <= a + 1e-12 for a, b in zip(objectives, objectives[1:]))
    # The optimiser starts at the label rate with zero weights: the objective is the label entropy.
    rate = y.mean()
    assert objectives[0] == pytest.approx(-(rate * math.log(rate) + (1 - rate) * math.log(1 - rate)), rel=1e-9)
    beta = _newton(np.column_stack([train.edad.astype(float), train.saldo.astype(float)]), y)
    a = np.column_stack([np.ones(len(y)), train.edad.astype(float), train.saldo.astype(float)])
    m = a @ beta
    best = np.mean(np.logaddexp(0, m) - y * m)
    assert objectives[-1] == pytest.approx(best, rel=1e-8)


def test_roc_auc_of_scores_matches_pairs(spark):
    # Rounded scores give many ties, some of them between -0.0 and 0.0.
    rng = np.random.default_rng(11)
    margins = rng.normal(size=400).round(1)
    assert np.signbit(margins[margins == 0]).any()
    labels = rng.integers(0, 2, 400)
    df = spark.createDataFrame([(float(m), int(l)) for m, l in zip(margins, labels)], "margin double, label int")
    assert classifier.roc_auc(df) == pytest.approx(_auc(margins, labels), abs=1e-12)


def test_gains_table_matches_a_sorted_list(spark, data_dir):
    scored = customers.score_customers(spark, data_dir).toPandas().sort_values(["margin", "cliente_id"], ascending=[False, True])
    want, buyers = [], 0
    for tenth, part in enumerate(np.array_split(np.arange(len(scored)), 10), 1):
        rows = scored.iloc[part]
        buyers += rows.label.sum()
        if len(rows):
            want.append((tenth, len(rows), buyers / scored.label.sum(), rows.probability.mean()))
    got = sorted(tuple(r) for r in customers.purchase_gains_table(spark, data_dir).collect())
    assert [r[:2] for r in got] == [r[:2] for r in want]
    np.testing.assert_allclose([r[2:] for r in got], [r[2:] for r in want], rtol=1e-9)


def test_inconsistent_versions_are_set_aside_whole(spark, data_dir, scratch_dir):
    path = os.path.join(tempfile.mkdtemp(dir=scratch_dir), "rejected")
    checked = models.saved_model_validation(spark, data_dir, path)
    bad = {(r["model_path"], r["saved_at"]) for r in checked.where("not ok").collect()}
    kept = spark.read.parquet(path)
    assert kept.columns == spark.read.parquet(os.path.join(data_dir, "saved_models.parquet")).columns
    assert {(r["model_path"], r["saved_at"]) for r in kept.collect()} == bad
