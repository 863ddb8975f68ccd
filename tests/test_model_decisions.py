"""Purchase models judged against plain versions, and batch-wise jobs over empty tables."""

from __future__ import annotations

import os
import uuid

import numpy as np
import pytest

from molino.operators.ranking_quality import auc_by_group, resampled_aucs
from molino.plans.customers import evaluation
from molino.plans.customers.queries import customer_upsert, prepared
from molino.plans.models.queries import PURCHASE_MODEL, saved_model_intercepts, saved_model_weights
from molino.plans.text.jobs import incremental_word_counts
from molino.sources import live_model
from molino.sources.live_model import LiveModel

CUSTOMERS = "cliente_id bigint, edad int, saldo double, comprara_producto int, recorded_at timestamp"


def ranked_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    above = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((above > 0).mean() + (above == 0).mean() / 2)


def maximum_likelihood(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Newton steps on standardised features with an intercept; returns the margin's weights for the raw ones."""
    mean, scale = x.mean(axis=0), x.std(axis=0)
    z = np.column_stack([np.ones(len(x)), (x - mean) / scale])
    w = np.zeros(z.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-z @ w))
        w += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z, z.T @ (y - p))
    return w[1:] / scale


@pytest.fixture(scope="module")
def folder(spark, scratch_dir, small_dir):
    """Customers made up for the test, next to the saved models of the data folder."""
    draw = np.random.default_rng(3)
    age, balance = draw.integers(18, 90, 800), draw.normal(1000, 400, 800).round(2)
    label = (draw.random(800) < 1 / (1 + np.exp(-(age - 50) / 15 - (balance - 1000) / 500))).astype(int)
    path = os.path.join(scratch_dir, f"bank-{uuid.uuid4().hex}")
    rows = [(i, *r, None) for i, r in enumerate(zip(age.tolist(), balance.tolist(), label.tolist()))]
    spark.createDataFrame(rows, CUSTOMERS).selectExpr("* except (recorded_at)", "timestamp'2026-02-01' recorded_at").write.parquet(f"{path}/bank_customers.parquet")
    spark.read.parquet(f"{small_dir}/saved_models.parquet").where("false").write.parquet(f"{path}/saved_models.parquet")
    return path, np.column_stack([age, balance]), label


def test_feature_comparison(spark, folder):
    from hashlib import md5

    path, x, y = folder
    fold = np.array([int(md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 5 for i in range(len(y))])
    found = {r.features: r for r in evaluation.purchase_feature_comparison_job(spark, path).collect()}
    for name, columns in {"edad": [0], "saldo": [1], "edad,saldo": [0, 1]}.items():
        aucs = []
        for f in range(5):
            own = x[:, columns]
            aucs.append(ranked_auc(own[fold == f] @ maximum_likelihood(own[fold != f], y[fold != f]), y[fold == f]))
        assert [found[name].mean_auc, found[name].min_auc, found[name].max_auc] == pytest.approx([np.mean(aucs), min(aucs), max(aucs)], abs=1e-3)


def test_a_better_model_goes_live_once(spark, folder, scratch_dir, monkeypatch):
    root = os.path.join(scratch_dir, "live-model")
    first = evaluation.purchase_model_refresh_job(spark, folder[0], root).collect()
    assert [(r.model, r.kept) for r in first] == [("new", True)]
    store = LiveModel(spark, root)
    path, weights = store.path(), store.load().coefficients
    # the same customers give the same model, and the live one stays on a tie
    again = {r.model: r for r in evaluation.purchase_model_refresh_job(spark, folder[0], root).collect()}
    assert again["live"].kept and not again["new"].kept and again["new"].auc == again["live"].auc
    assert store.path() == path

    # a job that stops between saving and publishing leaves the earlier model live
    def stopped(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(live_model, "write_marker", stopped)
        with pytest.raises(InterruptedError):
            store.publish(store.load())
    assert store.path() == path and store.load().coefficients == weights
    assert store.publish(store.load()) == store.path() != path


def test_refresh_compares_with_the_saved_model(spark, data_dir):
    rows = {r.model: r for r in evaluation.purchase_model_refresh_job(spark, data_dir).collect()}
    assert set(rows) == {"new", "live"} and sum(r.kept for r in rows.values()) == 1
    assert rows["new"].kept == (rows["new"].auc > rows["live"].auc)


def test_batch_wise_jobs_over_empty_tables(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "no-rows")
    spark.createDataFrame([], CUSTOMERS).write.parquet(f"{folder}/bank_customers.parquet")
    spark.createDataFrame([], "file_path string, line_no bigint, value string, modified_at timestamp").write.parquet(f"{folder}/corpus_lines.parquet")
    assert customer_upsert(spark, folder).collect() == []
    assert incremental_word_counts(spark, folder).collect() == []


def test_auc_by_group(spark):
    draw = np.random.default_rng(5)
    group, score, label = draw.choice([1, 1, 1, 1, 2, 3], 3000), draw.integers(-3, 40, 3000) / 2, draw.integers(0, 2, 3000)
    label[group == 3] = 1
    rows = list(zip(group.tolist(), score.tolist(), label.tolist())) + [(4, -0.0, 1), (4, 0.0, 0)]
    found = {r.g: r for r in auc_by_group(spark.createDataFrame(rows, "g int, margin double, label int"), "g").collect()}
    for g in (1, 2):
        own = group == g
        assert found[g].auc == pytest.approx(ranked_auc(score[own], label[own]), abs=1e-12)
        assert (found[g].n_records, found[g].n_positive) == (own.sum(), label[own].sum())
    assert found[3].auc is None and found[4].auc == 0.5


def test_resampled_aucs_spread_like_plain_resamples(spark):
    draw = np.random.default_rng(7)
    label = draw.integers(0, 2, 300)
    score = (draw.normal(label, 1.2) * 4).round()  # many ties
    found = resampled_aucs(spark.createDataFrame(list(zip(score.tolist(), label.tolist())), "margin double, label int"), 2000)
    plain = []
    for _ in range(2000):
        rows = draw.integers(0, 300, 300)
        plain.append(ranked_auc(score[rows], label[rows]))
    ends, expected = np.quantile(found, [0.025, 0.975]), np.quantile(plain, [0.025, 0.975])
    assert abs(ends - expected).max() < 0.1 * np.ptp(expected)
    assert found.mean() == pytest.approx(ranked_auc(score, label), abs=0.005)


def test_confidence_interval_holds_the_auc(spark, data_dir):
    (row,) = evaluation.auc_confidence_interval(spark, data_dir).collect()
    assert row.auc_low < row.auc < row.auc_high


def pooled(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Least-squares non-decreasing fit, by merging neighbours that fall."""
    blocks = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            (a, m, i), (b, n, j) = blocks[-2:]
            blocks[-2:] = [[(a * m + b * n) / (m + n), m + n, i + j]]
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def test_calibrated_probability(spark, data_dir):
    found = evaluation.calibrated_purchase_probability(spark, data_dir).toPandas().set_index("cliente_id")
    labels = prepared(spark, data_dir).select("cliente_id", "label").toPandas().set_index("cliente_id")["label"]
    assert len(found) == len(labels)
    found["label"] = labels
    assert found["calibrated_probability"].mean() == pytest.approx(labels.mean(), abs=1e-9)
    by_score = found.groupby("probability")  # no two margins of these customers share a probability
    mean, size = by_score["label"].mean(), by_score.size()
    assert by_score["calibrated_probability"].first().to_numpy() == pytest.approx(pooled(mean.to_numpy(), size.to_numpy()), abs=1e-9)


def test_monitoring_equals_a_sorted_scan(spark, data_dir):
    found = {r.saved_at: r for r in evaluation.purchase_model_monitoring_job(spark, data_dir).collect()}
    live = lambda df: df.where(f"model_path = '{PURCHASE_MODEL}' and class_index = 0").toPandas()
    intercepts = live(saved_model_intercepts(spark, data_dir)).sort_values("saved_at")
    weights = live(saved_model_weights(spark, data_dir)).pivot(index="saved_at", columns="position", values="weight").fillna(0)
    records = spark.read.parquet(f"{data_dir}/bank_customers.parquet").distinct().where("edad is not null and saldo is not null and not isnan(saldo) and comprara_producto in (0, 1)").toPandas()
    times = intercepts["saved_at"].to_numpy()
    version = np.searchsorted(times, records["recorded_at"].to_numpy(), "right") - 1
    assert len(found) == len(times)
    for i, (saved_at, intercept) in enumerate(zip(intercepts["saved_at"], intercepts["intercept"])):
        own, row = records[version == i], found[saved_at.to_pydatetime()]
        assert row.live_until == (intercepts["saved_at"].iloc[i + 1].to_pydatetime() if i + 1 < len(times) else None)
        label = own["comprara_producto"].to_numpy()
        assert (row.n_records, row.n_positive) == (len(own), label.sum())
        if 0 < label.sum() < len(own):
            margin = intercept + weights.loc[saved_at, 1] * own["edad"] + weights.loc[saved_at, 2] * own["saldo"]
            assert row.auc == pytest.approx(ranked_auc(margin.to_numpy(), label), abs=1e-9)
        else:
            assert row.auc is None
