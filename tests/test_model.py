"""Model steps on small rows built here, against hand-worked values and
brute-force versions."""

import datetime as dt
import math
import threading

import numpy as np
import pytest

from optionlake.ml import network
from optionlake.ml.metrics import calibration_by_decile, classification_report, roc_auc
from optionlake.ml.scaler import Scaler
from optionlake.ml.split import class_weights, cutoff_date, purged_summary, split_summary, with_split


def brute_auc(labels, scores):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return float("nan")
    credit = sum((n < p) + 0.5 * (n == p) for p in pos for n in neg)
    return credit / (len(pos) * len(neg))


def test_auc_hand_example(spark):
    df = spark.createDataFrame(
        list(zip([0, 0, 1, 0, 1, 1], [0.1, 0.4, 0.4, 0.5, 0.8, 0.9])), "label int, score double"
    )
    r = roc_auc(df).first()
    assert (r["n_pos"], r["n_neg"]) == (3, 3)
    assert r["auc"] == pytest.approx(0.833333, abs=1e-6)


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_auc_matches_brute_force_with_ties_and_buckets(spark, buckets):
    rng = np.random.default_rng(7)
    labels = rng.integers(0, 2, 400).tolist()
    scores = np.round(rng.normal(size=400), 1).tolist()  # many ties
    df = spark.createDataFrame([(int(y), float(s)) for y, s in zip(labels, scores)], "label int, score double")
    r = roc_auc(df, buckets=buckets).first()
    assert r["auc"] == pytest.approx(brute_auc(labels, scores), abs=1e-12)


def test_auc_of_each_group_matches_brute_force(spark):
    rng = np.random.default_rng(8)
    rows = [("AB"[int(g)], int(y), float(s)) for g, y, s in zip(rng.integers(0, 2, 300), rng.integers(0, 2, 300), np.round(rng.normal(size=300), 1))]
    df = spark.createDataFrame([*rows, ("C", 1, 0.5)], "root string, label int, score double")
    got = {r["root"]: r["auc"] for r in roc_auc(df, by=["root"], buckets=5).collect()}
    for root in "AB":
        own = [r for r in rows if r[0] == root]
        assert got[root] == pytest.approx(brute_auc([r[1] for r in own], [r[2] for r in own]), abs=1e-12)
    assert math.isnan(got["C"])


def test_auc_without_rows_is_nan(spark):
    r = roc_auc(spark.createDataFrame([], "label int, score double")).first()
    assert (r["n_pos"], r["n_neg"]) == (0, 0) and math.isnan(r["auc"])


def test_calibration_puts_equal_probabilities_in_one_decile(spark):
    # 20 rows: four at 0.1, then one each; the rows below 0.1 are none, so all four are in decile 1.
    probabilities = [0.1] * 4 + [0.2 + k / 100 for k in range(16)]
    df = spark.createDataFrame([(p, k % 2) for k, p in enumerate(probabilities)], "probability double, label int")
    got = {r["decile"]: r for r in calibration_by_decile(df).collect()}
    assert got[1]["n_rows"] == 4 and got[1]["n_itm"] == 2 and got[1]["avg_probability"] == pytest.approx(0.1)
    assert 2 not in got and all(got[d]["n_rows"] == 2 and got[d]["itm_rate"] == 0.5 for d in range(3, 11))
    assert calibration_by_decile(df.limit(0)).count() == 0


def test_auc_nan_with_one_class(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.3)], "label int, score double")
    assert math.isnan(roc_auc(df).first()["auc"])


def test_classification_report_values(spark):
    # 3 true positives, 1 false positive, 2 false negatives, 4 true negatives.
    rows = [(1, 1)] * 3 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 4
    df = spark.createDataFrame(rows, "label int, prediction int")
    got = {r["row_name"]: r for r in classification_report(df).collect()}
    assert got["1"]["precision"] == 0.75 and got["1"]["recall"] == 0.6 and got["1"]["support"] == 5
    assert got["0"]["precision"] == pytest.approx(0.667) and got["0"]["recall"] == 0.8
    assert got["accuracy"]["f1"] == 0.7 and got["accuracy"]["precision"] is None
    assert got["macro avg"]["recall"] == 0.7 and got["weighted avg"]["support"] == 10


def test_classification_report_zero_denominators(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction int")
    got = {r["row_name"]: r for r in classification_report(df).collect()}
    assert got["1"]["precision"] == 0.0 and got["1"]["f1"] == 0.0 and got["1"]["support"] == 0


def test_class_weights_counts(spark):
    six_two = spark.createDataFrame([(0,)] * 6 + [(1,)] * 2, "label int")
    got = {r["label"]: r["weight"] for r in class_weights(six_two).collect()}
    assert got == {0: 1.0, 1: 3.0}
    only_neg = spark.createDataFrame([(0,)] * 6, "label int")
    assert [tuple(r) for r in class_weights(only_neg).collect()] == [(0, 6, 1.0)]


def test_scaler_hand_values(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([2.0, 5.0],), ([3.0, 5.0],)], "features array<double>")
    sc = Scaler.fit(df)
    got = sorted(r["scaled"] for r in sc.transform(df).collect())
    assert [g[0] for g in got] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert all(g[1] == 0.0 for g in got)


def _dated(spark, n_dates, rows_per_date=2):
    base = dt.date(2025, 1, 1)
    rows = []
    for d in range(n_dates):
        for k in range(rows_per_date):
            rows.append((base + dt.timedelta(days=d), base + dt.timedelta(days=d + 3), k % 2))
    return spark.createDataFrame(rows, "trade_date date, expiration_date date, label int")


def test_cutoff_ten_dates_split_nine_and_one(spark):
    df = _dated(spark, 10)
    cut = cutoff_date(df)
    assert cut == dt.date(2025, 1, 9)
    got = {r["split"]: r for r in split_summary(with_split(df, cut), cut).collect()}
    assert got["train"]["n_rows"] == 18 and got["test"]["n_rows"] == 2
    assert got["test"]["first_date"] == dt.date(2025, 1, 10)


def test_cutoff_five_dates_leaves_no_test(spark):
    df = _dated(spark, 5)
    cut = cutoff_date(df)
    assert cut == dt.date(2025, 1, 5)
    assert {r["split"] for r in split_summary(with_split(df, cut), cut).collect()} == {"train"}


def test_purge_drops_training_rows_expiring_after_cutoff(spark):
    df = _dated(spark, 10)
    cut = cutoff_date(df)
    got = {r["split"]: r for r in purged_summary(with_split(df, cut), cut).collect()}
    # Rows traded from day 7 on expire after day 9 (the cutoff): 3 dates of train.
    assert got["train"]["n_dropped"] == 6 and got["train"]["n_rows"] == 12
    assert got["test"]["n_dropped"] == 0


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    sizes = network.layer_sizes(4, (5, 3))
    p = network.init_params(sizes, 1)
    x = rng.normal(size=(9, 4))
    y = rng.integers(0, 2, 9).astype(float)
    _, g = network.loss_and_grad(p, sizes, x, y, 2.5)
    eps = 1e-6
    for i in rng.choice(len(p), 25, replace=False):
        up, down = p.copy(), p.copy()
        up[i] += eps
        down[i] -= eps
        num = (network.loss_and_grad(up, sizes, x, y, 2.5)[0] - network.loss_and_grad(down, sizes, x, y, 2.5)[0]) / (2 * eps)
        assert g[i] == pytest.approx(num, rel=1e-4, abs=1e-7)


def test_training_steps_do_not_compute_the_loss(monkeypatch):
    rng, sizes = np.random.default_rng(3), network.layer_sizes(4, (5, 3))
    p = network.init_params(sizes, 1)
    start, x, y = p.copy(), rng.normal(size=(9, 4)), np.arange(9) % 2.0
    monkeypatch.setattr(np, "logaddexp", None)
    assert network.train_rows(p, np.zeros_like(p), np.zeros_like(p), 0, sizes, x, y, 2.5, 4, rng, 1e-3, 1e-4) == 3
    assert np.isfinite(p).all() and not np.array_equal(p, start)


def _separable(spark, n, seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = (x[:, 0] + 0.5 * x[:, 1] > 0).astype(int)
    return spark.createDataFrame([([float(v) for v in r], int(t)) for r, t in zip(x, y)], "scaled array<double>, label int")
