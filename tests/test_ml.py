"""Order-value model against a closed-form ridge solution computed with NumPy."""

import math
import os

import numpy as np

from lakeshore.operators import ml as mlops
from lakeshore.plans import ml
from tests.support import assert_matches_sql


def _design(rows, cats, ctrs, mean, std):
    X = []
    for r in rows:
        x = [1.0 if r.category == c else 0.0 for c in cats] + [1.0 if r.country == c else 0.0 for c in ctrs]
        x.append((r.quantity - mean) / std if std > 0 else 0.0)
        X.append(x)
    return np.array(X)


def _levels(values):
    present = set(values)
    ordered = sorted(v for v in present if v is not None)
    return ordered + ([None] if None in present else [])


def _closed_form(X, y, alpha):
    xm, ym = X.mean(0), y.mean()
    Xc = X - xm
    w = np.linalg.solve(Xc.T @ Xc + alpha * np.eye(X.shape[1]), Xc.T @ (y - ym))
    return w, ym - xm @ w


def test_training_rows_match_sql(spark, mid_dir):
    assert_matches_sql(ml.ml_training_rows(spark, mid_dir), mid_dir, ml.ML_TRAINING_ROWS_SQL)


def test_features_and_ridge_match_closed_form(spark, mid_dir, scratch):
    rows = ml.ml_training_rows(spark, mid_dir).orderBy("order_id").collect()
    cats = _levels([r.category for r in rows])
    ctrs = _levels([r.country for r in rows])
    q = np.array([r.quantity for r in rows], dtype=float)
    X = _design(rows, cats, ctrs, q.mean(), q.std())
    y = np.array([r.total_amount for r in rows])

    feats = {r.order_id: r.features for r in ml.ml_features(spark, mid_dir).collect()}
    for r, x in zip(rows, X):
        assert np.allclose(feats[r.order_id], x)

    w, b = _closed_form(X, y, 1.0)
    coef = ml.ml_ridge(spark, mid_dir, alpha=1.0, save_to=scratch + "/model").collect()
    by_pos = {c.position: c for c in coef}
    assert by_pos[-1].feature == "intercept" and math.isclose(by_pos[-1].coefficient, b, rel_tol=1e-6, abs_tol=1e-6)
    for i, wi in enumerate(w):
        assert math.isclose(by_pos[i].coefficient, wi, rel_tol=1e-6, abs_tol=1e-6)
    assert by_pos[len(w) - 1].feature == "quantity"

    preds = {r.order_id: r.prediction for r in ml.ml_predict(spark, mid_dir, model_path=scratch + "/model").collect()}
    for r, x in zip(rows, X):
        assert math.isclose(preds[r.order_id], float(x @ w + b), rel_tol=1e-6, abs_tol=1e-6)


def test_unseen_levels_score_as_zeros(spark, small_dir):
    rows = ml.ml_training_rows(spark, small_dir)
    prep = mlops.fit_preprocessing(rows)
    # a made-up order with a category and country the model never saw
    odd = spark.createDataFrame([(1, "No Such Category", "ZZ", 2, 10.0)], rows.schema)
    f = mlops.features(odd, prep).first().features
    assert all(v == 0.0 for v in f[:-1])


def test_split_is_stable_and_near_one_fifth(spark, mid_dir):
    a = {r.order_id: r.is_test for r in ml.ml_split(spark, mid_dir).collect()}
    b = {r.order_id: r.is_test for r in ml.ml_split(spark, mid_dir).repartition(3).collect()}
    assert a == b
    n = len(a)
    assert abs(sum(a.values()) - 0.2 * n) <= max(3 * math.sqrt(n), 1)


def test_evaluate_and_sweep(spark, mid_dir, scratch):
    split = {r.order_id: r.is_test for r in ml.ml_split(spark, mid_dir).collect()}
    rows = ml.ml_training_rows(spark, mid_dir).collect()
    train = [r for r in rows if not split[r.order_id]]
    test = [r for r in rows if split[r.order_id]]
    cats = _levels([r.category for r in train])
    ctrs = _levels([r.country for r in train])
    q = np.array([r.quantity for r in train], dtype=float)
    Xtr, Xte = _design(train, cats, ctrs, q.mean(), q.std()), _design(test, cats, ctrs, q.mean(), q.std())
    ytr, yte = np.array([r.total_amount for r in train]), np.array([r.total_amount for r in test])

    res = ml.ml_evaluate(spark, mid_dir).first()
    w, b = _closed_form(Xtr, ytr, 1.0)
    p = Xte @ w + b
    assert res.test_rows == len(test)
    assert math.isclose(res.mae, round(float(np.abs(yte - p).mean()), 4), abs_tol=1e-4)
    r2 = 1 - ((yte - p) ** 2).sum() / ((yte - yte.mean()) ** 2).sum()
    assert math.isclose(res.r2, round(float(r2), 4), abs_tol=1e-4)

    runs = ml.ml_sweep(spark, mid_dir, save_to=scratch + "/sweep").collect()
    assert [r.run_name for r in runs] == ["ridge_alpha=0.01", "ridge_alpha=0.1", "ridge_alpha=1.0", "ridge_alpha=10.0"]
    assert {r.train_rows for r in runs} == {len(train)}
    assert len(os.listdir(scratch + "/sweep/models")) == 4
    one = [r for r in runs if r.alpha == 1.0][0]
    assert math.isclose(one.mae, res.mae) and math.isclose(one.r2, res.r2)
