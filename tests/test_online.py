"""The online linear model: MLlib reference values, a brute-force sequential fold, and divergence."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from delayflow.operators import online
from delayflow.plans import learner
from tests.conftest import scale_dir


def _scan_points(spark, rows, standardize=None):
    df = spark.createDataFrame(rows, "batch_id bigint, label double, features array<double>") \
        .withColumn("is_train", F.lit(True))
    design = online.design_columns(F.col("features"), len(rows[0][2]), standardize, False)
    moments = online.batch_moments(df, design, F.col("is_train"))
    return online.sgd_scan_exact(moments, len(design)).orderBy("batch_id").collect()


def test_matches_mllib_one_iteration_steps(spark):
    batch = [(3.0, [1.0, 2.0]), (5.0, [2.0, 1.0]), (4.0, [0.0, 4.0])]
    rows = [(b, y, x) for b in (1, 2) for y, x in batch]
    out = _scan_points(spark, rows)
    assert np.allclose(out[0]["w"], [0.04333333333333333, 0.09], rtol=1e-9)
    assert np.allclose(out[1]["w"], [0.08474444444444444, 0.17312222222222223], rtol=1e-9)
    assert [r["n_cum"] for r in out] == [3, 6]


def test_diverging_single_step(spark):
    out = _scan_points(spark, [(0, 90.0, [50.0, 1234.0, 1.0, 1.0, 8.0, 1.0, 11.0, 0.75, 9000.0])])
    assert np.allclose(out[0]["w"], [45, 1110.6, 0.9, 0.9, 7.2, 0.9, 9.9, 0.675, 8100], rtol=1e-9)


def _brute_force(points, dim, step=0.01, scaler=None):
    """Sequential per-point recurrence, the definition the scan must reproduce."""
    w = np.zeros(dim)
    out = {}
    for b in sorted({p[0] for p in points}):
        xs = [np.asarray(p[2], dtype=float) for p in points if p[0] == b and p[3]]
        ys = [p[1] for p in points if p[0] == b and p[3]]
        if scaler is not None:
            xs = [np.concatenate([[1.0], [0.0 if s == 0 else (v - m) / s for v, (m, s) in zip(x, scaler)]])
                  for x in xs]
        if not xs:
            continue
        with np.errstate(all="ignore"):
            grad = sum((w @ x - y) * x for x, y in zip(xs, ys)) / len(xs)
            w = w - step * grad
        out[b] = w.copy()
    return out


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_scan_equals_sequential_fold(spark, scale):
    d = scale_dir(scale)
    split = learner.split_points(learner.points(spark, d))
    pts = [(r["batch_id"], r["label"], r["features"], r["is_train"]) for r in split.collect()]
    expected = _brute_force(pts, 9)
    got = {r["batch_id"]: r["weights"] for r in learner.online_weights(spark, d).collect()}
    first_bad = min((b for b, w in expected.items() if not np.all(np.isfinite(w))), default=None)
    want = {b: w for b, w in expected.items() if first_bad is None or b < first_bad}
    assert set(got) == set(want)
    for b, w in want.items():
        assert np.allclose(got[b], w, rtol=1e-6), b


def test_standardized_scan_equals_sequential_fold(spark):
    d = scale_dir("sf0.001")
    pts_df = learner.points(spark, d)
    scaler = learner.scaler_of(pts_df)
    split = learner.split_points(pts_df)
    pts = [(r["batch_id"], r["label"], r["features"], r["is_train"]) for r in split.collect()]
    expected = _brute_force(pts, 10, scaler=scaler)
    got = {r["batch_id"]: [r["intercept"], *r["weights"]]
           for r in learner.standardized_online_weights(spark, d).collect()}
    assert set(got) == set(expected)
    for b, w in expected.items():
        assert np.allclose(got[b], w, rtol=1e-7, atol=1e-9), b


def test_rolling_mse_matches_window(spark):
    rows = [(b, n, float(m)) for b, n, m in [(1, 2, 4.0), (3, 1, 9.0), (4, 3, 1.0), (8, 1, 16.0)] * 1]
    mse = spark.createDataFrame(rows, "batch_id bigint, n_test bigint, mse double")
    out = {r["batch_id"]: (r["rolling_mse"], r["n_test_window"]) for r in learner.rolling_of(mse, 2).collect()}
    assert out[1] == (4.0, 2)
    assert out[3] == pytest.approx(((2 * 4 + 9) / 3, 3))
    assert out[4] == pytest.approx(((9 + 3) / 4, 4))
    assert out[8] == pytest.approx(((3 + 16) / 4, 4))
