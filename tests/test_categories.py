"""The delay model with categories against ridge regression on a dense matrix."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from delayflow.plans import categories, learner
from tests.conftest import scale_dir


@pytest.mark.parametrize("table, penalty", [("sf0.001", 1.0), ("odd", 0.5)])
def test_categorical_delay_model(spark, tmp_path, table, penalty):
    points = learner.train_test_split(spark, scale_dir(table)).collect()
    x = np.array([p.features for p in points])
    train = np.array([p.is_train for p in points])
    std = x.std(axis=0)
    parts = [(x[:, i, None] == np.unique(x[train, i])[None, :]).astype(float) for i in categories.CATEGORIES]
    parts += [((x[:, i] - x[:, i].mean()) / std[i])[:, None] for i in range(5, 9) if std[i] > 0]
    design = np.hstack([np.ones((len(x), 1)), *parts])
    label = np.array([p.label for p in points])
    shrink = penalty * np.eye(design.shape[1])
    shrink[0, 0] = 0
    solved = np.linalg.solve(design[train].T @ design[train] + shrink, design[train].T @ label[train])
    expected = {(p.msg_partition, p.msg_offset): value for p, value in zip(points, design @ solved) if not p.is_train}

    found = categories.categorical_delay_model(spark, scale_dir(table), penalty, str(tmp_path)).collect()
    assert {(r.msg_partition, r.msg_offset) for r in found} == set(expected) and len(found) == len(expected)
    assert [r.prediction for r in found] == pytest.approx([expected[r[:2]] for r in found], rel=1e-6, abs=1e-3)

    again = PipelineModel.load(f"{tmp_path}/model").transform(learner.train_test_split(spark, scale_dir(table)).where("not is_train"))
    assert sorted(r.prediction for r in again.collect()) == pytest.approx(sorted(r.prediction for r in found))
    error = spark.read.parquet(f"{tmp_path}/test_error").first()
    assert error.mse == pytest.approx(np.mean([(r.label - r.prediction) ** 2 for r in found]))
