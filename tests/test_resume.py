"""Resumed training when nothing has landed since the model's newest snapshot."""

from delayflow.plans import models
from delayflow.sources import tables


def test_resume_without_later_batches(spark, tmp_path):
    payload = '{"label": 60.0, "features": {"values": [50, 1234, 3, 1, 8, 0, 11, 0.5, 9000]}}'  # made up for this test
    log = [(0, offset, None, batch, payload) for offset, batch in enumerate((5, 6))]
    spark.createDataFrame(log, tables.TRAINING_LOG_SCHEMA).write.parquet(f"{tmp_path}/training_log.parquet")
    newest = (models.DEFAULT_MODEL, 7, [1.0] * 9, 20, [0.0] * 9, [1.0] * 9, 3.0, None)
    spark.createDataFrame([newest], tables.SNAPSHOT_SCHEMA).write.parquet(f"{tmp_path}/model_snapshots.parquet")
    resumed = models.learner_resume(spark, str(tmp_path))
    assert resumed.columns == ["batch_id", "intercept", "weights", "n_train"] and resumed.collect() == []
