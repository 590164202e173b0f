"""Jobs over published model snapshots: latest weights, history, scoring, backtests and resumed training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delayflow import settings
from delayflow.functions.features import model_features, squared_error
from delayflow.functions.split import is_train, point_split_key
from delayflow.operators import ordered, snapshots
from delayflow.plans import learner, refiner
from delayflow.session import run_folder, written
from delayflow.sources import tables

DEFAULT_MODEL = "delay_sgd_std"


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's newest snapshot with all-finite weights, with counts of snapshots and non-finite ones."""
    out = snapshots.latest_usable(tables.model_snapshots(spark, data_dir))
    return out.select("model_name", "batch_id", "weights", "intercept", "n_train", "n_snapshots", "n_bad")


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and snapshot: weight norm, growth over the previous snapshot, finiteness and new points."""
    s = snapshots.distinct_snapshots(tables.model_snapshots(spark, data_dir))
    norm = F.sqrt(F.aggregate(F.col("weights"), F.lit(0.0), lambda acc, w: acc + w * w))
    # One row per model and training batch: a model's history is partitioned by model, ordered by batch.
    w = Window.partitionBy("model_name").orderBy("batch_id")
    with_prev = s.select("model_name", "batch_id", "n_train", norm.alias("weight_norm"),
                         snapshots.all_finite(F.col("weights")).alias("finite")) \
        .withColumn("prev_norm", F.lag("weight_norm").over(w)).withColumn("prev_n", F.lag("n_train").over(w))
    return with_prev.select(
        "model_name", "batch_id", "weight_norm",
        F.when(F.col("prev_norm").isNull() | (F.col("prev_norm") == 0), F.lit(None).cast("double"))
        .otherwise(F.col("weight_norm") / F.col("prev_norm")).alias("growth"),
        "finite", (F.col("n_train") - F.coalesce(F.col("prev_n"), F.lit(0))).alias("n_new"))


def _scored(rows: DataFrame, snaps: DataFrame, group_cols: list[str]) -> DataFrame:
    """Rows joined to the newest snapshot strictly before their batch (per group), with a prediction."""
    s = snapshots.distinct_snapshots(snaps)
    keys_src = rows.select(*group_cols, "batch_id").distinct()
    events = s.select(*group_cols, F.col("batch_id").alias("event_batch"))
    mapping = snapshots.asof_batches(keys_src, events, group_cols)
    weights = s.select(*group_cols, F.col("batch_id").alias("snapshot_batch"), "weights", "intercept",
                       "feature_mean", "feature_scale")
    joined = rows.join(mapping, [*group_cols, "batch_id"], "left") \
        .withColumnRenamed("event_batch", "snapshot_batch") \
        .join(weights, [*group_cols, "snapshot_batch"], "left")
    pred = snapshots.prediction(F.col("weights"), F.col("intercept"), F.col("feature_mean"),
                                F.col("feature_scale"), F.col("x"))
    return joined.withColumn("prediction", pred)


def score_archive(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Passing archive rows scored with the chosen model's newest snapshot from an earlier batch."""
    rows = tables.passing_archive(spark, data_dir).select("batch_id", "label", model_features().alias("x"))
    snaps = tables.model_snapshots(spark, data_dir).where(F.col("model_name") == F.lit(model_name))
    return _scored(rows, snaps, []).select("batch_id", "label", "snapshot_batch", "prediction")


def snapshot_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and snapshot: archive rows it scored while current, their MSE and mean label."""
    snaps = tables.model_snapshots(spark, data_dir)
    # The model catalogue is a handful of names; each archive row is scored once per model.
    names = [r[0] for r in snaps.select("model_name").distinct().collect()]
    rows = tables.passing_archive(spark, data_dir).select("batch_id", "label", model_features().alias("x"))
    per_model = rows.withColumn("model_name", F.explode(F.array(*[F.lit(n) for n in names])))
    scored = _scored(per_model, snaps, ["model_name"]).where(F.col("snapshot_batch").isNotNull())
    return scored.groupBy("model_name", "snapshot_batch").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg(squared_error(F.col("label"), F.col("prediction"))).alias("mse"),
        F.avg("label").alias("mean_label"))


def _standardized_rows(scan: DataFrame, cumulative: bool = True) -> DataFrame:
    return scan.where(F.col("n") > 0).select(
        "batch_id", F.col("w")[0].alias("intercept"), F.slice("w", 2, learner.DIM).alias("weights"),
        F.col("n_cum" if cumulative else "n").alias("n_train"))


def _saved_snapshots(trained: DataFrame, model_name: str, scaler: list[tuple[float, float]], path: str) -> DataFrame:
    """Append ``trained`` to the snapshot table at ``path`` and read it back; the table may be empty, without any file."""
    rows = trained.select(F.lit(model_name).alias("model_name"), "batch_id", "weights", "n_train",
                          F.array(*[F.lit(float(m)) for m, _ in scaler]).alias("feature_mean"),
                          F.array(*[F.lit(float(s)) for _, s in scaler]).alias("feature_scale"),
                          "intercept", F.current_timestamp().alias("created_at"))
    rows.write.mode("append").partitionBy("model_name").parquet(path)
    return trained.sparkSession.read.schema(rows.schema).parquet(path).select("batch_id", "intercept", "weights", "n_train")


def learner_resume(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Continue standardised online training from the model's newest usable snapshot over later batches.

    The snapshot's own scaler is reused (a zero scale gives z = 0) and n_train
    continues from the snapshot's count. The new snapshot rows are appended to
    a snapshot table in this run's folder.
    """
    start = snapshots.latest_usable(tables.model_snapshots(spark, data_dir)
                                    .where(F.col("model_name") == F.lit(model_name))).first()
    if start is None or start["batch_id"] is None:
        raise ValueError(f"no usable snapshot of model {model_name!r}")
    scaler = list(zip(start["feature_mean"], start["feature_scale"]))
    w0 = [float(start["intercept"] or 0.0), *[float(w) for w in start["weights"]]]
    later = learner.split_points(learner.points(spark, data_dir)).where(F.col("batch_id") > F.lit(start["batch_id"]))
    scan = learner.online_scan(later, scaler, w0, int(start["n_train"]))
    out = _standardized_rows(scan)
    return _saved_snapshots(out, model_name, scaler, f"{run_folder(spark, 'learner_resume')}/model_snapshots")


def _points_from_rows(rows: DataFrame) -> DataFrame:
    """Refined rows as labelled points with the repeatable split flag."""
    pts = rows.select("batch_id", F.col("label").cast("double").alias("label"), model_features().alias("features"))
    key = point_split_key(settings.SPLIT_SALT, F.col("batch_id"), F.col("label"), F.col("features"))
    return pts.withColumn("is_train", is_train(key))


def retrain_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the standardised online model from passing archive rows, writing snapshots with the scaler."""
    pts = _points_from_rows(tables.passing_archive(spark, data_dir))
    scaler = learner.scaler_of(pts)
    out = _standardized_rows(learner.online_scan(pts, scaler))
    return _saved_snapshots(out, DEFAULT_MODEL, scaler, f"{run_folder(spark, 'retrain_from_archive')}/model_snapshots")


def refine_and_learn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refiner and learner chained: the standardised model trained on the training feed the refiner publishes."""
    feed = refiner.filter_labels(spark, data_dir)
    pts = written(_points_from_rows(feed), "points")
    scaler = learner.scaler_of(pts)
    scan = learner.online_scan(pts, scaler)
    trained = scan.where(F.col("n") > 0)
    preds = learner.predictions_of(pts.withColumn("msg_partition", F.lit(None).cast("int"))
                                   .withColumn("msg_offset", F.lit(None).cast("bigint")), trained, None, scaler)
    mse = preds.groupBy("batch_id").agg(F.avg(squared_error(F.col("label"), F.col("prediction"))).alias("test_mse"))
    return trained.join(mse, "batch_id", "left").select(
        "batch_id", F.col("w")[0].alias("intercept"), F.slice("w", 2, learner.DIM).alias("weights"),
        F.col("n").alias("n_train"), "test_mse")


def choose_published_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of every model's newest usable snapshot on the same later archive rows; the best one is published.

    Only rows that no candidate has trained on count. Scoring jobs find the model with ``snapshots.published``.
    """
    newest = written(snapshots.latest_usable(tables.model_snapshots(spark, data_dir)).where("batch_id is not null"),
                     "candidates")
    later = newest.agg(F.max("batch_id")).first()[0]
    rows = tables.passing_archive(spark, data_dir).where(F.col("batch_id") > F.lit(later)) \
        .select("label", model_features().alias("x"))
    report = written(snapshots.compared(newest, rows), "compared")
    best = newest.join(report.where("chosen").select("model_name"), "model_name")
    snapshots.publish(best, f"{run_folder(spark, 'published')}/model")
    return report


def historical_average_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visit's delay forecast from earlier batches alone: the average of its route, weekday and hour, else of its
    route, else of all visits."""
    rows = tables.passing_archive(spark, data_dir).select("batch_id", "routeId", "dayOfWeek", "hour", "label")
    slot = rows.groupBy("batch_id", "routeId", "dayOfWeek", "hour").agg(F.sum("label").alias("total"),
                                                                        F.count(F.lit(1)).alias("n"))
    slot = written(slot, "slots")
    for name, keys in (("slot", ["routeId", "dayOfWeek", "hour"]), ("route", ["routeId"]), ("all", [])):
        per_batch = slot.groupBy("batch_id", *keys).agg(F.sum("total").alias("total"), F.sum("n").alias("n")) \
            .withColumn("everything", F.lit(0))
        before = ordered.running_totals(per_batch, keys or ["everything"], "batch_id", ["total", "n"])
        average = F.when(F.col("before_n") > 0, F.col("before_total") / F.col("before_n"))
        slot = slot.join(before.select("batch_id", *keys, average.alias(f"by_{name}")), ["batch_id", *keys])
    basis = F.when(F.col("by_slot").isNotNull(), "slot").when(F.col("by_route").isNotNull(), "route") \
        .when(F.col("by_all").isNotNull(), "all")
    return rows.join(slot.drop("total", "n"), ["batch_id", "routeId", "dayOfWeek", "hour"]).select(
        "batch_id", "routeId", "dayOfWeek", "hour", "label",
        F.coalesce("by_slot", "by_route", "by_all").alias("prediction"), basis.alias("basis"))
