"""Learner jobs over the whole training log, with batch_id as the micro-batch.

Training points are decoded from the log, split 70/30 by a content hash,
and fed to the online linear model one gradient step per batch (see
``delayflow.operators.online`` for how the sequential recurrence runs as a
distributed scan). Test points are scored with weights that already include
their own batch's step.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delayflow import settings
from delayflow.functions.features import dot, squared_error
from delayflow.functions.split import is_train, point_split_key
from delayflow.operators import decode, late, online, ordered
from delayflow.session import run_folder, written
from delayflow.sources import tables
from delayflow.streaming.sinks import replace_batches

DIM = 9


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.training_messages(spark, data_dir)


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_training(_messages(spark, data_dir))


def split_points(pts: DataFrame, salt: str = settings.SPLIT_SALT) -> DataFrame:
    key = point_split_key(salt, F.col("batch_id"), F.col("label"), F.col("features"))
    return pts.withColumn("is_train", is_train(key))


def decode_training_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted training messages as label and nine-element feature vector."""
    return points(spark, data_dir)


def training_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refused training messages with the first reason that applies and the payload unchanged, as a table."""
    refused = decode.training_rejects(_messages(spark, data_dir))
    return replace_batches(refused, out_dir or run_folder(spark, "training_rejects"), "rejects")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded point with is_train from the repeatable 70/30 content-hash split."""
    return split_points(points(spark, data_dir))


def independent_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two independent 70/30 draws (salts 42 and 43), so a point can be in both shares or in neither."""
    pts = points(spark, data_dir)
    train_key = point_split_key(settings.SPLIT_SALT, F.col("batch_id"), F.col("label"), F.col("features"))
    test_key = point_split_key(settings.TEST_SALT, F.col("batch_id"), F.col("label"), F.col("features"))
    return pts.select("msg_partition", "msg_offset", "batch_id", is_train(train_key).alias("in_train"),
                      (~is_train(test_key)).alias("in_test"))


# --- scaler -------------------------------------------------------------------------------------

def scaler_of(features_df: DataFrame, dim: int = DIM) -> list[tuple[float, float]]:
    """(mean, population std) of each feature position, from one aggregate row."""
    aggs = []
    for i in range(dim):
        aggs += [F.avg(F.col("features")[i]).alias(f"m{i}"), F.stddev_pop(F.col("features")[i]).alias(f"s{i}")]
    row = features_df.agg(*aggs).first()
    return [(float(row[f"m{i}"] or 0.0), float(row[f"s{i}"] or 0.0)) for i in range(dim)]


def feature_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation of each of the nine features over all accepted points."""
    pts = points(spark, data_dir)
    stats = [F.struct(F.lit(i).alias("position"), F.avg(F.col("features")[i]).alias("mean"),
                      F.stddev_pop(F.col("features")[i]).alias("std")) for i in range(DIM)]
    row = pts.agg(F.array(*stats).alias("s"), F.count(F.lit(1)).alias("n"))
    return row.select(F.inline("s"), "n").select("position", "mean", F.coalesce("std", F.lit(0.0)).alias("std"), "n")


# --- online model ----------------------------------------------------------------------------------

def online_scan(split: DataFrame, scaler: list[tuple[float, float]] | None = None,
                w0: list[float] | None = None, n0: int = 0, dim: int = DIM) -> DataFrame:
    """Weights after every batch that has points; standardised with intercept when a scaler is given."""
    intercept = scaler is not None
    design = online.design_columns(F.col("features"), dim, scaler, intercept)
    moments = online.batch_moments(split, design, F.col("is_train"))
    return online.sgd_scan_exact(moments, len(design), settings.STEP_SIZE, w0, n0)


def _raw_scan(spark: SparkSession, data_dir: str, keep_points: bool = False) -> tuple[DataFrame, DataFrame, int | None]:
    """The split points, the raw model's scan and the first batch with non-finite weights.

    ``keep_points`` writes the decoded points, for jobs that go on to score them.
    """
    split = split_points(points(spark, data_dir))
    split = written(split, "points") if keep_points else split
    scan = online_scan(split)
    return split, scan, online.first_non_finite(scan)


def online_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-feature weights after each training batch, stopping before the first non-finite weights.

    The streaming learner raises ``ModelDiverged`` at that batch; this report
    returns the rows up to it.
    """
    _, scan, first_bad = _raw_scan(spark, data_dir)
    rows = online.before(scan.where(F.col("n") > 0), first_bad)
    return rows.select("batch_id", F.col("w").alias("weights"), F.col("n").alias("n_train"))


def predictions_of(split: DataFrame, scan: DataFrame, first_bad: int | None,
                   scaler: list[tuple[float, float]] | None = None) -> DataFrame:
    """Test points scored with the weights after their own batch's step (train, then score)."""
    test = online.before(split.where(~F.col("is_train")), first_bad)
    weights = scan.select("batch_id", "w")
    joined = test.join(weights, "batch_id")
    if scaler is None:
        prediction = dot(F.col("w"), F.col("features"))
    else:
        design = F.array(*online.design_columns(F.col("features"), DIM, scaler, True))
        prediction = dot(F.col("w"), design)
    return joined.select("msg_partition", "msg_offset", "batch_id", "label", prediction.alias("prediction"))


def online_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The prediction table: each test point's prediction from the raw model, for batches before the weights overflow."""
    split, scan, first_bad = _raw_scan(spark, data_dir, keep_points=True)
    return replace_batches(predictions_of(split, scan, first_bad), out_dir or run_folder(spark, "online_predictions"),
                           "predictions")


def mse_of(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(squared_error(F.col("label"), F.col("prediction"))).alias("mse"))


def online_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of each batch's own test points (not cumulative)."""
    return mse_of(online_predictions(spark, data_dir))


def rolling_of(mse: DataFrame, window: int = 10) -> DataFrame:
    sums = ordered.trailing_sums(mse.select("batch_id", (F.col("n_test") * F.col("mse")).alias("sse"), "n_test"),
                                 ["sse", "n_test"], window)
    return sums.select("batch_id", (F.col("sum_sse") / F.col("sum_n_test")).alias("rolling_mse"),
                       F.col("sum_n_test").cast("bigint").alias("n_test_window"))


def rolling_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-point-weighted MSE over each evaluated batch and up to nine evaluated batches before it."""
    return rolling_of(online_mse(spark, data_dir))


def weight_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the raw model's weights first overflow, how many steps it took and the largest weight before."""
    _, scan, first_bad = _raw_scan(spark, data_dir)
    trained = scan.where(F.col("n") > 0)
    biggest = F.array_max(F.transform(F.col("w"), lambda x: F.abs(x)))
    if first_bad is None:
        return trained.agg(F.lit(None).cast("bigint").alias("steps_taken"),
                           F.lit(None).cast("bigint").alias("first_bad_batch"),
                           F.max(biggest).alias("max_abs_weight"))
    upto = trained.where(F.col("batch_id") <= F.lit(first_bad))
    return upto.agg(F.count(F.lit(1)).alias("steps_taken"), F.lit(first_bad).cast("bigint").alias("first_bad_batch"),
                    F.max(F.when(F.col("batch_id") < F.lit(first_bad), biggest)).alias("max_abs_weight"))


def standardized_online_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the standardised model with intercept after each training batch (it converges)."""
    pts = written(points(spark, data_dir), "points")
    scaler = scaler_of(pts)
    scan = online_scan(split_points(pts), scaler)
    return scan.where(F.col("n") > 0).select(
        "batch_id", F.col("w")[0].alias("intercept"), F.slice("w", 2, DIM).alias("weights"),
        F.col("n").alias("n_train"))


def learner_late_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots of the standardised model after batches that landed late were folded in at their place.

    The training log is learned first; its scaler stays. Snapshots before the earliest late batch stay as they are, all
    later ones are worked out anew from there.
    """
    folder = run_folder(spark, "learner_late_batches")
    log = tables.training_messages(spark, data_dir)
    scaler = scaler_of(decode.decode_training(log))
    late.fold_in(log, folder, 0, scaler)
    late.fold_in(tables.training_messages(spark, data_dir, table=tables.LATE_TRAINING_LOG), folder, 1, scaler)
    return late.read_snapshots(spark, folder)


def step_size_search(spark: SparkSession, data_dir: str,
                     steps: tuple[float, ...] = (0.0001, 0.001, 0.01, 0.1)) -> DataFrame:
    """Test error of the standardised model for each gradient step, and which step is best.

    Points are read once, into sums per batch. The error of any weights on a batch's test points follows from these
    sums alone, so every further step costs a scan over one small row per batch.
    """
    pts = written(points(spark, data_dir), "points")
    design = online.design_columns(F.col("features"), DIM, scaler_of(pts), True)
    split, dim = split_points(pts), len(design)
    train = written(online.batch_moments(split, design, F.col("is_train")), "moments")
    test = written(online.batch_moments(split, design, ~F.col("is_train")).join(
        split.groupBy("batch_id").agg(F.sum(F.when(~F.col("is_train"), F.col("label") * F.col("label"))).alias("yy")),
        "batch_id").where("n > 0").withColumnRenamed("n", "n_test"), "moments")
    w = F.col("w")
    error = F.col("yy") - 2 * sum(w[i] * F.col(f"c_{i}") for i in range(dim)) + sum(
        (1 if i == j else 2) * w[i] * w[j] * F.col(f"a_{i}_{j}") for i in range(dim) for j in range(i, dim))
    rows = []
    for step in steps:
        scan = online.sgd_scan_exact(train, dim, step).select("batch_id", "w", "finite")
        finite = F.coalesce(F.bool_and(F.col("finite")), F.lit(True))
        rows.append(scan.join(test, "batch_id", "left").agg(
            F.lit(float(step)).alias("step"), F.coalesce(F.sum("n_test"), F.lit(0)).cast("bigint").alias("n_scored"),
            F.when(finite, F.sum(error) / F.sum("n_test")).alias("mse")))
    found = reduce(DataFrame.unionByName, rows).withColumn(
        "mse", F.when(~F.isnan("mse") & (F.abs("mse") < float("inf")), F.greatest("mse", F.lit(0.0))))
    best = F.min(F.when(F.col("mse").isNotNull(), F.struct("mse", "step"))).over(Window.partitionBy())
    return found.withColumn("chosen", F.coalesce(best["step"] == F.col("step"), F.lit(False)))


def learner_backfill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weight snapshots one batch run over the whole log gives: one per training batch, n_train cumulative.

    Writes ``snapshots``, ``predictions`` and ``mse`` to ``out_dir``, each by batches that a rerun replaces.
    """
    folder = out_dir or run_folder(spark, "learner_backfill")
    split, scan, first_bad = _raw_scan(spark, data_dir, keep_points=True)
    replace_batches(mse_of(replace_batches(predictions_of(split, scan, first_bad), folder, "predictions")), folder, "mse")
    rows = online.before(scan.where(F.col("n") > 0), first_bad)
    return replace_batches(rows.select("batch_id", F.col("w").alias("weights"), F.col("n_cum").alias("n_train")), folder,
                           "snapshots")


# --- least squares ---------------------------------------------------------------------------------

def least_squares_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact minimum-norm least-squares fit on standardised features with intercept, with train and test MSE.

    The normal equations need only X^T X and X^T y, one aggregate row of
    (10 x 10 + 10) numbers; the 10 x 10 solve runs on the driver.
    """
    pts = points(spark, data_dir)
    scaler = scaler_of(pts)
    split = split_points(pts)
    design = online.design_columns(F.col("features"), DIM, scaler, True)
    d = len(design)
    x = split.select(F.col("label").alias("y"), "is_train", *[c.alias(f"x{i}") for i, c in enumerate(design)])
    tr = x.where("is_train")
    aggs = [F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"a_{i}_{j}") for i in range(d) for j in range(d)]
    aggs += [F.sum(F.col("y") * F.col(f"x{i}")).alias(f"c_{i}") for i in range(d)]
    row = tr.agg(*aggs).first()
    a = np.array([[row[f"a_{i}_{j}"] or 0.0 for j in range(d)] for i in range(d)])
    c = np.array([row[f"c_{i}"] or 0.0 for i in range(d)])
    beta = np.linalg.pinv(a) @ c
    pred = F.lit(0.0)
    for i in range(d):
        pred = pred + F.lit(float(beta[i])) * F.col(f"x{i}")
    err = squared_error(F.col("y"), pred)
    return x.agg(
        F.lit(float(beta[0])).alias("intercept"),
        F.array(*[F.lit(float(b)) for b in beta[1:]]).alias("weights"),
        F.avg(F.when(F.col("is_train"), err)).alias("train_mse"),
        F.avg(F.when(~F.col("is_train"), err)).alias("test_mse"),
    )


# --- feed health -----------------------------------------------------------------------------------

def training_resend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads that arrive as two or more distinct messages, with first and last batch and acceptance."""
    msgs = tables.distinct_messages(_messages(spark, data_dir)).where(F.col("payload").isNotNull())
    parsed = decode.parse_training(msgs)
    return parsed.groupBy("payload").agg(
        F.count(F.lit(1)).alias("n_copies"), F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"), F.bool_and(F.col("reason").isNull()).alias("accepted"),
    ).where(F.col("n_copies") >= 2)
