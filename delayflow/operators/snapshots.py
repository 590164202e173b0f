"""Model snapshot tables: the versioned weights that scoring jobs read.

A snapshot row holds one model's weights after one training batch. Replayed
writes can leave identical duplicate rows, which count once. Standardised
models also carry their fixed scaler (feature_mean, feature_scale) and intercept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delayflow.functions.features import model_feature_columns
from delayflow.streaming.sinks import read_table

COMPARED = "model_name string, batch_id bigint, n_scored bigint, mse double, chosen boolean"


def all_finite(values: Column) -> Column:
    return F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))


def snapshot_finite(weights: Column, intercept: Column) -> Column:
    fin_b = intercept.isNull() | (~F.isnan(intercept) & (F.abs(intercept) != F.lit(float("inf"))))
    return all_finite(weights) & fin_b


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per (model_name, batch_id): rows equal in those are copies of one write."""
    return snapshots.dropDuplicates(["model_name", "batch_id"])


def latest_usable(snapshots: DataFrame) -> DataFrame:
    """Per model: newest snapshot with all-finite weights, plus counts of snapshots and non-finite ones."""
    s = distinct_snapshots(snapshots).withColumn("finite", snapshot_finite(F.col("weights"), F.col("intercept")))
    best = F.max_by(F.struct("batch_id", "weights", "intercept", "n_train", "feature_mean", "feature_scale"),
                    F.when(F.col("finite"), F.col("batch_id")))
    return s.groupBy("model_name").agg(best.alias("b"), F.count(F.lit(1)).alias("n_snapshots"),
                                       F.count_if(~F.col("finite")).alias("n_bad")) \
        .select("model_name", "b.*", "n_snapshots", "n_bad")


def asof_batches(keys: DataFrame, events: DataFrame, group_cols: list[str] | None = None,
                 buckets: int | None = None) -> DataFrame:
    """For each (group, batch_id) in ``keys``, the largest ``event_batch`` of ``events`` strictly below it.

    Both inputs are per-batch tables (one row per key), so they are small next
    to the data rows. They are cut into batch_id ranges; within a range a
    running max finds the latest earlier event, and each range starts from the
    latest event of all earlier ranges (one small row per range). The data
    rows are then matched to this mapping with an ordinary equi-join, so a
    batch holding many rows never has to sit in one window partition.
    """
    group_cols = group_cols or []
    spark = keys.sparkSession
    bounds = keys.select(F.col("batch_id").alias("k")).unionByName(events.select(F.col("event_batch").alias("k")))
    lo, hi = bounds.agg(F.min("k"), F.max("k")).first()
    if lo is None:
        return keys.select(*group_cols, "batch_id", F.lit(None).cast("bigint").alias("event_batch"))
    n_buckets = buckets or max(1, spark.sparkContext.defaultParallelism * 4)
    width = max(1, -(-(hi - lo + 1) // n_buckets))

    def bucket(c: Column) -> Column:
        return F.floor((c - F.lit(lo)) / F.lit(width)).cast("bigint")

    tagged = keys.select(*group_cols, F.col("batch_id").alias("k"), F.lit(0).alias("tag"),
                         F.lit(None).cast("bigint").alias("ev")) \
        .unionByName(events.select(*group_cols, F.col("event_batch").alias("k"), F.lit(1).alias("tag"),
                                   F.col("event_batch").alias("ev")))
    tagged = tagged.withColumn("bucket", bucket(F.col("k")))
    # Keys sort before events at the same batch, so an event never serves its own batch.
    w = Window.partitionBy(*group_cols, "bucket").orderBy("k", "tag").rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumn("local_ev", F.max("ev").over(w))
    per_bucket = events.groupBy(*group_cols, bucket(F.col("event_batch")).alias("bucket")) \
        .agg(F.max("event_batch").alias("bucket_max"))
    # Latest event of all earlier ranges: both sides hold at most one row per group and range,
    # so this small range join is bounded by the square of the range count.
    key_buckets = local.where(F.col("tag") == 0).select(*group_cols, "bucket").distinct()
    earlier = key_buckets.alias("kb").join(
        per_bucket.alias("c"), [F.col(f"kb.{g}") == F.col(f"c.{g}") for g in group_cols] +
        [F.col("c.bucket") < F.col("kb.bucket")], "left") \
        .groupBy(*[F.col(f"kb.{g}").alias(g) for g in group_cols], F.col("kb.bucket").alias("bucket")) \
        .agg(F.max("c.bucket_max").alias("before"))
    return local.where(F.col("tag") == 0).join(earlier, [*group_cols, "bucket"], "left").select(
        *group_cols, F.col("k").alias("batch_id"),
        F.greatest(F.col("local_ev"), F.col("before")).alias("event_batch"))


def prediction(weights: Column, intercept: Column, mean: Column, scale: Column, x: Column) -> Column:
    """w.x for raw models; intercept + sum w_j (x_j - mean_j) / scale_j for standardised ones (scale 0 terms omitted)."""
    raw = F.aggregate(F.zip_with(weights, x, lambda w, v: w * v), F.lit(0.0), lambda acc, t: acc + t)
    terms = F.zip_with(
        F.arrays_zip(weights.alias("w"), mean.alias("m"), scale.alias("s")), x,
        lambda p, v: F.when(p["s"] == 0, F.lit(0.0)).otherwise(p["w"] * (v - p["m"]) / p["s"]))
    std = F.coalesce(intercept, F.lit(0.0)) + F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)
    value = F.when(scale.isNull(), raw).otherwise(std)
    return F.when(snapshot_finite(weights, intercept), value)


def features_array() -> Column:
    return F.array(*model_feature_columns())


def compared(candidates: DataFrame, rows: DataFrame) -> DataFrame:
    """Each candidate snapshot's mean squared error over all ``rows`` (``label`` and features ``x``), and which is best.

    There is one candidate per model, a handful, so every row is scored by each in one pass.
    """
    found, totals = [], {"n_scored": F.count(F.lit(1))}
    for number, model in enumerate(candidates.collect()):
        weights, mean, scale = (F.lit(model[c]).cast("array<double>") for c in ("weights", "feature_mean", "feature_scale"))
        guess = prediction(weights, F.lit(model["intercept"]).cast("double"), mean, scale, F.col("x"))
        if model["feature_scale"] is not None and (model["intercept"] is None or model["feature_mean"] is None):
            guess = F.lit(None).cast("double")
        error = F.pow(F.col("label") - guess, F.lit(2.0))
        totals[f"mse_{number}"] = F.when(F.count(error) == F.count(F.lit(1)), F.avg(error))
        found.append(F.struct(F.lit(model["model_name"]).alias("model_name"), F.lit(model["batch_id"]).cast("bigint")
                              .alias("batch_id"), "n_scored", F.col(f"mse_{number}").alias("mse")))
    if not found:
        return candidates.sparkSession.createDataFrame([], COMPARED)
    report = rows.agg(*[column.alias(name) for name, column in totals.items()]).select(F.inline(F.array(*found)))
    best = F.min(F.when(F.col("mse").isNotNull(), F.struct("mse", "model_name"))).over(Window.partitionBy())
    return report.withColumn("chosen", F.coalesce(best["model_name"] == F.col("model_name"), F.lit(False)))


def publish(snapshot: DataFrame, path: str) -> None:
    """Publish a one-row snapshot in place of the one before.

    It becomes a new version in a file of its own, which appears in one step. Readers take the newest version, so they see
    the old model or the new one, never none. Nothing is published if ``snapshot`` has no row.
    """
    if snapshot.isEmpty():
        return
    before = published(snapshot.sparkSession, path)
    version = 0 if before is None else before.first()["version"] + 1
    snapshot.coalesce(1).withColumn("version", F.lit(version).cast("bigint")).write.mode("append").parquet(path)


def published(spark: SparkSession, path: str) -> DataFrame | None:
    """The snapshot that scoring jobs are to use, in one row with its ``version``; None before the first."""
    versions = read_table(spark, path)
    return None if versions is None else versions.orderBy(F.desc("version")).limit(1)
