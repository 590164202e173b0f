"""Jobs over the landed refined archive: wire encodings, feature tables and archive health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayflow.functions import codec
from delayflow.functions.features import model_feature_columns, model_features, tree_features
from delayflow.functions.labels import label_high, label_low, label_passes
from delayflow.operators import ordered
from delayflow.session import written
from delayflow.sources import tables

BATCHES_PER_WEEK = 60_480  # a landing batch holds ten seconds
FEATURE_NAMES = ["route", "stop", "month", "day_of_week", "hour", "alert", "temperature", "precipitation", "visibility"]


def _finite_row(cols: list[str]) -> F.Column:
    ok = F.lit(True)
    for c in cols:
        ok = ok & (F.col(c).isNull() | (~F.isnan(c) & (F.abs(F.col(c)) != F.lit(float("inf")))))
    return ok


DOUBLE_FIELDS = ["temperature", "humidity", "pressure", "snow", "rain", "visibility", "label"]


def encode_refined_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archive row as one flat JSON object of its 13 fields (null fields omitted), beside its batch_id.

    Rows holding NaN or infinity cannot be written as JSON numbers; they are left to ``refined_json_rejects``.
    """
    a = tables.refined_archive(spark, data_dir)
    return a.where(_finite_row(DOUBLE_FIELDS)).select("batch_id", codec.refined_json().alias("value"))


def refined_json_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows that hold a non-finite double and so are not encoded."""
    return tables.refined_archive(spark, data_dir).where(~_finite_row(DOUBLE_FIELDS))


def encode_training_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passing archive rows as training-point JSON: label and the nine-feature vector."""
    p = tables.passing_archive(spark, data_dir)
    return p.select("batch_id", codec.training_json(F.col("label"), model_features()).alias("value"))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passing archive rows with the nine model features as separate double columns."""
    p = tables.passing_archive(spark, data_dir)
    return p.select("batch_id", *[c.alias(n) for c, n in zip(model_feature_columns(), FEATURE_NAMES)],
                    F.col("label").cast("double").alias("label"))


def tree_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passing archive rows with the regression tree's eleven features as one array."""
    p = tables.passing_archive(spark, data_dir)
    return p.select("batch_id", F.col("label"), tree_features().alias("features"))


def archive_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive batch: rows, rows missing an id, labels at or below 0, at or above the bound, and usable rows."""
    a = tables.refined_archive(spark, data_dir)
    ids = F.col("routeId").isNotNull() & F.col("stopId").isNotNull()
    return a.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(~ids).alias("n_null_ids"),
        F.count_if(label_low(F.col("label"))).alias("n_low"), F.count_if(label_high(F.col("label"))).alias("n_high"),
        F.count_if(ids & label_passes(F.col("label"))).alias("n_usable"))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week and model feature: how far the week's distribution lies from the first week's.

    ``distance`` is the largest gap between the shares of rows up to a value (the Kolmogorov-Smirnov distance). It is worked
    out from value counts: the first week's share grows between two values of another week, so the gap is widest
    at one of the week's values or just below one.
    """
    rows = feature_vectors(spark, data_dir).withColumn("week", F.expr(f"batch_id div {BATCHES_PER_WEEK}"))
    counts = written(rows.select("week", F.inline(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(name).alias("value")) for name in FEATURE_NAMES])))
        .groupBy("week", "feature", "value").agg(F.count(F.lit(1)).alias("n")), "value_counts")
    first = counts.agg(F.min("week")).first()[0]
    base = ordered.running_totals(counts.groupBy("feature", "value").agg(
        F.sum(F.when(F.col("week") == F.lit(first), F.col("n")).otherwise(0)).alias("base")), ["feature"], "value", ["base"])
    own = ordered.running_totals(counts, ["week", "feature"], "value", ["n"])
    totals = counts.groupBy("week", "feature").agg(F.sum("n").alias("n_rows"),
                                                   (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean"))
    n_base = totals.where(F.col("week") == F.lit(first)).select("feature", F.col("n_rows").alias("n_base"))
    below = F.col("before_n") / F.col("n_rows") - F.col("before_base") / F.col("n_base")
    upto = (F.col("before_n") + F.col("n")) / F.col("n_rows") - (F.col("before_base") + F.col("base")) / F.col("n_base")
    return own.join(base, ["feature", "value"]).join(totals, ["week", "feature"]).join(n_base, "feature") \
        .groupBy("week", "feature").agg(F.first("n_rows").alias("n_rows"), F.first("mean").alias("mean"),
                                        F.max(F.greatest(F.abs(below), F.abs(upto))).alias("distance"))
