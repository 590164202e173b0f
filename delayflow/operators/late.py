"""An online model that takes in training batches which landed after newer ones, at the place where they belong.

Each delivery of messages adds to three tables: which messages were seen, the sums per batch that a gradient step needs,
and snapshots. As sums can be added up, a late point joins its batch without the batch's other points. Training then
goes on from the newest snapshot before the earliest new point, over one small row per batch. For each batch the newest
delivery's snapshot holds.

A delivery reads only what earlier ones wrote, so it can be repeated after a failure. Messages that were seen before
add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayflow import settings
from delayflow.functions.split import is_train, point_split_key
from delayflow.operators import decode, online
from delayflow.sources import tables

KEYS = "msg_partition int, msg_offset bigint"
SNAPSHOTS = "batch_id bigint, w array<double>, n_cum bigint"


def _deliveries(spark: SparkSession, path: str, schema: str, upto: int) -> DataFrame:
    """What deliveries 0 to ``upto`` wrote, with their number ``delivery``."""
    if upto < 0:
        return spark.createDataFrame([], f"{schema}, delivery int")
    return spark.read.schema(f"{schema}, delivery int").option("basePath", path) \
        .parquet(*[f"{path}/delivery={number}" for number in range(upto + 1)])


def _newest(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("batch_id").agg(F.max_by(F.struct("w", "n_cum", "delivery"), "delivery").alias("s")) \
        .select("batch_id", "s.*")


def fold_in(messages: DataFrame, folder: str, delivery: int, scaler: list[tuple[float, float]],
            step: float = settings.STEP_SIZE) -> None:
    """Train the standardised model at ``folder`` on a delivery of messages; deliveries are numbered from 0."""
    spark = messages.sparkSession
    seen = _deliveries(spark, f"{folder}/seen", KEYS, delivery - 1)
    new = tables.distinct_messages(messages).join(seen, tables.MESSAGE_KEY, "left_anti")
    new.select(*tables.MESSAGE_KEY).write.mode("overwrite").parquet(f"{folder}/seen/delivery={delivery}")

    points = decode.decode_training(new)
    key = point_split_key(settings.SPLIT_SALT, F.col("batch_id"), F.col("label"), F.col("features"))
    design = online.design_columns(F.col("features"), len(scaler), scaler, True)
    own = online.batch_moments(points, design, is_train(key))
    own.write.mode("overwrite").parquet(f"{folder}/moments/delivery={delivery}")
    schema = ", ".join(f"{name} {kind}" for name, kind in own.dtypes)
    moments = _deliveries(spark, f"{folder}/moments", schema, delivery)
    first = moments.where((F.col("delivery") == delivery) & (F.col("n") > 0)).agg(F.min("batch_id")).first()[0]

    target = f"{folder}/snapshots/delivery={delivery}"
    if first is None:
        spark.createDataFrame([], SNAPSHOTS).write.mode("overwrite").parquet(target)
        return
    earlier = _deliveries(spark, f"{folder}/snapshots", SNAPSHOTS, delivery - 1).where(F.col("batch_id") < first)
    start = _newest(earlier).agg(F.max_by(F.struct("w", "n_cum"), "batch_id")).first()[0]
    sums = [F.sum(name).alias(name) for name in own.columns if name != "batch_id"]
    tail = moments.where(F.col("batch_id") >= first).groupBy("batch_id").agg(*sums)
    scan = online.sgd_scan_exact(tail, len(design), step, *([list(start["w"]), start["n_cum"]] if start else []))
    scan.where("n > 0").select("batch_id", "w", "n_cum").write.mode("overwrite").parquet(target)


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The model after each training batch, with the batch's training points and how many of them came late.

    ``revised`` is true from the first batch with late training points on.
    """
    moments = spark.read.parquet(f"{folder}/moments").groupBy("batch_id").agg(
        F.sum("n").alias("n_train"), F.sum(F.when(F.col("delivery") > 0, F.col("n")).otherwise(0)).alias("n_late"))
    first = moments.agg(F.min(F.when(F.col("n_late") > 0, F.col("batch_id")))).first()[0]
    revised = F.lit(False) if first is None else F.col("batch_id") >= first
    return _newest(spark.read.parquet(f"{folder}/snapshots")).join(moments, "batch_id").select(
        "batch_id", F.col("w")[0].alias("intercept"), F.expr("slice(w, 2, size(w) - 1)").alias("weights"),
        "n_train", "n_late", revised.alias("revised"))
