"""The learner as a Structured Streaming job.

Per micro-batch (``foreachBatch``): decode training messages (refused ones to
a quarantine), store the decoded points by batch_id, split them 70/30, take one
gradient step per landing batch, score the test points with the weights that
include their batch's step, and write predictions, per-batch MSE and one
weight snapshot per training batch.

The model state is the snapshot table itself. A micro-batch starts from the
newest snapshot whose batch_id is below its own first batch and recomputes
every stored batch from there, so a replayed micro-batch never applies a step
twice, and a late batch that lands after newer ones is folded in at its place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayflow import settings
from delayflow.functions.features import dot, squared_error
from delayflow.functions.split import is_train, point_split_key
from delayflow.operators import decode, online
from delayflow.sources import tables
from delayflow.streaming import merged
from delayflow.streaming.sinks import newest_since, whole_batches, write_micro_batch

DIM = 9
POINT_SCHEMA = "msg_partition int, msg_offset bigint, label double, features array<double>, is_train boolean, " \
               "batch_id bigint"
STATES = "batch_id bigint, weights array<double>, n_train bigint, micro_batch bigint"


def _newest_snapshots(rows: DataFrame) -> DataFrame:
    return rows.groupBy("batch_id").agg(F.max_by(F.struct("weights", "n_train", "micro_batch"), "micro_batch").alias("s")) \
        .select("batch_id", "s.*")


def _start_state(spark: SparkSession, out_dir: str, first_batch: int, epoch: int) -> tuple[list[float] | None, int]:
    """Weights and training points before ``first_batch``, from the newest snapshot of the batch before it."""
    earlier = merged.read_until(spark, f"{out_dir}/states", STATES, epoch - 1).where(F.col("batch_id") < first_batch)
    last = earlier.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None, 0
    state = _newest_snapshots(earlier.where(F.col("batch_id") == last)).first()
    return list(state["weights"]), int(state["n_train"])


def learn_micro_batch(batch: DataFrame, out_dir: str, epoch: int,
                      on_sink: Callable[[str], None] | None = None) -> None:
    """Train on one micro-batch of landed training messages and replace its outputs."""
    spark = batch.sparkSession
    parsed = decode.parse_training(tables.dealt(whole_batches(
        batch.select("msg_partition", "msg_offset", "batch_id", "payload"), f"{out_dir}/landed", epoch))) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_micro_batch(tables.distinct_messages(parsed.where(F.col("reason").isNotNull())
                                                 .select(*decode.REJECT_COLUMNS)), f"{out_dir}/rejects", epoch)
        pts = tables.distinct_messages(parsed.where(F.col("reason").isNull()).select(*decode.TRAINING_COLUMNS))
        key = point_split_key(settings.SPLIT_SALT, F.col("batch_id"), F.col("label"), F.col("features"))
        write_micro_batch(pts.withColumn("is_train", is_train(key)), f"{out_dir}/points", epoch)
        if on_sink:
            on_sink("points")
        first = pts.agg(F.min("batch_id")).first()[0]
    finally:
        parsed.unpersist()
    if first is None:
        merged.write_part(spark.createDataFrame([], STATES), f"{out_dir}/states", STATES, epoch, _newest_snapshots)
        return
    w0, n0 = _start_state(spark, out_dir, first, epoch)
    stored = newest_since(spark, f"{out_dir}/points", f"{out_dir}/landed", POINT_SCHEMA, first, epoch)
    scan = online.sgd_scan_exact(
        online.batch_moments(stored, online.design_columns(F.col("features"), DIM, None, False), F.col("is_train")),
        DIM, settings.STEP_SIZE, w0, n0).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first_bad = online.first_non_finite(scan)
        good = online.before(scan, first_bad)
        test = online.before(stored.where(~F.col("is_train")), first_bad)
        preds = test.join(good.select("batch_id", "w"), "batch_id").select(
            "msg_partition", "msg_offset", "batch_id", "label", dot(F.col("w"), F.col("features")).alias("prediction"))
        write_micro_batch(preds, f"{out_dir}/predictions", epoch)
        if on_sink:
            on_sink("predictions")
        mse = preds.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_test"),
                                            F.avg(squared_error(F.col("label"), F.col("prediction"))).alias("mse"))
        write_micro_batch(mse, f"{out_dir}/mse", epoch)
        snaps = good.where(F.col("n") > 0).select("batch_id", F.col("w").alias("weights"),
                                                  F.col("n_cum").alias("n_train"))
        write_micro_batch(snaps, f"{out_dir}/snapshots", epoch)
        merged.write_part(snaps.withColumn("micro_batch", F.lit(epoch).cast("bigint")), f"{out_dir}/states", STATES, epoch,
                          _newest_snapshots)
        if on_sink:
            on_sink("snapshots")
    finally:
        scan.unpersist()
    if first_bad is not None:
        raise online.ModelDiverged(first_bad)


def start_learner(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                  files_per_trigger: int | None = None, glob: str | None = None, available_now: bool = True,
                  processing_time: str = "1 second", on_sink: Callable[[int, str], None] | None = None):
    """Start the learner stream over landed training files at ``source``."""
    reader = spark.readStream.schema(tables.TRAINING_LOG_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)

    def process(batch: DataFrame, epoch_id: int) -> None:
        hook = (lambda sink: on_sink(epoch_id, sink)) if on_sink else None
        learn_micro_batch(batch, out_dir, epoch_id, hook)

    writer = reader.parquet(source).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_training_decoder(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                           files_per_trigger: int | None = None, glob: str | None = None, available_now: bool = True,
                           processing_time: str = "1 second"):
    """Continuously decode training messages into typed points and a quarantine, both by batch_id."""
    reader = spark.readStream.schema(tables.TRAINING_LOG_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)

    def process(batch: DataFrame, epoch_id: int) -> None:
        parsed = decode.parse_training(tables.dealt(whole_batches(
            batch.select("msg_partition", "msg_offset", "batch_id", "payload"), f"{out_dir}/landed", epoch_id)))
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_micro_batch(tables.distinct_messages(parsed.where(F.col("reason").isNull())
                                                     .select(*decode.TRAINING_COLUMNS)), f"{out_dir}/points", epoch_id)
            write_micro_batch(tables.distinct_messages(parsed.where(F.col("reason").isNotNull())
                                                     .select(*decode.REJECT_COLUMNS)), f"{out_dir}/rejects", epoch_id)
        finally:
            parsed.unpersist()

    writer = reader.parquet(source).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
