"""Batch readers for the landed tables.

Every reader selects only the columns a job needs, so the Parquet scan's
ReadSchema stays narrow and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OBSERVATION_LOG = "observation_log"
TRAINING_LOG = "training_log"
LATE_TRAINING_LOG = "late_training_log"
REFINED_ARCHIVE = "refined_archive"
MODEL_SNAPSHOTS = "model_snapshots"

OBSERVATION_LOG_SCHEMA = (
    "msg_partition int, msg_offset bigint, msg_ts timestamp, batch_id bigint, msg_key string, payload string"
)
TRAINING_LOG_SCHEMA = "msg_partition int, msg_offset bigint, msg_ts timestamp, batch_id bigint, payload string"
REFINED_SCHEMA = (
    "batch_id bigint, month int, dayOfWeek int, hour int, routeId int, stopId int, temperature double, "
    "humidity double, pressure double, snow double, rain double, visibility double, alert tinyint, label double"
)
SNAPSHOT_SCHEMA = (
    "model_name string, batch_id bigint, weights array<double>, n_train bigint, feature_mean array<double>, "
    "feature_scale array<double>, intercept double, created_at timestamp"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


MESSAGE_KEY = ["msg_partition", "msg_offset"]


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition a scan on ``keys`` when it has fewer splits than the cluster has cores.

    A log landed as a few large row groups scans in a handful of tasks; the
    JSON decoding that follows is the expensive step, so it is spread first.
    The exchange is keyed on the message key, which is the one the landing
    de-duplication needs anyway, so it replaces rather than adds a shuffle.
    On a large log with many splits the scan is left as it is.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, *keys)
    return df


def dealt(messages: DataFrame) -> DataFrame:
    """Messages dealt out to all cores before they are decoded, even if they lie in one row group of one file."""
    parts = max(messages.sparkSession.sparkContext.defaultParallelism, messages.rdd.getNumPartitions())
    return messages.repartition(parts, *MESSAGE_KEY)


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per landed message: rows equal in (msg_partition, msg_offset) are copies of one message.

    Retries of a message carry new offsets and are kept; only landing copies go.
    The shuffle is keyed by offsets, which are spread evenly whatever the skew of
    routes or batches. Copies are identical in every column, so this can run
    before or after decoding with the same result.
    """
    return log.dropDuplicates(MESSAGE_KEY)


def observation_messages(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The landed observation log (copies included), spread for decoding."""
    cols = columns or ["msg_partition", "msg_offset", "batch_id", "payload"]
    return spread(read_table(spark, data_dir, OBSERVATION_LOG, cols), MESSAGE_KEY)


def training_messages(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
                      table: str = TRAINING_LOG) -> DataFrame:
    """A landed training log (copies included), spread for decoding."""
    cols = columns or ["msg_partition", "msg_offset", "batch_id", "payload"]
    return spread(read_table(spark, data_dir, table, cols), MESSAGE_KEY)


def refined_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REFINED_ARCHIVE)


def model_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_SNAPSHOTS)


def passing_archive(spark: SparkSession, data_dir: str, low: float | None = None,
                    high: float | None = None) -> DataFrame:
    """Archive rows a model can train on: both ids present and the label strictly inside the bounds."""
    from delayflow.functions.labels import label_passes
    return refined_archive(spark, data_dir).where(
        F.col("routeId").isNotNull() & F.col("stopId").isNotNull() & label_passes(F.col("label"), low, high)
    )
