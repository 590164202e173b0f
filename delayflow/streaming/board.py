"""A live board of departure delay for each route and hour.

Spark's state store remembers which messages were counted and each line's totals, so a message counts once, in the hour
that it belongs to, however late it or a copy of it arrives. Each micro-batch publishes the lines that it changed,
whole; the newest version of a line holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayflow.operators import decode
from delayflow.sources import tables
from delayflow.streaming import merged

LINES = "routeId string, hour_no bigint, n_messages bigint, mean_delay double, max_delay double, version bigint"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def delay_lines(messages: DataFrame) -> DataFrame:
    """Messages, average and largest departure delay per raw ``routeId`` and ``hour_no`` of the update time."""
    seen = decode.parse_observations(messages).where("reason is null") \
        .select("msg_partition", "msg_offset", "routeId", "lastUpdateTime", "departureDiff")
    return tables.distinct_messages(seen) \
        .groupBy("routeId", F.floor(F.col("lastUpdateTime") / 3600).cast("bigint").alias("hour_no")) \
        .agg(F.count(F.lit(1)).alias("n_messages"), F.avg("departureDiff").alias("mean_delay"),
             F.max("departureDiff").alias("max_delay"))


def _newest(lines: DataFrame) -> DataFrame:
    """The newest version of each line."""
    values = F.struct("n_messages", "mean_delay", "max_delay", "version")
    return lines.groupBy("routeId", "hour_no").agg(F.max_by(values, "version").alias("line")) \
        .select("routeId", "hour_no", "line.*")


def start_board(spark: SparkSession, source: str, board: str, checkpoint: str, files_per_trigger: int | None = None,
                available_now: bool = True, processing_time: str = "1 second"):
    """Start to keep the board at ``board`` from landed observation files at ``source``."""
    reader = spark.readStream.schema(tables.OBSERVATION_LOG_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)

    def publish(changed: DataFrame, epoch: int) -> None:
        merged.write_part(changed.withColumn("version", F.lit(epoch).cast("bigint")), board, LINES, epoch, _newest)

    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)  # what was counted outgrows memory; a query keeps the setting it began with
    try:
        writer = delay_lines(reader.parquet(source)).writeStream.outputMode("update").foreachBatch(publish) \
            .option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now
                else writer.trigger(processingTime=processing_time)).start()
    finally:
        spark.conf.set(STATE_STORE, before)


def read_board(spark: SparkSession, board: str) -> DataFrame:
    """The board as it stands: one row per ``routeId`` and ``hour_no``."""
    newest = merged.newest_part(spark, board)
    lines = merged.read_until(spark, board, LINES, -1 if newest is None else newest)
    return _newest(lines).drop("version")
