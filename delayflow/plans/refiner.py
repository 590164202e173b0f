"""Refiner jobs over the whole observation log, with batch_id as the micro-batch.

Each function reads the landed log from ``data_dir`` and returns a lazy
DataFrame; nothing is collected. They share one chain of operators:
distinct messages -> decode -> group per batch and visit -> parse ids -> label filter -> gate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delayflow.functions.features import model_features
from delayflow.functions.ids import route_number, stop_number
from delayflow.functions.labels import label_passes
from delayflow.operators import decode, refine
from delayflow.session import run_folder, written
from delayflow.sources import tables
from delayflow.streaming.sinks import replace_batches


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.observation_messages(spark, data_dir)


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_observations(_messages(spark, data_dir))


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return refine.aggregate_visits(observations(spark, data_dir))


def refined(spark: SparkSession, data_dir: str) -> DataFrame:
    return refine.refine(visits(spark, data_dir))


def decode_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted observation messages as 18 typed fields, one row per distinct message."""
    return observations(spark, data_dir)


def observation_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refused observation messages with a reason (not_json or bad_value) and the original payload, as a table."""
    refused = decode.observation_rejects(_messages(spark, data_dir))
    return replace_batches(refused, out_dir or run_folder(spark, "observation_rejects"), "rejects")


def aggregate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and visit key: weather and speed averages, delay sums, highest alert and message count."""
    return visits(spark, data_dir)


def parse_route_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw route id of accepted messages with its route number (null when unparseable)."""
    ids = observations(spark, data_dir).select("routeId").distinct()
    return ids.select("routeId", route_number(F.col("routeId")).alias("route_no"))


def parse_stop_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw stop id of accepted messages with its stop number (null when unparseable)."""
    ids = observations(spark, data_dir).select("stopId").distinct()
    return ids.select("stopId", stop_number(F.col("stopId")).alias("stop_no"))


def refine_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refined rows: parsed ids, weather averages, highest alert and summed departure delay as label."""
    return refined(spark, data_dir)


def id_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Visits whose route or stop id does not parse, kept aside in a table instead of failing the batch."""
    refused = refine.id_rejects(visits(spark, data_dir))
    return replace_batches(refused, out_dir or run_folder(spark, "id_rejects"), "visit_rejects")


def filter_labels(spark: SparkSession, data_dir: str, low: float | None = None,
                  high: float | None = None) -> DataFrame:
    """Refined rows with a label strictly inside the training bounds."""
    return refine.filter_labels(refined(spark, data_dir), low, high)


def batch_pass_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch with accepted messages: refined rows, passing rows, bad-id visits and the publish flag."""
    v = visits(spark, data_dir)
    numbered = v.select("batch_id", route_number(F.col("routeId")).alias("r"),
                        stop_number(F.col("stopId")).alias("s"), F.col("sum_departureDiff").alias("label"))
    good = F.col("r").isNotNull() & F.col("s").isNotNull()
    per_batch = numbered.groupBy("batch_id").agg(
        F.count_if(good).alias("n_refined"),
        F.count_if(good & label_passes(F.col("label"))).alias("n_passing"),
        F.count_if(~good).alias("n_rejected_visits"),
    )
    return per_batch.select("batch_id", "n_refined", "n_passing", "n_rejected_visits",
                            (F.col("n_passing") > 0).alias("published"))


def gated_archive(spark: SparkSession, data_dir: str, gate_archive: bool = True, out_dir: str | None = None) -> DataFrame:
    """The archive table: all refined rows of published batches (labels unfiltered); of every batch when gate_archive is
    False. A rerun into the same ``out_dir`` replaces its batches."""
    r = refined(spark, data_dir)
    return replace_batches(refine.gate(r, r) if gate_archive else r, out_dir or run_folder(spark, "gated_archive"), "archive")


def _training_feed(rows: DataFrame) -> DataFrame:
    return refine.filter_labels(rows).select("batch_id", F.col("label"), model_features().alias("features"))


def gated_training_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The training feed: passing refined rows as labelled nine-feature points; a batch with a passing row is published."""
    feed = _training_feed(refined(spark, data_dir))
    return replace_batches(feed, out_dir or run_folder(spark, "gated_training_feed"), "training_feed")


def held_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches with refined rows but no passing row, which are therefore not published."""
    r = refined(spark, data_dir)
    per_batch = r.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_refined"),
        F.count_if(label_passes(F.col("label"))).alias("n_passing"),
        F.min("label").alias("min_label"),
        F.max("label").alias("max_label"),
    )
    return per_batch.where(F.col("n_passing") == 0).select("batch_id", "n_refined", "min_label", "max_label")


def refiner_backfill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One batch run over the whole log with all outputs of the stream; returns the training feed.

    Writes ``archive``, ``training_feed``, ``rejects`` and ``visit_rejects`` to ``out_dir``, each by batches that a rerun
    replaces.
    """
    folder = out_dir or run_folder(spark, "refiner_backfill")
    grouped = written(visits(spark, data_dir), "visits")
    rows = refine.refine(grouped)
    observation_rejects(spark, data_dir, folder)
    replace_batches(refine.id_rejects(grouped), folder, "visit_rejects")
    replace_batches(refine.gate(rows, rows), folder, "archive")
    return replace_batches(_training_feed(rows), folder, "training_feed")


def visit_final_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stop visit's newest delay reading beside the sum over its messages, which repeated messages inflate.

    A visit's messages are taken together over the whole log. The newest is the last to arrive; of those that arrived
    at once, the one with the largest partition and offset.
    """
    columns = ["msg_partition", "msg_offset", "batch_id", "payload", "msg_ts"]
    accepted = decode.decode_observations(tables.observation_messages(spark, data_dir, columns), carried=("msg_ts",))
    return accepted.groupBy(*refine.VISIT_KEYS).agg(
        F.count(F.lit(1)).alias("n_messages"), F.sum("departureDiff").alias("summed_delay"),
        F.max_by("departureDiff", F.struct("msg_ts", "msg_partition", "msg_offset")).alias("final_delay")) \
        .select("month", "dayOfWeek", "lastUpdateTime", "routeId", "tripId", "stopId", "hour", "n_messages",
                "summed_delay", "final_delay")


def batch_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Up to ``rows`` visits fit for training of every batch, for a look at what is about to be published.

    Which ones is left open. Tasks pick from their own share first, so no task sees more than a few rows of a large batch
    from each of the others.
    """
    passing = refine.filter_labels(refined(spark, data_dir)).withColumn("_row", F.monotonically_increasing_id())
    return passing.withColumn("_place", F.row_number().over(Window.partitionBy("batch_id").orderBy("_row"))) \
        .where(F.col("_place") <= rows).select(*refine.REFINED_COLUMNS)


def strict_refiner(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive under strict ids: a batch with a visit whose route or stop id doesn't parse publishes nothing.

    The failed batches and their ids are reported in the table ``failed_batches`` in this run's folder.
    """
    grouped = written(visits(spark, data_dir), "visits")
    archive, failed = refine.strict(grouped, run_folder(spark, "strict_refiner"))
    return refine.gate(archive, archive).join(failed, "batch_id", "left_anti").select(*refine.REFINED_COLUMNS)
