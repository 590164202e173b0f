"""The refiner: group each micro-batch's observations into stop visits and refine them.

Grouping is per landing batch (batch_id is a key), so a visit whose messages
land in two batches gives two rows, and repeated messages are summed, never
deduplicated: the label is the sum of departure delays. Ids are parsed after
grouping and never regrouped, so refined rows carry no unique key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayflow.functions.ids import route_number, stop_number
from delayflow.functions.labels import label_passes

VISIT_KEYS = ["month", "dayOfWeek", "lastUpdateTime", "routeId", "tripId", "stopId", "hour"]
BATCH_VISIT_KEYS = ["batch_id", *VISIT_KEYS]
WEATHER = ["temperature", "humidity", "pressure", "snow", "rain", "visibility"]
REFINED_COLUMNS = ["batch_id", "month", "dayOfWeek", "hour", "routeId", "stopId", *WEATHER, "alert", "label"]


def aggregate_visits(observations: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per visit key: weather and speed averages, delay sums, highest alert, message count.

    The aggregate is partial on the map side, so a hot route or stop is
    collapsed before the shuffle; the group key includes trip and time, so no
    single key holds much of the data.
    """
    keys = keys or BATCH_VISIT_KEYS
    return observations.groupBy(*keys).agg(
        *[F.avg(c).alias(f"avg_{c}") for c in WEATHER],
        F.avg("value").alias("avg_value"),
        F.sum("arrivalDiff").alias("sum_arrivalDiff"),
        F.sum("departureDiff").alias("sum_departureDiff"),
        F.max("alert").alias("max_alert"),
        F.count(F.lit(1)).alias("n_messages"),
    )


def _with_numbers(visits: DataFrame) -> DataFrame:
    return visits.withColumn("route_no", route_number(F.col("routeId"))) \
                 .withColumn("stop_no", stop_number(F.col("stopId")))


def refine(visits: DataFrame) -> DataFrame:
    """Visits whose route and stop ids both parse, as refined rows (no label filter)."""
    v = _with_numbers(visits)
    has_batch = "batch_id" in visits.columns
    return v.where(F.col("route_no").isNotNull() & F.col("stop_no").isNotNull()).select(
        *([F.col("batch_id")] if has_batch else []),
        "month", "dayOfWeek", "hour",
        F.col("route_no").alias("routeId"), F.col("stop_no").alias("stopId"),
        *[F.col(f"avg_{c}").alias(c) for c in WEATHER],
        F.col("max_alert").alias("alert"), F.col("sum_departureDiff").alias("label"),
    )


def id_rejects(visits: DataFrame) -> DataFrame:
    """Visits with an unparseable route or stop id, with the raw keys and a reason."""
    v = _with_numbers(visits)
    bad_route, bad_stop = F.col("route_no").isNull(), F.col("stop_no").isNull()
    return v.where(bad_route | bad_stop).select(
        *BATCH_VISIT_KEYS,
        F.col("sum_departureDiff").alias("label"),
        F.when(bad_route & bad_stop, "bad_both").when(bad_route, "bad_route").otherwise("bad_stop").alias("reason"),
    )


def filter_labels(refined: DataFrame, low: float | None = None, high: float | None = None) -> DataFrame:
    return refined.where(label_passes(F.col("label"), low, high))


def batch_pass_flags(refined: DataFrame, low: float | None = None, high: float | None = None) -> DataFrame:
    """Per batch_id: refined row count and passing row count (partial aggregation, one row per batch)."""
    return refined.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_refined"),
        F.count_if(label_passes(F.col("label"), low, high)).alias("n_passing"),
    )


def published_batches(refined: DataFrame, low: float | None = None, high: float | None = None) -> DataFrame:
    """batch_ids with at least one passing row: the batches whose feeds are published."""
    return refined.where(label_passes(F.col("label"), low, high)).select("batch_id").distinct()


def gate(rows: DataFrame, refined: DataFrame, low: float | None = None, high: float | None = None) -> DataFrame:
    """Keep rows of published batches only (a semi join on the per-batch pass flags).

    The batch table is one small row per batch; AQE turns the join into a
    broadcast when its measured size allows and splits a skewed batch otherwise.
    """
    return rows.join(published_batches(refined, low, high), "batch_id", "left_semi")


def strict(visits: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Refined visits, and the batches that fail because some visit's route or stop id doesn't parse.

    ``failed_batches`` in ``folder`` lists each failed batch with the ids at fault and their number of visits.
    """
    report = id_rejects(visits).groupBy("batch_id", "routeId", "stopId", "reason").agg(F.count(F.lit(1)).alias("n_visits"))
    report.write.parquet(f"{folder}/failed_batches")
    failed = visits.sparkSession.read.schema(report.schema).parquet(f"{folder}/failed_batches")
    return refine(visits), failed.select("batch_id").distinct()
