"""Jobs on true delays: disruptions, stretches that cost time, and a training set without known faults."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayflow.functions.features import model_features
from delayflow.functions.ids import route_number, stop_number
from delayflow.functions.labels import label_passes
from delayflow.operators import decode, delays
from delayflow.operators.refine import VISIT_KEYS
from delayflow.session import run_folder, written
from delayflow.sources import tables

WEATHER_FEATURES = ("temperature", "snow", "rain", "visibility")


def _timed_observations(spark: SparkSession, data_dir: str, sent: tuple[str, ...] = ()) -> DataFrame:
    columns = ["msg_partition", "msg_offset", "batch_id", "payload", "msg_ts"]
    return decode.decode_observations(tables.observation_messages(spark, data_dir, columns), ("msg_ts",), sent)


def disruption_episodes(spark: SparkSession, data_dir: str, excess: float = 300.0) -> DataFrame:
    """Each run of hours in which a route was more than ``excess`` seconds later than usual, with its worst hourly median.

    Messages count in the hour that they report on, however late they arrived. Those without a route or time are left out.
    """
    observations = decode.decode_observations(tables.observation_messages(spark, data_dir))
    return delays.episodes(observations.where("routeId is not null and lastUpdateTime != 0"), excess)


def segment_delay_gain(spark: SparkSession, data_dir: str, max_gap: int = 3600) -> DataFrame:
    """How much delay trips gain on average and at most from one stop to the next; time made up is negative.

    The newest message on a stop visit gives its delay. Readings over ``max_gap`` seconds apart belong to different journeys.
    """
    known = "tripId is not null and stopId is not null and lastUpdateTime != 0"
    return delays.gains(_timed_observations(spark, data_dir).where(known), max_gap)


def clean_training_set(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Visits fit for training with their newest delay as label, and weather as it was sent.

    Where no message of a visit holds a weather field, its average over all messages of that hour stands in, else over all
    messages, else 0; ``n_filled`` counts such fields. The result is also kept as the table ``training_set``.
    """
    weather = [F.sum(f"sent_{name}").alias(f"sum_{name}") for name in WEATHER_FEATURES]
    weather += [F.count(f"sent_{name}").alias(f"n_{name}") for name in WEATHER_FEATURES]
    visits = written(_timed_observations(spark, data_dir, WEATHER_FEATURES).groupBy(*VISIT_KEYS).agg(
        F.max_by("departureDiff", F.struct("msg_ts", "msg_partition", "msg_offset")).alias("label"),
        F.max("alert").alias("alert"), *weather).withColumn("hour_no", delays.slot("lastUpdateTime")), "visits")

    def average(name: str):
        return F.when(F.sum(f"n_{name}") > 0, F.sum(f"sum_{name}") / F.sum(f"n_{name}"))

    hours = visits.groupBy("hour_no").agg(*[average(name).alias(f"hour_{name}") for name in WEATHER_FEATURES])
    usual = visits.agg(*[F.coalesce(average(name), F.lit(0.0)).alias(name) for name in WEATHER_FEATURES]).first()
    own = {name: F.when(F.col(f"n_{name}") > 0, F.col(f"sum_{name}") / F.col(f"n_{name}")) for name in WEATHER_FEATURES}
    numbers = {"route_no": route_number(F.col("routeId")), "stop_no": stop_number(F.col("stopId"))}
    rows = visits.where(label_passes(F.col("label"))).withColumns(numbers) \
        .where("route_no is not null and stop_no is not null").join(hours, "hour_no").withColumns({
            "n_filled": reduce(lambda a, b: a + b, [own[name].isNull().cast("int") for name in WEATHER_FEATURES]),
            **{name: F.coalesce(own[name], f"hour_{name}", F.lit(usual[name])) for name in WEATHER_FEATURES}})
    features = rows.withColumns({"raw_route": F.col("routeId"), "raw_stop": F.col("stopId"), "routeId": F.col("route_no"),
                                 "stopId": F.col("stop_no")}).withColumn("features", model_features())
    result = features.select("month", "dayOfWeek", "lastUpdateTime", F.col("raw_route").alias("routeId"), "tripId",
                             F.col("raw_stop").alias("stopId"), "hour", "label", "features", "n_filled")
    path = f"{out_dir or run_folder(spark, 'clean_training_set')}/training_set"
    result.write.mode("overwrite").parquet(path)
    return spark.read.schema(result.schema).parquet(path)
