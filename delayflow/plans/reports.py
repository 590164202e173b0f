"""Operating and delay reports over the observation log.

Each report is one or two grouped aggregates over the refiner's outputs, so
every one is a partial (map-side) aggregate followed by a single shuffle on its
report key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delayflow import settings
from delayflow.functions import codec
from delayflow.functions.features import precipitation
from delayflow.functions.ids import route_number, stop_number
from delayflow.functions.labels import label_high, label_low, label_passes
from delayflow.operators import decode, refine
from delayflow.plans import refiner
from delayflow.sources import tables

WIDE = "decimal(20,0)"  # differences of any two bigints fit


def route_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parsed route: visits, trainable visits and, over trainable ones, mean and max delay and share over 300 s."""
    r = refiner.refined(spark, data_dir)
    passing = label_passes(F.col("label"))
    return r.groupBy("routeId").agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.count_if(passing).alias("n_passing"),
        F.avg(F.when(passing, F.col("label"))).alias("avg_label"),
        F.max(F.when(passing, F.col("label"))).alias("max_label"),
        (F.count_if(passing & (F.col("label") > 300)) / F.count_if(passing)).alias("share_over_300"),
    ).select("routeId", "n_visits", "n_passing", "avg_label", "max_label",
             F.when(F.col("n_passing") > 0, F.col("share_over_300")).alias("share_over_300"))


def stop_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stop number over trainable visits: visits, distinct routes, mean delay and mean precipitation."""
    p = refiner.filter_labels(spark, data_dir)
    return p.groupBy("stopId").agg(
        F.count(F.lit(1)).alias("n_visits"), F.countDistinct("routeId").alias("n_routes"),
        F.avg("label").alias("avg_label"), F.avg(precipitation()).alias("avg_precipitation"))


def hourly_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trainable delay by weekday and hour: visits, mean delay and mean alert level."""
    p = refiner.filter_labels(spark, data_dir)
    return p.groupBy("dayOfWeek", "hour").agg(
        F.count(F.lit(1)).alias("n_visits"), F.avg("label").alias("avg_label"), F.avg("alert").alias("avg_alert"))


def weather_delay_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trainable delay by precipitation band (dry, light, heavy) and frost (temperature below 0)."""
    p = refiner.filter_labels(spark, data_dir)
    precip = precipitation()
    band = F.when(precip >= 1, "heavy").when(precip > 0, "light").otherwise("dry")
    return p.groupBy(band.alias("precip_band"), (F.col("temperature") < 0).alias("frost")).agg(
        F.count(F.lit(1)).alias("n_visits"), F.avg("label").alias("avg_label"),
        F.avg("visibility").alias("avg_visibility"))


def alert_delay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trainable delay per route and highest alert level of the visit."""
    p = refiner.filter_labels(spark, data_dir)
    return p.groupBy("routeId", "alert").agg(F.count(F.lit(1)).alias("n_visits"), F.avg("label").alias("avg_label"))


def label_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: refined labels at or below 0, inside the bounds, and at or above the upper bound (or NaN)."""
    r = refiner.refined(spark, data_dir)
    return r.groupBy("batch_id").agg(
        F.count_if(label_low(F.col("label"))).alias("n_low"),
        F.count_if(label_passes(F.col("label"))).alias("n_inside"),
        F.count_if(label_high(F.col("label"))).alias("n_high"))


def repeat_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit groups by message count, with the share whose messages all carry the same payload text."""
    msgs = tables.observation_messages(spark, data_dir)
    parsed = decode.parse_observations(msgs).where(F.col("reason").isNull())
    obs = tables.distinct_messages(parsed.select("msg_partition", "msg_offset", *refine.BATCH_VISIT_KEYS, "payload"))
    groups = obs.groupBy(*refine.BATCH_VISIT_KEYS).agg(
        F.count(F.lit(1)).alias("n_messages"),
        (F.min("payload") == F.max("payload")).alias("identical"))
    return groups.groupBy("n_messages").agg(
        F.count(F.lit(1)).alias("n_groups"), F.avg(F.col("identical").cast("double")).alias("identical_share"))


def _lag_seconds() -> Column:
    """Seconds from a message's update time to its arrival, for any update time that fits a bigint."""
    return F.floor(F.unix_micros(F.col("msg_ts")) / 1_000_000).cast(WIDE) - F.col("lastUpdateTime").cast(WIDE)


def split_visits_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits whose messages landed in two or more batches, with batch span, message count and largest lag."""
    msgs = tables.observation_messages(spark, data_dir, ["msg_partition", "msg_offset", "msg_ts", "batch_id", "payload"])
    parsed = decode.parse_observations(msgs.select("msg_partition", "msg_offset", "batch_id", "payload"))
    ts = msgs.select("msg_partition", "msg_offset", "msg_ts").dropDuplicates(tables.MESSAGE_KEY)
    obs = tables.distinct_messages(parsed.where(F.col("reason").isNull()).select(
        "msg_partition", "msg_offset", "batch_id", *refine.VISIT_KEYS))
    with_ts = obs.join(ts, tables.MESSAGE_KEY)
    lag = _lag_seconds()
    return with_ts.groupBy(*refine.VISIT_KEYS).agg(
        F.countDistinct("batch_id").alias("n_batches"), F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"), F.count(F.lit(1)).alias("n_messages"),
        F.least(F.max(lag), F.lit(2**63 - 1)).cast("bigint").alias("max_lag_seconds"),
    ).where(F.col("n_batches") >= 2)


def batch_boundary_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refined and passing row counts with per-batch grouping against grouping over the whole log."""
    obs = refiner.observations(spark, data_dir)
    per_batch = refine.refine(refine.aggregate_visits(obs, refine.BATCH_VISIT_KEYS))
    whole = refine.refine(refine.aggregate_visits(obs, refine.VISIT_KEYS))
    a = per_batch.agg(F.count(F.lit(1)).alias("groups_per_batch"),
                      F.count_if(label_passes(F.col("label"))).alias("passing_per_batch"))
    b = whole.agg(F.count(F.lit(1)).alias("groups_whole"),
                  F.count_if(label_passes(F.col("label"))).alias("passing_whole"))
    both = a.unionByName(b, allowMissingColumns=True)
    return both.agg(*[F.max(c).alias(c) for c in
                      ("groups_per_batch", "groups_whole", "passing_per_batch", "passing_whole")])


def refiner_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed batch: rows landed, distinct messages, refused, visits, bad-id visits, passing, published."""
    log = tables.observation_messages(spark, data_dir)
    parsed = decode.parse_observations(log)
    # Landing copies are counted before de-duplication, then dropped for every other figure.
    landed = log.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_landed"))
    msgs = tables.distinct_messages(parsed.select("msg_partition", "msg_offset", "batch_id", "reason",
                                                  *refine.VISIT_KEYS, "departureDiff"))
    per_msg = msgs.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_messages"),
                                           F.count_if(F.col("reason").isNotNull()).alias("n_refused"))
    visits = msgs.where(F.col("reason").isNull()).groupBy(*refine.BATCH_VISIT_KEYS).agg(
        F.sum("departureDiff").alias("label"))
    good = route_number(F.col("routeId")).isNotNull() & stop_number(F.col("stopId")).isNotNull()
    per_visit = visits.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_visits"), F.count_if(~good).alias("n_bad_ids"),
        F.count_if(good & label_passes(F.col("label"))).alias("n_passing"))
    out = landed.join(per_msg, "batch_id", "left").join(per_visit, "batch_id", "left")
    return out.select(
        "batch_id", "n_landed", F.coalesce("n_messages", F.lit(0)).alias("n_messages"),
        F.coalesce("n_refused", F.lit(0)).alias("n_refused"), F.coalesce("n_visits", F.lit(0)).cast("bigint").alias("n_visits"),
        F.coalesce("n_bad_ids", F.lit(0)).cast("bigint").alias("n_bad_ids"),
        F.coalesce("n_passing", F.lit(0)).cast("bigint").alias("n_passing"),
        (F.coalesce("n_passing", F.lit(0)) > 0).alias("published"))


def defaulted_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per observation field: accepted messages where it was absent, and where it was JSON null."""
    msgs = tables.observation_messages(spark, data_dir)
    parsed = tables.distinct_messages(decode.parse_observations(msgs).where(F.col("reason").isNull())
                                      .select("msg_partition", "msg_offset", "payload"))
    keys = parsed.select(codec.payload_keys(F.col("payload")).alias("keys"),
                         codec.parse_object(F.col("payload"), codec.OBSERVATION_FIELD_NAMES).alias("j"))
    aggs = []
    for name in codec.OBSERVATION_FIELD_NAMES:
        present = F.array_contains(F.col("keys"), name)
        aggs.append(F.count_if(~present).alias(f"a_{name}"))
        aggs.append(F.count_if(present & F.col("j").getField(name).isNull()).alias(f"n_{name}"))
    row = keys.agg(*aggs)
    stacked = F.array(*[F.struct(F.lit(n).alias("field"), F.col(f"a_{n}").alias("n_absent"),
                                 F.col(f"n_{n}").alias("n_null")) for n in codec.OBSERVATION_FIELD_NAMES])
    return row.select(F.inline(stacked))


def unknown_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level payload keys outside the 18 field names, with message count and first batch seen."""
    parsed = decode.parse_observations(tables.observation_messages(spark, data_dir))
    objects = parsed.where(F.col("reason").isNull() | (F.col("reason") != codec.NOT_JSON))
    msgs = tables.distinct_messages(objects.select("msg_partition", "msg_offset", "batch_id", "payload"))
    # A key repeated inside one payload counts once for that message.
    keys = msgs.select("batch_id", F.explode(F.array_distinct(codec.payload_keys(F.col("payload")))).alias("field"))
    known = F.col("field").isin(*codec.OBSERVATION_FIELD_NAMES)
    return keys.where(~known).groupBy("field").agg(
        F.count(F.lit(1)).alias("n_messages"), F.min("batch_id").alias("first_batch"))


def stop_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop numbers reached from two or more distinct raw stop ids, with those ids sorted."""
    ids = refiner.observations(spark, data_dir).select("stopId").where(F.col("stopId").isNotNull()).distinct()
    numbered = ids.select("stopId", stop_number(F.col("stopId")).alias("stop_no")).where(F.col("stop_no").isNotNull())
    return numbered.groupBy("stop_no").agg(F.count(F.lit(1)).alias("n_raw_ids"),
                                            F.array_sort(F.collect_list("stopId")).alias("raw_ids")) \
        .where(F.col("n_raw_ids") >= 2)


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source partition: messages, distinct keys, keyless messages, and the top key with its share."""
    msgs = tables.distinct_messages(tables.read_table(spark, data_dir, tables.OBSERVATION_LOG,
                                                      ["msg_partition", "msg_offset", "msg_key"]))
    per_key = msgs.groupBy("msg_partition", "msg_key").agg(F.count(F.lit(1)).alias("n"))
    keyed = F.col("msg_key").isNotNull()
    return per_key.groupBy("msg_partition").agg(
        F.sum("n").alias("n_messages"), F.count_if(keyed).alias("n_keys"),
        F.coalesce(F.sum(F.when(~keyed, F.col("n"))), F.lit(0)).alias("null_keys"),
        # Most messages first, then the smallest key; keyless rows have a null ordering and are skipped.
        F.min_by(F.col("msg_key"), F.when(keyed, F.struct(-F.col("n"), F.col("msg_key")))).alias("top_key"),
        F.max(F.when(keyed, F.col("n"))).alias("_top_n"),
    ).select("msg_partition", F.col("n_messages").cast("bigint").alias("n_messages"), "n_keys",
             F.col("null_keys").cast("bigint").alias("null_keys"),
             "top_key", (F.col("_top_n") / F.col("n_messages")).alias("top_key_share"))


def top_routes_by_messages(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The raw route ids with the most accepted messages, rank <= 10 with ties sharing a rank."""
    counts = refiner.observations(spark, data_dir).where(F.col("routeId").isNotNull()) \
        .groupBy("routeId").agg(F.count(F.lit(1)).alias("n_messages"))
    # The top-k count is a distributed take-ordered; every route with at least that many messages is in
    # the report, and ranks are computed over those rows only.
    kth = counts.orderBy(F.col("n_messages").desc()).limit(top).agg(F.min("n_messages")).first()[0]
    if kth is None:
        return counts.withColumn("rank", F.lit(1))
    leaders = counts.where(F.col("n_messages") >= F.lit(kth))
    return leaders.withColumn("rank", F.rank().over(Window.orderBy(F.col("n_messages").desc())).cast("int"))


def vehicle_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle model text: messages, mean departure delay and messages with an alert."""
    obs = refiner.observations(spark, data_dir)
    return obs.groupBy("vehicleModel").agg(
        F.count(F.lit(1)).alias("n_messages"), F.avg("departureDiff").alias("avg_departure"),
        F.count_if(F.col("alert") > 0).alias("n_alerts"))


def message_lag_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages by arrival lag behind their update time, with those landing in another batch."""
    msgs = tables.observation_messages(spark, data_dir, ["msg_partition", "msg_offset", "msg_ts", "batch_id", "payload"])
    parsed = decode.parse_observations(msgs.select("msg_partition", "msg_offset", "batch_id", "payload"))
    ts = msgs.select("msg_partition", "msg_offset", "msg_ts").dropDuplicates(tables.MESSAGE_KEY)
    obs = tables.distinct_messages(parsed.where(F.col("reason").isNull())
                                   .select("msg_partition", "msg_offset", "batch_id", "lastUpdateTime"))
    lag = _lag_seconds()
    band = (F.when(lag < 0, "negative").when(lag < 10, "under_10s").when(lag < 60, "under_1m")
            .when(lag < 600, "under_10m").when(lag < 3600, "under_1h").otherwise("later"))
    update_batch = F.floor((F.col("lastUpdateTime").cast(WIDE) - F.lit(settings.BATCH_EPOCH)) / F.lit(settings.BATCH_SECONDS))
    return obs.join(ts, tables.MESSAGE_KEY).groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if(F.col("batch_id") != update_batch).alias("n_other_batch"))


def arrival_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parsed route: visit groups, mean summed arrival and departure delay, and share with dwell."""
    v = refiner.visits(spark, data_dir).withColumn("route_no", route_number(F.col("routeId"))) \
        .where(F.col("route_no").isNotNull())
    return v.groupBy("route_no").agg(
        F.count(F.lit(1)).alias("n_groups"), F.avg("sum_arrivalDiff").alias("avg_arrival"),
        F.avg("sum_departureDiff").alias("avg_departure"),
        F.avg((F.col("sum_departureDiff") > F.col("sum_arrivalDiff")).cast("double")).alias("share_dwell"))


def approx_route_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per route: exact trainable visit count and approximate median and 90th percentile delay.

    percentile_approx keeps a bounded-size sketch per route (relative rank error
    about 1/accuracy) and merges sketches across partitions, so no route's labels
    are ever sorted or gathered whole.
    """
    p = refiner.filter_labels(spark, data_dir)
    q = F.percentile_approx("label", [0.5, 0.9], accuracy)
    return p.groupBy("routeId").agg(F.count(F.lit(1)).alias("n_visits"), q.alias("q")) \
        .select("routeId", "n_visits", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_batch_delay_median(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per batch with passing rows: exact count and approximate median label (bounded-size sketch)."""
    p = refiner.filter_labels(spark, data_dir)
    return p.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"),
                                     F.percentile_approx("label", 0.5, accuracy).alias("median"))


def approx_distinct_trips_per_route(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per raw route id: exact message count and HyperLogLog++ estimates of distinct trips and stops."""
    obs = refiner.observations(spark, data_dir).where(F.col("routeId").isNotNull())
    return obs.groupBy("routeId").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.approx_count_distinct("tripId", rsd).alias("approx_trips"),
        F.approx_count_distinct("stopId", rsd).alias("approx_stops"))
