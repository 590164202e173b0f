"""Where and when delay arises: disruptions of a route, and the delay gained between two stops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delayflow.operators import ordered
from delayflow.session import written

HOUR = 3600


def slot(seconds: str, width: int = HOUR) -> Column:
    """The number of the time slot of ``width`` seconds that a whole-number column falls in, rounded down."""
    return F.expr(f"{seconds} div {width} - cast({seconds} % {width} < 0 as int)").cast("bigint")


def medians(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key the lower median of ``value``, each counted ``n`` times, and the sum of ``n``.

    Values are ranked by running sums over ranges of them, so a key with a large share of all rows is spread over many tasks.
    """
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("n_all"))
    ranked = ordered.running_totals(counts, keys, value, ["n"]).join(totals, keys)
    middle = F.expr("(n_all + 1) div 2")
    return ranked.where((F.col("before_n") < middle) & (F.col("before_n") + F.col("n") >= middle)) \
        .select(*keys, F.col("n_all").alias("n"), F.col(value).alias("median"))


def episodes(observations: DataFrame, excess: float) -> DataFrame:
    """Runs of consecutive hours in which a route's median delay is more than ``excess`` seconds above its usual one."""
    counts = written(observations.select("routeId", slot("lastUpdateTime").alias("hour_no"), "departureDiff")
                     .groupBy("routeId", "hour_no", "departureDiff").agg(F.count(F.lit(1)).alias("n")), "delay_counts")
    usual = medians(counts.groupBy("routeId", "departureDiff").agg(F.sum("n").alias("n")), ["routeId"], "departureDiff")
    late = medians(counts, ["routeId", "hour_no"], "departureDiff") \
        .join(usual.select("routeId", F.col("median").alias("usual_delay")), "routeId") \
        .where(F.col("median") > F.col("usual_delay") + F.lit(float(excess)))
    # Within a run of consecutive hours, the hour grows as fast as its place, so their difference tells runs apart.
    place = F.row_number().over(Window.partitionBy("routeId").orderBy("hour_no"))
    return late.withColumn("run", F.col("hour_no") - place).groupBy("routeId", "run").agg(
        F.min("hour_no").alias("first_hour"), F.max("hour_no").alias("last_hour"), F.sum("n").alias("n_messages"),
        F.first("usual_delay").alias("usual_delay"), F.max("median").alias("worst_delay")).drop("run")


def gains(observations: DataFrame, max_gap: int) -> DataFrame:
    """Delay gained per pair of stops that a trip serves one after the other, at most ``max_gap`` seconds apart.

    Trips are cut into slots of ``max_gap`` seconds, and the last reading of a slot is handed on to the next one. An earlier
    reading would be too old to count. So no task holds more of a trip than one slot, however often its id recurs.
    """
    readings = written(observations.groupBy("tripId", "lastUpdateTime", "stopId").agg(
        F.max_by("departureDiff", F.struct("msg_ts", "msg_partition", "msg_offset")).alias("delay"))
        .withColumn("slot", slot("lastUpdateTime", max_gap)), "readings")
    reading = F.struct("lastUpdateTime", "stopId", "delay")
    handed_on = readings.groupBy("tripId", "slot").agg(F.max(reading).alias("r")) \
        .select("tripId", (F.col("slot") + 1).alias("slot"), "r", F.lit(False).alias("own"))
    both = readings.select("tripId", "slot", reading.alias("r"), F.lit(True).alias("own")).unionByName(handed_on)
    before = F.lag("r").over(Window.partitionBy("tripId", "slot").orderBy("r"))
    legs = both.withColumn("before", before).where(
        F.col("own") & (F.col("before.stopId") != F.col("r.stopId"))
        & (F.col("r.lastUpdateTime") - F.col("before.lastUpdateTime") <= F.lit(max_gap)))
    gain = F.col("r.delay") - F.col("before.delay")
    return legs.groupBy(F.col("before.stopId").alias("from_stop"), F.col("r.stopId").alias("to_stop")).agg(
        F.count(F.lit(1)).alias("n_legs"), F.avg(gain).alias("mean_gain"), F.max(gain).alias("max_gain"))
