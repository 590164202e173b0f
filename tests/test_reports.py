"""Reports with approximate answers checked against exact computations."""

import math

from pyspark.sql import functions as F

from delayflow.plans import refiner, reports
from tests.conftest import scale_dir


def test_route_quantiles_within_rank_error(spark):
    d = scale_dir("sf0.01")
    approx = {r["routeId"]: r for r in reports.approx_route_delay_quantiles(spark, d).collect()}
    labels = {}
    for r in refiner.filter_labels(spark, d).select("routeId", "label").collect():
        labels.setdefault(r["routeId"], []).append(r["label"])
    for route, values in labels.items():
        values.sort()
        n = len(values)
        row = approx[route]
        assert row["n_visits"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"])):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1e-9


def test_distinct_trips_within_bounds(spark):
    d = scale_dir("sf0.01")
    obs = refiner.observations(spark, d).where(F.col("routeId").isNotNull())
    exact = {r["routeId"]: (r["t"], r["s"]) for r in obs.groupBy("routeId").agg(
        F.countDistinct("tripId").alias("t"), F.countDistinct("stopId").alias("s")).collect()}
    for r in reports.approx_distinct_trips_per_route(spark, d).collect():
        for got, want in ((r["approx_trips"], exact[r["routeId"]][0]), (r["approx_stops"], exact[r["routeId"]][1])):
            assert abs(got - want) <= (2 if want < 40 else 0.05 * want)


def test_top_routes_ranks(spark):
    d = scale_dir("sf0.01")
    rows = reports.top_routes_by_messages(spark, d).collect()
    counts = sorted((r["n_messages"] for r in rows), reverse=True)
    for r in rows:
        assert r["rank"] == 1 + sum(1 for c in counts if c > r["n_messages"])
    assert len(rows) >= 10
