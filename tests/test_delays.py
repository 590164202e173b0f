"""Disruptions, delay gained between stops and the clean training set against plain computations."""

import json
from collections import defaultdict
from statistics import fmean, median_low

import pytest
from pyspark.sql import functions as F

from delayflow.functions.ids import route_number, stop_number
from delayflow.operators import delays
from delayflow.operators.refine import VISIT_KEYS
from delayflow.plans import delays as jobs
from delayflow.plans import refiner
from delayflow.sources import tables
from tests.conftest import scale_dir
from tests.helpers import as_multiset


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def log(request, spark):
    """A folder's name and its accepted messages with time of arrival and payload."""
    landed = tables.read_table(spark, scale_dir(request.param), tables.OBSERVATION_LOG) \
        .select(*tables.MESSAGE_KEY, "msg_ts", "payload").distinct()
    return scale_dir(request.param), refiner.decode_observations(spark, scale_dir(request.param)) \
        .join(landed, tables.MESSAGE_KEY).collect()


def plain_episodes(rows, excess):
    routes, hours = defaultdict(list), defaultdict(list)
    for route, time, delay in rows:
        routes[route].append(delay)
        hours[route, time // 3600].append(delay)
    found = []
    for (route, hour), values in sorted(hours.items()):
        usual, now = median_low(routes[route]), median_low(values)
        if now <= usual + excess:
            continue
        if found and found[-1][0] == route and found[-1][2] == hour - 1:
            last = found[-1]
            found[-1] = (route, last[1], hour, last[3] + len(values), usual, max(last[5], now))
        else:
            found.append((route, hour, hour, len(values), usual, now))
    return found


def plain_gains(readings, max_gap):
    trips, legs = defaultdict(list), defaultdict(list)
    for (trip, time, stop), delay in readings.items():
        trips[trip].append((time, stop, delay))
    for found in trips.values():
        found.sort()
        for a, b in zip(found, found[1:]):
            if a[1] != b[1] and b[0] - a[0] <= max_gap:
                legs[a[1], b[1]].append(b[2] - a[2])
    return [(*pair, len(x), fmean(x), max(x)) for pair, x in legs.items()]


@pytest.mark.parametrize("excess", [300, -1])
def test_disruption_episodes(spark, log, excess):
    rows = [(m.routeId, m.lastUpdateTime, m.departureDiff) for m in log[1] if m.routeId is not None and m.lastUpdateTime]
    assert as_multiset(jobs.disruption_episodes(spark, log[0], excess).collect()) == as_multiset(plain_episodes(rows, excess))


def test_disruptions_end_at_silent_hours(spark):
    """Made-up delays of one route: late in hours -2, -1 and 1, silent in hour 0, on time for long after."""
    rows = [("R", hour * 3600 + i, 900.0 + i) for hour in (-2, -1, 1) for i in range(3)]
    rows += [("R", hour * 3600, 5.0) for hour in range(2, 40)]
    found = delays.episodes(spark.createDataFrame(rows, "routeId string, lastUpdateTime bigint, departureDiff double"), 300.0)
    assert as_multiset(found.collect()) == as_multiset([("R", -2, -1, 6, 5.0, 901.0), ("R", 1, 1, 3, 5.0, 901.0)])


@pytest.mark.parametrize("max_gap", [3600, 86400 * 30])
def test_segment_delay_gain(spark, log, max_gap):
    newest = {}
    for m in sorted(log[1], key=lambda m: (m.msg_ts, m.msg_partition, m.msg_offset)):
        if m.tripId is not None and m.stopId is not None and m.lastUpdateTime:
            newest[m.tripId, m.lastUpdateTime, m.stopId] = m.departureDiff
    found = jobs.segment_delay_gain(spark, log[0], max_gap).collect()
    assert as_multiset(found, 7) == as_multiset(plain_gains(newest, max_gap), 7)


def test_legs_across_slots(spark):
    """Made-up readings of one trip whose neighbours lie in the same slot, the next one, or just too far apart."""
    times = [-50, 10, 99, 100, 200, 301, 350, 451, 551, 551]
    rows = [("T", t, f"S{i % 4}", float(i * i), i, 0, i) for i, t in enumerate(times)]
    seen = spark.createDataFrame(rows, "tripId string, lastUpdateTime bigint, stopId string, departureDiff double, "
                                       "msg_ts int, msg_partition int, msg_offset int")
    expected = plain_gains({row[:3]: row[3] for row in rows}, 100)
    assert len(expected) > 2 and as_multiset(delays.gains(seen, 100).collect()) == as_multiset(expected)


def test_clean_training_set(spark, log):
    visits, hours, everything = defaultdict(list), defaultdict(list), defaultdict(list)
    for m in log[1]:
        visits[tuple(m[key] for key in VISIT_KEYS)].append(m)
        payload = json.loads(m.payload)
        for name in jobs.WEATHER_FEATURES:
            if payload.get(name) is not None:
                hours[name, m.lastUpdateTime // 3600].append(m[name])
                everything[name].append(m[name])
    ids = {(r.routeId, r.stopId): (r.r, r.s) for r in refiner.decode_observations(spark, log[0]).select(
        "routeId", "stopId", route_number(F.col("routeId")).alias("r"), stop_number(F.col("stopId")).alias("s")).collect()}
    expected = []
    for key, messages in visits.items():
        visit = dict(zip(VISIT_KEYS, key))
        label = max(messages, key=lambda m: (m.msg_ts, m.msg_partition, m.msg_offset)).departureDiff
        route, stop = ids[visit["routeId"], visit["stopId"]]
        if route is None or stop is None or not 0 < label < 1_500_000:
            continue
        weather, filled = {}, 0
        for name in jobs.WEATHER_FEATURES:
            own = [m[name] for m in messages if json.loads(m.payload).get(name) is not None]
            filled += not own
            weather[name] = fmean(own or hours[name, visit["lastUpdateTime"] // 3600] or everything[name] or [0.0])
        features = [route, stop, visit["month"], visit["dayOfWeek"], visit["hour"], max(m.alert for m in messages),
                    weather["temperature"], weather["rain"] + weather["snow"], weather["visibility"]]
        expected.append((*key, label, [float(x) for x in features], filled))
    found = jobs.clean_training_set(spark, log[0]).select(*VISIT_KEYS, "label", "features", "n_filled")
    assert any(row[-1] for row in expected)
    assert as_multiset(found.collect(), 7) == as_multiset(expected, 7)
