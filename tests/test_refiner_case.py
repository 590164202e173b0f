"""A hand-computed refiner case: sums, strict bounds, no merging across batches, the publish gate."""

import json

from pyspark.sql import functions as F

from delayflow.functions import codec
from delayflow.functions.features import model_features
from delayflow.operators import decode, refine

BASE = {"month": 1, "dayOfWeek": 1, "hour": 8}
ROWS = [  # batch, lastUpdateTime, route, trip, stop, temperature, humidity, pressure, snow, rain, visibility, dep, alert
    ("a", 0, 1000, "OP_0050", "T1", "OP_F01234", 10, 60, 1000, 0, 1, 10000, 30, 0),
    ("b", 0, 1000, "OP_0050", "T1", "OP_F01234", 12, 70, 1010, 0.5, 0, 8000, 60, 1),
    ("c", 0, 1001, "OP_0050", "T1", "OP_F01234", 10, 60, 1000, 0, 0, 10000, 0, 0),
    ("d", 0, 1000, "OP_0050", "T2", "OP_001234", 10, 60, 1000, 0, 0, 10000, 1500000, 0),
    ("e", 0, 1000, "OP_0060", "T3", "OP_F00007", 10, 60, 1000, 0, 0, 10000, 1499999, 0),
    ("f", 1, 1000, "OP_0050", "T1", "OP_F01234", 10, 60, 1000, 0, 0, 10000, -15, 0),
]


def _messages(spark):
    out = []
    for i, (_, batch, lut, route, trip, stop, temp, hum, pres, snow, rain, vis, dep, alert) in enumerate(ROWS):
        payload = dict(BASE, lastUpdateTime=lut, routeId=route, tripId=trip, stopId=stop, temperature=temp,
                       humidity=hum, pressure=pres, snow=snow, rain=rain, visibility=vis, departureDiff=dep,
                       alert=alert)
        out.append((0, i, batch, json.dumps(payload)))
    return spark.createDataFrame(out, "msg_partition int, msg_offset bigint, batch_id bigint, payload string")


def test_hand_computed_refiner_case(spark):
    refined = refine.refine(refine.aggregate_visits(decode.decode_observations(_messages(spark))))
    labels = sorted((r["batch_id"], r["label"]) for r in refined.collect())
    assert labels == [(0, 0.0), (0, 90.0), (0, 1499999.0), (0, 1500000.0), (1, -15.0)]
    archive = refine.gate(refined, refined)
    assert sorted(r["label"] for r in archive.collect()) == [0.0, 90.0, 1499999.0, 1500000.0]
    passing = refine.filter_labels(refined)
    assert sorted(r["label"] for r in passing.collect()) == [90.0, 1499999.0]
    ab = refined.where(F.col("label") == 90.0).first()
    assert (ab["routeId"], ab["stopId"], ab["temperature"], ab["humidity"], ab["pressure"], ab["snow"], ab["rain"],
            ab["visibility"], ab["alert"]) == (50, 1234, 11.0, 65.0, 1005.0, 0.25, 0.5, 9000.0, 1)
    wire = refined.where(F.col("label") == 90.0).select(codec.refined_json().alias("v")).first()["v"]
    assert json.loads(wire) == {"month": 1, "dayOfWeek": 1, "hour": 8, "routeId": 50, "stopId": 1234,
                                "temperature": 11.0, "humidity": 65.0, "pressure": 1005.0, "snow": 0.25, "rain": 0.5,
                                "visibility": 9000.0, "alert": 1, "label": 90.0}
    point = refined.where(F.col("label") == 90.0).select(
        codec.training_json(F.col("label"), model_features()).alias("v")).first()["v"]
    assert json.loads(point) == {"label": 90.0, "features": {"values": [50.0, 1234.0, 1.0, 1.0, 8.0, 1.0, 11.0,
                                                                       0.75, 9000.0]}}


def test_landing_copies_count_once_but_retries_count(spark):
    msgs = _messages(spark)
    copies = msgs.unionByName(msgs.where("msg_offset = 0"))
    retry = msgs.where("msg_offset = 0").withColumn("msg_offset", F.lit(99).cast("bigint"))
    refined = refine.refine(refine.aggregate_visits(decode.decode_observations(copies.unionByName(retry))))
    assert 120.0 in [r["label"] for r in refined.collect()]
