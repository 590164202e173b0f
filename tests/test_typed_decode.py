"""Observations that fit their types are parsed once; all payloads here are made up for the test."""

from pyspark.sql import functions as F

from delayflow.functions import codec
from delayflow.operators import decode


def test_only_payloads_that_fit_as_they_stand_skip_the_lenient_checks(spark):
    plain = {'{"month":3,"routeId":"a","temperature":1.5}': (3, "a", 1.5, 0), "{}": (0, None, 0.0, 0), '{"alert":-128}': (0, None, 0.0, -128)}
    lenient = {'{"month":"3"}': (3, None, 0.0, 0), '{"month":3.0}': (3, None, 0.0, 0), '{"routeId":"}"}': (0, "}", 0.0, 0)}
    refused = {'{"alert":200}': "bad_value", '{"temperature":"NaN"}': "bad_value", '{"temperature":1e999}': "bad_value",
               '{"month":3}{"month":4}': "not_json", '[{"month":3}': "not_json", None: "not_json"}
    rows = [(0, i, 1, payload) for i, payload in enumerate([*plain, *lenient, *refused])]
    log = spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, batch_id bigint, payload string")
    typed = log.select("payload", F.inline(F.array(F.struct(codec.parse_typed(F.col("payload")).alias("t")))))
    assert {r[0] for r in typed.where(codec.is_plain(F.col("payload"), F.col("t"))).collect()} == set(plain)
    found = {r.payload: r for r in decode.parse_observations(log).collect()}
    assert {p: r.reason for p, r in found.items() if r.reason} == refused
    assert {p: (r.month, r.routeId, r.temperature, r.alert) for p, r in found.items() if not r.reason} == plain | lenient
