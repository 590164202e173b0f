"""Lenient decoding of observation and training payloads (payloads below are made up for the tests)."""

import pytest

from delayflow.operators import decode

MSG = "msg_partition int, msg_offset bigint, batch_id bigint, payload string"


def _decode_obs(spark, payloads):
    rows = [(0, i, 0, p) for i, p in enumerate(payloads)]
    out = decode.parse_observations(spark.createDataFrame(rows, MSG)).orderBy("msg_offset").collect()
    return out


def test_absent_and_null_numbers_default_to_zero(spark):
    r = _decode_obs(spark, ['{}', '{"rain": null}'])
    assert r[0]["reason"] is None and r[0]["month"] == 0 and r[0]["rain"] == 0.0 and r[0]["routeId"] is None
    assert r[1]["reason"] is None and r[1]["rain"] == 0.0


def test_quoted_and_integral_numbers_are_accepted(spark):
    r = _decode_obs(spark, ['{"month": "3", "rain": "1.5"}', '{"month": 3.0}', '{"lastUpdateTime": 1772416846}'])
    assert (r[0]["reason"], r[0]["month"], r[0]["rain"]) == (None, 3, 1.5)
    assert (r[1]["reason"], r[1]["month"]) == (None, 3)
    assert r[2]["lastUpdateTime"] == 1772416846


def test_names_are_case_sensitive_and_unknown_names_ignored(spark):
    r = _decode_obs(spark, ['{"Month": 3, "extra": 1}'])
    assert r[0]["reason"] is None and r[0]["month"] == 0


@pytest.mark.parametrize("payload", ['{"month": 1.5}', '{"rain": "x"}', '{"alert": true}', '{"alert": 300}',
                                     '{"rain": "NaN"}', '{"temperature": "Infinity"}'])
def test_bad_values_are_refused(spark, payload):
    assert _decode_obs(spark, [payload])[0]["reason"] == "bad_value"


@pytest.mark.parametrize("payload", ['{bad', 'null', '[{"month": 1}]', '', None, '﻿{"month": 1}',
                                     '{"month": 3', '{"month": 1} trailing'])
def test_non_objects_are_not_json(spark, payload):
    assert _decode_obs(spark, [payload])[0]["reason"] == "not_json"


def test_strings_kept_exactly(spark):
    r = _decode_obs(spark, ['{"routeId": "NTR_ 12 ", "vehicleModel": "Tramvaj Ž-7"}'])
    assert r[0]["routeId"] == "NTR_ 12 " and r[0]["vehicleModel"] == "Tramvaj Ž-7"


def _decode_training(spark, payloads):
    rows = [(0, i, 0, p) for i, p in enumerate(payloads)]
    return decode.parse_training(spark.createDataFrame(rows, MSG)).orderBy("msg_offset").collect()


def test_training_reasons_in_order(spark):
    nine = ",".join(["1.0"] * 9)
    r = _decode_training(spark, [
        '{"label": 1.0}', '{"label": 1.0, "features": {"values": [1.0]}}', '{"label": "NaN", "features": {}}',
        f'{{"label": "x", "features": {{"values": [{nine}]}}}}', f'{{"features": {{"values": [{nine}]}}}}',
        '{"label": 2, "features": {"values": "abc"}}', 'nope',
        '{"label": 1, "features": {"values": [1,2,3,4,5,6,7,8,"9"]}}',
        '{"label": 1, "features": {"values": [1,2,3,4,5,6,7,8,null]}}',
    ])
    assert [x["reason"] for x in r] == ["no_features", "bad_length", "no_features", "bad_value", None,
                                        "no_features", "not_json", None, "bad_value"]
    assert r[4]["label"] == 0.0 and r[7]["features"][8] == 9.0


def test_text_after_the_object_is_refused(spark):
    from delayflow.operators import decode
    # Payloads made up for the test.
    payloads = {'{"month": 1}': None, '{"month": 1}}': "not_json", '{"month": 1}{"month": 2}': "not_json",
                '{"month": 1} x}': "not_json", '{"vehicleModel": "a}b"}': None, '{"x": {"y": 1}, "month": 2} ': None}
    log = spark.createDataFrame([(0, i, 0, p) for i, p in enumerate(payloads)],
                                "msg_partition int, msg_offset long, batch_id long, payload string")
    found = {r["msg_offset"]: r["reason"] for r in decode.parse_observations(log).select("msg_offset", "reason").collect()}
    assert [found[i] for i in range(len(payloads))] == list(payloads.values())


def test_quoted_list_is_no_feature_list(spark):
    from delayflow.operators import decode
    # Payload made up for the test.
    log = spark.createDataFrame([(0, 1, 0, '{"label": 1, "features": {"values": "[1,2,3,4,5,6,7,8,9]"}}')],
                                "msg_partition int, msg_offset long, batch_id long, payload string")
    assert decode.parse_training(log).first()["reason"] == "no_features"
