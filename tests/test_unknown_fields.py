"""Unexpected payload fields against a plain reading of the payloads."""

import json
from datetime import datetime

from delayflow.functions.codec import OBSERVATION_FIELD_NAMES
from delayflow.plans import reports
from delayflow.sources import tables
from tests.conftest import scale_dir
from tests.helpers import as_multiset


def test_only_whole_objects_have_fields(spark, tmp_path):
    """Made-up payloads: text after an object, a list and broken text count for nothing; a refused value does."""
    payloads = ['{"zz": 1, "hour": 3}', '{"zz": 1} trailing', '[{"zz": 1}]', '{"zz"', '{"yy": 1, "hour": "x"}', None]
    rows = [(0, i, datetime(2026, 3, 2), i, "k", payload) for i, payload in enumerate(payloads)]
    spark.createDataFrame(rows + rows[:1], tables.OBSERVATION_LOG_SCHEMA).write.parquet(f"{tmp_path}/observation_log.parquet")
    assert as_multiset(reports.unknown_field_report(spark, str(tmp_path)).collect()) == [("yy", 1, 4), ("zz", 1, 0)]


def test_fields_of_the_log(spark):
    log = tables.read_table(spark, scale_dir("sf0.001"), tables.OBSERVATION_LOG)
    found = {}
    for row in log.select("msg_partition", "msg_offset", "batch_id", "payload").distinct().collect():
        try:
            payload = json.loads(row.payload or "")
        except ValueError:
            continue
        for name in set(payload if isinstance(payload, dict) else ()) - set(OBSERVATION_FIELD_NAMES):
            n, first = found.get(name, (0, row.batch_id))
            found[name] = n + 1, min(first, row.batch_id)
    expected = [(name, *values) for name, values in found.items()]
    assert as_multiset(reports.unknown_field_report(spark, scale_dir("sf0.001")).collect()) == as_multiset(expected)
