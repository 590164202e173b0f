"""Delay and archive reports against independent DuckDB SQL over the same landed tables."""

import duckdb
import pytest

from delayflow.plans import archive, reports, reports_sql
from tests.conftest import scale_dir
from tests.helpers import as_multiset

PAIRS = [
    (reports.route_delay_summary, reports_sql.ROUTE_DELAY_SUMMARY),
    (reports.stop_delay_summary, reports_sql.STOP_DELAY_SUMMARY),
    (reports.hourly_delay_profile, reports_sql.HOURLY_DELAY_PROFILE),
    (reports.weather_delay_bands, reports_sql.WEATHER_DELAY_BANDS),
    (reports.alert_delay_impact, reports_sql.ALERT_DELAY_IMPACT),
    (reports.label_range_report, reports_sql.LABEL_RANGE_REPORT),
    (reports.arrival_delay_summary, reports_sql.ARRIVAL_DELAY_SUMMARY),
    (reports.vehicle_model_report, reports_sql.VEHICLE_MODEL_REPORT),
    (archive.archive_quality_report, reports_sql.ARCHIVE_QUALITY_REPORT),
    (archive.feature_vectors, reports_sql.FEATURE_VECTORS),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request):
    d = scale_dir(request.param)
    con = duckdb.connect()
    for t in ("observation_log", "training_log", "refined_archive", "model_snapshots"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return d, con


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_report_matches_sql(spark, landed, job, sql):
    d, con = landed
    assert as_multiset(job(spark, d).collect()) == as_multiset(con.execute(sql).fetchall())
