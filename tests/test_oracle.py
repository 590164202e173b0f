"""Refiner jobs against independent DuckDB SQL over the same landed tables."""

import duckdb
import pytest

from delayflow.plans import refiner, refiner_sql
from tests.conftest import scale_dir
from tests.helpers import as_multiset

PAIRS = [
    ("decode_observations", refiner_sql.DECODED_OBSERVATIONS),
    ("observation_rejects", refiner_sql.REFUSED_OBSERVATIONS),
    ("aggregate_observations", refiner_sql.VISIT_AGGREGATES),
    ("parse_route_ids", refiner_sql.ROUTE_NUMBERS),
    ("parse_stop_ids", refiner_sql.STOP_NUMBERS),
    ("refine_visits", refiner_sql.REFINED_VISITS),
    ("id_rejects", refiner_sql.VISITS_WITH_BAD_IDS),
    ("filter_labels", refiner_sql.PASSING_VISITS),
    ("batch_pass_counts", refiner_sql.BATCH_PASS_COUNTS),
    ("gated_archive", refiner_sql.GATED_ARCHIVE),
    ("gated_training_feed", refiner_sql.GATED_TRAINING_FEED),
    ("held_batches", refiner_sql.HELD_BATCHES),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request):
    d = scale_dir(request.param)
    con = duckdb.connect()
    for t in ("observation_log", "training_log", "refined_archive", "model_snapshots"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return d, con


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, landed, name, sql):
    d, con = landed
    got = as_multiset(getattr(refiner, name)(spark, d).collect())
    want = as_multiset(con.execute(sql).fetchall())
    assert got == want
