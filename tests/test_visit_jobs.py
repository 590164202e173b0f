"""Jobs over refined visits and the archive against plain computations."""

from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from delayflow.operators import snapshots
from delayflow.operators.refine import VISIT_KEYS
from delayflow.plans import archive, models, refiner
from delayflow.sources import tables
from tests.conftest import scale_dir
from tests.helpers import as_multiset

BOTH = pytest.mark.parametrize("table", ["sf0.001", "odd"])


@BOTH
def test_historical_average_forecast(spark, table):
    rows = tables.passing_archive(spark, scale_dir(table)).select("batch_id", "routeId", "dayOfWeek", "hour", "label").collect()
    seen, expected = defaultdict(list), []
    by_batch = defaultdict(list)
    for row in rows:
        by_batch[row.batch_id].append(row)
    for batch in sorted(by_batch):
        for row in by_batch[batch]:
            levels = {"slot": row[1:4], "route": row[1:2], "all": ()}
            basis = next((name for name, key in levels.items() if seen[key]), None)
            expected.append((*row, fmean(seen[levels[basis]]) if basis else None, basis))
        for row in by_batch[batch]:
            for key in (row[1:4], row[1:2], ()):
                seen[key].append(row.label)
    assert as_multiset(models.historical_average_forecast(spark, scale_dir(table)).collect()) == as_multiset(expected)


@BOTH
def test_feature_drift_report(spark, table):
    weeks = defaultdict(list)
    for row in archive.feature_vectors(spark, scale_dir(table)).collect():
        weeks[row.batch_id // 60480].append([row[name] for name in archive.FEATURE_NAMES])
    expected, first = [], np.array(weeks[min(weeks)])
    for week, rows in weeks.items():
        rows = np.array(rows)
        for i, name in enumerate(archive.FEATURE_NAMES):
            values = np.unique(np.concatenate([rows[:, i], first[:, i]]))
            shares = [np.searchsorted(np.sort(x[:, i]), values, "right") / len(x) for x in (rows, first)]
            expected.append((week, name, len(rows), rows[:, i].mean(), np.abs(shares[0] - shares[1]).max()))
    found = archive.feature_drift_report(spark, scale_dir(table)).collect()
    assert as_multiset(found, 7) == as_multiset(expected, 7)


@BOTH
def test_visit_final_delays(spark, table):
    log = tables.read_table(spark, scale_dir(table), tables.OBSERVATION_LOG).select(*tables.MESSAGE_KEY, "msg_ts").distinct()
    messages = defaultdict(list)
    for row in refiner.decode_observations(spark, scale_dir(table)).join(log, tables.MESSAGE_KEY).collect():
        messages[tuple(row[key] for key in VISIT_KEYS)].append(
            (row.msg_ts, row.msg_partition, row.msg_offset, row.departureDiff))
    expected = [(*key, len(m), sum(x[3] for x in m), max(m)[3]) for key, m in messages.items()]
    found = refiner.visit_final_delays(spark, scale_dir(table)).select(*VISIT_KEYS, "n_messages", "summed_delay", "final_delay")
    assert as_multiset(found.collect()) == as_multiset(expected)


def test_batch_preview(spark):
    passing = refiner.filter_labels(spark, scale_dir("sf0.001")).collect()
    held, shown = (Counter(map(str, rows)) for rows in (passing, refiner.batch_preview(spark, scale_dir("sf0.001"), 1).collect()))
    assert not shown - held
    sizes = Counter(row.batch_id for row in passing)
    found = Counter(row.batch_id for row in refiner.batch_preview(spark, scale_dir("sf0.001"), 1).collect())
    assert found == {batch: min(n, 1) for batch, n in sizes.items()} and max(sizes.values()) > 1


@BOTH
def test_strict_refiner(spark, table):
    failed = {row.batch_id for row in refiner.id_rejects(spark, scale_dir(table)).collect()}
    expected = [row for row in refiner.gated_archive(spark, scale_dir(table)).collect() if row.batch_id not in failed]
    assert failed and as_multiset(refiner.strict_refiner(spark, scale_dir(table)).collect()) == as_multiset(expected)


def test_choose_published_model(spark, tmp_path):
    """The report against one model after the other; a new version takes the old one's place."""
    folder = scale_dir("sf0.001")
    newest = {row.model_name: row for row in snapshots.latest_usable(tables.model_snapshots(spark, folder)).collect()}
    last = max(row.batch_id for row in newest.values())
    later = tables.passing_archive(spark, folder).where(F.col("batch_id") > last).select("label", snapshots.features_array()).collect()
    found = {row.model_name: row for row in models.choose_published_model(spark, folder).collect()}
    assert set(found) == set(newest)
    for name, model in newest.items():
        errors = []
        for label, x in later:
            z = x if model.feature_scale is None else [
                0.0 if s == 0 else (v - m) / s for v, m, s in zip(x, model.feature_mean, model.feature_scale)]
            errors.append((label - (model.intercept or 0.0) - sum(w * v for w, v in zip(model.weights, z))) ** 2)
        assert found[name].n_scored == len(errors) and found[name].mse == pytest.approx(fmean(errors), rel=1e-9)
    assert [name for name, row in found.items() if row.chosen] == [min(found, key=lambda n: (found[n].mse, n))]

    path = f"{tmp_path}/model"
    assert snapshots.published(spark, path) is None
    for version, name in enumerate(sorted(newest)):
        snapshots.publish(spark.createDataFrame([(name,)], "model_name string"), path)
        assert snapshots.published(spark, path).first().asDict() == {"model_name": name, "version": version}
