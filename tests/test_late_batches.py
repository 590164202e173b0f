"""Late training batches and the search for a gradient step, against one step after the other."""

import numpy as np
import pytest

from delayflow.operators import decode, late
from delayflow.plans import learner
from delayflow.sources import tables
from tests.conftest import scale_dir
from tests.helpers import as_multiset


def standardised(features, scaler):
    return np.array([1.0, *[0.0 if std == 0 else (x - mean) / std for x, (mean, std) in zip(features, scaler)]])


def trained(points, scaler, step=0.01):
    """The weights after each batch with training points, from ``points`` by batch."""
    w, out = np.zeros(len(scaler) + 1), {}
    for batch in sorted(points):
        rows = [(y, standardised(x, scaler)) for y, x, is_train in points[batch] if is_train]
        if rows:
            w = w - step * sum((w @ z - y) * z for y, z in rows) / len(rows)
            out[batch] = w
    return out


def by_batch(rows):
    points = {}
    for row in rows:
        points.setdefault(row.batch_id, []).append((row.label, row.features, row.is_train))
    return points


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_late_batches_join_at_their_place(spark, tmp_path, table):
    folder = scale_dir(table)
    log = tables.training_messages(spark, folder)
    behind = tables.distinct_messages(tables.training_messages(spark, folder, table=tables.LATE_TRAINING_LOG)) \
        .join(log, tables.MESSAGE_KEY, "left_anti")
    scaler = learner.scaler_of(decode.decode_training(log))
    on_time, came_late = (learner.split_points(decode.decode_training(m)).collect() for m in (log, behind))
    weights, all_points = trained(by_batch(on_time + came_late), scaler), by_batch(on_time + came_late)
    n_late = {batch: sum(p[2] for p in points) for batch, points in by_batch(came_late).items()}
    first = min((batch for batch, n in n_late.items() if n), default=float("inf"))

    found = learner.learner_late_batches(spark, folder).collect()
    assert {row.batch_id for row in found} == set(weights)
    for row in found:
        assert np.allclose([row.intercept, *row.weights], weights[row.batch_id], rtol=1e-7, atol=1e-7)
        assert row.n_train == sum(p[2] for p in all_points[row.batch_id])
        assert (row.n_late, row.revised) == (n_late.get(row.batch_id, 0), row.batch_id >= first)


def test_order_and_repetition_of_late_deliveries(spark, tmp_path):
    """Two late parts in either order, one of them delivered twice, give the same model."""
    folder = scale_dir("sf0.001")
    log, behind = (tables.read_table(spark, folder, name) for name in (tables.TRAINING_LOG, tables.LATE_TRAINING_LOG))
    middle = behind.approxQuantile("batch_id", [0.5], 0.01)[0]
    parts = [behind.where(f"batch_id <= {middle}"), behind.where(f"batch_id > {middle}")]
    scaler = [(10.0, 5.0)] * 9
    models = []
    for name, deliveries in (("ab", [log, *parts]), ("ba", [log, parts[1], parts[0], parts[1]])):
        for number, messages in enumerate(deliveries):
            late.fold_in(messages, f"{tmp_path}/{name}", number, scaler, 1e-9)
        models.append(as_multiset(late.read_snapshots(spark, f"{tmp_path}/{name}").collect(), 6))
    assert models[0] == models[1]


def test_step_size_search(spark):
    folder = scale_dir("sf0.001")
    split = learner.train_test_split(spark, folder)
    scaler, points = learner.scaler_of(split), by_batch(split.collect())
    found = {row.step: row for row in learner.step_size_search(spark, folder, (0.001, 0.01, 0.1, 50.0)).collect()}
    errors = {}
    for step in (0.001, 0.01, 0.1):
        after, w, errors[step] = trained(points, scaler, step), np.zeros(10), []
        for batch in sorted(points):
            w = after.get(batch, w)
            errors[step] += [(y - w @ standardised(x, scaler)) ** 2 for y, x, is_train in points[batch] if not is_train]
        assert found[step].n_scored == len(errors[step])
        assert found[step].mse == pytest.approx(np.mean(errors[step]), rel=1e-6)
    assert found[50.0].mse is None
    assert [step for step, row in found.items() if row.chosen] == [min(errors, key=lambda s: np.mean(errors[s]))]
