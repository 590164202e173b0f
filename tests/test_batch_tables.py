"""Tables that batch jobs write: a rerun leaves them as they are, and new rows of a batch replace the old ones."""

from delayflow.plans import learner, refiner
from delayflow.streaming.sinks import read_table, replace_batches
from tests.conftest import scale_dir
from tests.helpers import as_multiset


def test_reruns_leave_the_same_tables(spark, tmp_path):
    folder, tables = scale_dir("sf0.001"), ("archive", "training_feed", "rejects", "visit_rejects")
    runs = []
    for _ in range(2):
        refiner.refiner_backfill(spark, folder, f"{tmp_path}/refiner")
        runs.append({name: as_multiset(read_table(spark, f"{tmp_path}/refiner/{name}").collect()) for name in tables})
    assert runs[0] == runs[1] and all(runs[0].values())


def test_learner_backfill_writes_its_tables(spark, tmp_path):
    snapshots = learner.learner_backfill(spark, scale_dir("sf0.001"), str(tmp_path))
    errors = read_table(spark, f"{tmp_path}/mse")
    assert errors.count() == read_table(spark, f"{tmp_path}/predictions").select("batch_id").distinct().count() > 0
    assert as_multiset(snapshots.collect()) == as_multiset(
        read_table(spark, f"{tmp_path}/snapshots").select(*snapshots.columns).collect())


def test_batches_are_replaced_whole(spark, tmp_path):
    first = [(1, "a"), (1, "a"), (2, "b"), (5000, "c")]
    for rows, expected in ((first, first), ([(1, "d"), (7000, "e")], [(1, "d"), (2, "b"), (5000, "c"), (7000, "e")]),
                           ([], [(1, "d"), (2, "b"), (5000, "c"), (7000, "e")])):
        found = replace_batches(spark.createDataFrame(rows, "batch_id bigint, name string"), str(tmp_path), "table")
        assert sorted(map(tuple, found.collect())) == expected
    for rows in ([], [], [(3, "f")]):
        found = replace_batches(spark.createDataFrame(rows, "batch_id bigint, name string"), str(tmp_path), "none")
        assert list(map(tuple, found.collect())) == rows
