"""Landing batches that arrive in several micro-batches, with copies of messages in different files."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from delayflow.plans import learner
from delayflow.streaming import learner as learner_stream
from delayflow.streaming.sinks import read_latest
from tests.conftest import scale_dir


def rows(df, columns):
    return Counter(map(str, df.select(*columns).collect()))


@pytest.fixture()
def split_log(spark, tmp_path):
    """Lay a table as two files that each hold about half of every batch; some messages stand in both."""
    def lay(table):
        log = spark.read.parquet(f"{scale_dir('sf0.001')}/{table}.parquet")
        half = F.pmod(F.xxhash64("msg_offset"), F.lit(5))
        for part, keep in enumerate((half <= 2, half >= 2)):
            log.where(keep).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table}")
        return f"{tmp_path}/{table}"

    return lay


def test_training_decoder_equals_backfill(spark, split_log, tmp_path):
    learner_stream.start_training_decoder(spark, split_log("training_log"), f"{tmp_path}/out", f"{tmp_path}/cp",
                                          1).awaitTermination()
    expected = learner.decode_training_points(spark, scale_dir("sf0.001"))
    keys = ["msg_partition", "msg_offset", "batch_id", "label", "features"]
    assert rows(read_latest(spark, f"{tmp_path}/out/points"), keys) == rows(expected, keys)
