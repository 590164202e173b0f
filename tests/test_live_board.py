"""The live board against plain sums, and the parts that long-running streams keep."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from delayflow.plans import refiner
from delayflow.streaming import board
from tests.conftest import scale_dir
from tests.helpers import as_multiset

ROWS = "name string, version bigint"


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_board_counts_each_message_once(spark, tmp_path, table):
    """The log lands in three files that share messages, and the stream is stopped and restarted in between."""
    lines = defaultdict(list)
    for row in refiner.decode_observations(spark, scale_dir(table)).collect():
        lines[row.routeId, row.lastUpdateTime // 3600].append(row.departureDiff)
    expected = [(*key, len(delays), sum(delays) / len(delays), max(delays)) for key, delays in lines.items()]

    log = spark.read.parquet(f"{scale_dir(table)}/observation_log.parquet")
    third = F.pmod(F.xxhash64("msg_offset"), F.lit(4))
    for kept in ([third <= 1], [(third >= 1) & (third <= 2), third >= 2]):
        for part in kept:
            log.where(part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        board.start_board(spark, f"{tmp_path}/log", f"{tmp_path}/board", f"{tmp_path}/checkpoint", 1).awaitTermination()
    assert as_multiset(board.read_board(spark, f"{tmp_path}/board").collect()) == as_multiset(expected)
