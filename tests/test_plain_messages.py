"""Which observation messages count as plain, and where that is checked. All messages here are made up for the test."""

from pyspark.sql import functions as F

from delayflow.functions import codec
from delayflow.operators import decode


def test_only_flat_objects_with_nothing_after_them_are_plain(spark):
    payloads = ['{"month":3}', '{"routeId":"Æ"}', '{"month":3} ', '{"month":3}}', '{"month":{"a":1}}', '{"month":3', "", "}", None]
    rows = spark.createDataFrame([(n, text) for n, text in enumerate(payloads)], "n int, payload string")
    found = rows.withColumn("typed", codec.parse_typed(F.col("payload"))) \
        .select("n", codec.is_plain(F.col("payload"), F.col("typed")).alias("plain")).collect()
    assert [row.n for row in found if row.plain] == [0, 1]


def test_the_check_is_no_part_of_a_generator(spark):
    rows = spark.range(5).select(F.lit(0).alias("msg_partition"), F.col("id").alias("msg_offset"),
                                 F.lit(1).alias("batch_id"), F.lit("{}").alias("payload"))
    plan = decode.parse_observations(rows)._jdf.queryExecution().optimizedPlan().toString()
    generators = [line for line in plan.splitlines() if "Generate " in line]
    assert len(generators) == 2 and any("NOT _plain#" in line for line in generators)
