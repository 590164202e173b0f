"""Order-dependent work over per-batch tables without a single-partition window.

A window ordered over a whole table runs in one task. Here the table is cut
into batch_id ranges; each range is numbered locally, and the offsets of the
ranges (one small row per range, a bounded count) are added afterwards.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayflow.session import written

MAX_RANGES = 50_000


def global_index(df: DataFrame, order_col: str = "batch_id") -> DataFrame:
    """Add ``idx``: 0-based position of each row in ascending ``order_col`` (values must be unique)."""
    spark = df.sparkSession
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    if lo is None:
        return df.withColumn("idx", F.lit(None).cast("bigint"))
    span = hi - lo + 1
    n_ranges = min(MAX_RANGES, max(1, spark.sparkContext.defaultParallelism * 4))
    width = max(1, math.ceil(span / n_ranges))
    ranged = df.withColumn("_range", F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width)).cast("bigint"))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per range (at most MAX_RANGES): ordering this small table in one task is bounded work.
    offsets = counts.select("_range", (F.sum("_cnt").over(Window.orderBy("_range")) - F.col("_cnt")).alias("_off"))
    local = Window.partitionBy("_range").orderBy(order_col)
    numbered = ranged.withColumn("_local", F.row_number().over(local) - 1)
    return numbered.join(F.broadcast(offsets), "_range") \
        .withColumn("idx", (F.col("_off") + F.col("_local")).cast("bigint")) \
        .drop("_range", "_off", "_local")


def trailing_sums(df: DataFrame, value_cols: list[str], rows: int, order_col: str = "batch_id") -> DataFrame:
    """For each row, sums of ``value_cols`` over it and the ``rows - 1`` rows before it in order.

    Each row is sent to the ``rows`` positions it contributes to and summed
    there: exact sums of at most ``rows`` terms, fully distributed.
    """
    indexed = global_index(df.select(order_col, *value_cols), order_col)
    spread = indexed.select(
        F.explode(F.sequence(F.col("idx"), F.col("idx") + F.lit(rows - 1))).alias("target"), *value_cols)
    summed = spread.groupBy("target").agg(*[F.sum(c).alias(f"sum_{c}") for c in value_cols],
                                          F.count(F.lit(1)).alias("n_rows"))
    return indexed.join(summed, indexed["idx"] == summed["target"]).drop("target", "idx")


def running_totals(df: DataFrame, keys: list[str], order_col: str, value_cols: list[str]) -> DataFrame:
    """For each row, ``before_`` sums of ``value_cols`` over the rows with equal ``keys`` and a smaller ``order_col``.

    ``order_col`` is unique within its keys; there are no nulls in either. Rows are sorted by range, so a key with a large
    share of all rows is spread over many tasks. Sums run within each task's share; what lies in earlier shares is added
    from one row for each task and key.
    """
    placed = written(df.repartitionByRange(*keys, order_col).withColumn("_task", F.spark_partition_id()), "ordered")
    shares = placed.groupBy(*keys, "_task").agg(*[F.sum(c).alias(c) for c in value_cols])
    earlier = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shares.select(*keys, "_task", *[F.sum(c).over(earlier).alias(f"_{c}") for c in value_cols])
    within = Window.partitionBy(*keys, "_task").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = placed.select("*", *[F.sum(c).over(within).alias(f"before_{c}") for c in value_cols])
    return local.join(offsets, [*keys, "_task"]).select(*df.columns, *[
        (F.coalesce(f"before_{c}", F.lit(0)) + F.coalesce(f"_{c}", F.lit(0))).alias(f"before_{c}") for c in value_cols])
