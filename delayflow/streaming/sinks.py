"""Idempotent table sinks for the streaming jobs and the archive upsert.

Streaming sinks are written per micro-batch: micro-batch ``k`` of a stream
overwrites the folder ``micro_batch=k`` of each output table. The checkpoint's
offset log pins the input files of every micro-batch, so a micro-batch replayed
after a failure reads the same files and rewrites the same folder; nothing is
duplicated and no other micro-batch's output is touched. Rows keep their
landing batch_id. A micro-batch works out its landing batches whole, with the
messages that came earlier, so for each batch_id the rows of the newest
micro-batch are complete and replace all older ones.

The archive upsert keeps rows partitioned by ranges of batch_id
(``batch_range``), so a re-delivered batch replaces its rows by rewriting only
the ranges the delivery touches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from delayflow.streaming import merged

BATCHES_PER_RANGE = 1000
LANDED_IN = "batch_id bigint, micro_batch bigint"


def write_micro_batch(df: DataFrame, path: str, epoch: int) -> None:
    """Replace micro-batch ``epoch``'s output in the table at ``path``."""
    df.write.mode("overwrite").parquet(f"{path}/micro_batch={epoch}")


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def whole_batches(batch: DataFrame, path: str, epoch: int) -> DataFrame:
    """All messages landed so far of every batch_id in this micro-batch.

    A landing batch may arrive in several micro-batches. The messages are kept at ``path``, so that each micro-batch
    can work out its landing batches from the beginning and replace what an earlier one made of a part. An index says
    which micro-batches brought messages of which batch_ids, so only these are read again, however long the stream has
    been running. A landing batch is ten seconds of arrivals, so they are few.
    """
    spark = batch.sparkSession
    write_micro_batch(batch.sortWithinPartitions("batch_id"), path, epoch)
    landed = spark.read.schema(batch.schema).parquet(f"{path}/micro_batch={epoch}")
    touched = landed.select("batch_id").distinct()
    before = merged.read_until(spark, f"{path}_index", LANDED_IN, epoch - 1).join(touched, "batch_id", "left_semi") \
        .select("micro_batch").distinct().collect()
    merged.write_part(touched.withColumn("micro_batch", F.lit(epoch).cast("bigint")), f"{path}_index", LANDED_IN, epoch)
    if not before:
        return landed
    earlier = spark.read.schema(batch.schema).parquet(*[f"{path}/micro_batch={row[0]}" for row in before])
    return landed.unionByName(earlier.join(touched, "batch_id", "left_semi"))


def newest_since(spark: SparkSession, path: str, landed: str, schema: str, first: int, epoch: int) -> DataFrame:
    """Rows at ``path`` of each batch_id from ``first`` on, from the newest micro-batch up to ``epoch`` that brought it.

    ``landed`` is where ``whole_batches`` keeps the messages. Only micro-batches with such rows are read.
    """
    newest = merged.read_until(spark, f"{landed}_index", LANDED_IN, epoch).where(F.col("batch_id") >= first) \
        .groupBy("batch_id").agg(F.max("micro_batch").alias("micro_batch"))
    held_in = [row[0] for row in newest.select("micro_batch").distinct().collect()]
    rows = spark.read.schema(f"{schema}, micro_batch bigint").option("basePath", path) \
        .parquet(*[f"{path}/micro_batch={number}" for number in held_in])
    return rows.join(newest, ["batch_id", "micro_batch"], "left_semi").drop("micro_batch")


def read_latest(spark: SparkSession, path: str, written: str | None = None) -> DataFrame | None:
    """Rows of each batch_id from the newest micro-batch that worked on that batch.

    ``written`` names a table with a row for every batch of every micro-batch. It is needed where a batch may lose
    all its rows at ``path`` when more of it arrives.
    """
    t = read_table(spark, path)
    if t is None:
        return None
    newest = (read_table(spark, written) if written else t).groupBy("batch_id").agg(F.max("micro_batch").alias("micro_batch"))
    return t.join(newest, ["batch_id", "micro_batch"], "left_semi").drop("micro_batch")


def batch_range(batch_id, per_range: int = BATCHES_PER_RANGE):
    return F.floor(batch_id / F.lit(per_range)).cast("bigint")


def upsert_batches(df: DataFrame, path: str, staging_root: str, per_range: int = BATCHES_PER_RANGE) -> None:
    """Replace, in the range-partitioned table at ``path``, all rows of every batch_id present in ``df``.

    Rows of other batches in the touched ranges are carried over; the merged
    ranges are staged first (a table cannot be read and overwritten by the same
    job) and then swapped in with a dynamic partition overwrite.
    """
    spark = df.sparkSession
    new = df.withColumn("batch_range", batch_range(F.col("batch_id"), per_range))
    old = read_table(spark, path, schema_text(new))
    if old is None:
        _by_range(new).partitionBy("batch_range").parquet(path)
        return
    touched = new.select("batch_range").distinct()
    delivered = new.select("batch_id").distinct()
    kept = old.join(touched, "batch_range", "left_semi").join(delivered, "batch_id", "left_anti")
    new = new.unionByName(kept.select(*new.columns))
    staged = f"{staging_root}/{uuid.uuid4().hex}"
    new.write.parquet(staged)
    _by_range(spark.read.schema(new.schema).parquet(staged)).mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch_range").parquet(path)


def _by_range(rows: DataFrame) -> DataFrameWriter:
    """Write few files for each range of batches; Spark splits the ranges that are too large for one task."""
    return rows.hint("rebalance", "batch_range").write


def replace_batches(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``rows`` to the table ``name`` in ``folder`` in place of what it holds of their batches; return the table.

    A job that is run again for the same batches thus leaves the same table.
    """
    upsert_batches(rows, f"{folder}/{name}", f"{folder}/staging")
    return rows.sparkSession.read.schema(f"{schema_text(rows)}, batch_range bigint").parquet(f"{folder}/{name}") \
        .select(*rows.columns)


def schema_text(rows: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
