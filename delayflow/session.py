"""Session helpers: a configured SparkSession and per-run output folders.

Jobs that write tables (archives, quarantines, snapshots, checkpoints) put
them under the shared folder the cluster names in ``spark.checkpoint.dir``.
When that is unset the session's warehouse folder is used; both are cluster
settings, so nothing here falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "delayflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    AQE is on so joins against per-batch tables become broadcasts only when
    their measured size allows it, and skewed partitions get split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: spark.checkpoint.dir, else the warehouse folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        checkpoint = spark.sparkContext.getCheckpointDir()
        root = checkpoint if checkpoint else None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; runs never share or delete each other's files."""
    return f"{shared_root(spark)}/delayflow/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table in a fresh folder, for results that several steps read."""
    spark, folder = df.sparkSession, run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
