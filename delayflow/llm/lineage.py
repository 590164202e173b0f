"""Cutting the lineage of iterative jobs through files that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from delayflow.session import shared_root

RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and read it from there from now on.

    The shuffle files that led to it go as soon as it is written, so the disk that an iterative job takes doesn't grow
    with its steps. A folder is set only where the session names none: then it lies beside the session's other shared
    output.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/checkpoints")
    before = spark.conf.get(RELEASE_SHUFFLES)
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint()  # a new query, since each keeps the setting that it began with
    finally:
        spark.conf.set(RELEASE_SHUFFLES, before)
