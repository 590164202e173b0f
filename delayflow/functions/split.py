"""Repeatable train/test split by a hash of each point's content.

A point is for training when the first eight hex digits of
md5('salt|batch_id|month|dayOfWeek|hour|routeId|stopId|L') sort below the
threshold, with L = round(label * 1000) half away from zero. Equal points fall
on the same side, and the split depends neither on partitioning nor on the
order rows arrive in, so reruns and replays split identically.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from delayflow import settings


def split_key(salt: str, batch_id: Column, month: Column, day_of_week: Column, hour: Column,
              route: Column, stop: Column, label: Column) -> Column:
    scaled = F.round(label * F.lit(1000.0)).try_cast("bigint")
    parts = [F.lit(salt), batch_id.cast("bigint"), month.try_cast("bigint"), day_of_week.try_cast("bigint"),
             hour.try_cast("bigint"), route.try_cast("bigint"), stop.try_cast("bigint"), scaled]
    return F.substring(F.md5(F.concat_ws("|", *[p.cast("string") for p in parts])), 1, 8)


def is_train(key: Column, threshold: str | None = None) -> Column:
    return key < F.lit(threshold or settings.SPLIT_THRESHOLD)


def point_split_key(salt: str, batch_id: Column, label: Column, features: Column) -> Column:
    """Split key of a labelled point; features 0-4 are route, stop, month, dayOfWeek, hour."""
    return split_key(salt, batch_id, features[2], features[3], features[4], features[0], features[1], label)


def row_split_key(salt: str) -> Column:
    """Split key of a refined row with integer calendar and id columns."""
    return split_key(salt, F.col("batch_id"), F.col("month"), F.col("dayOfWeek"), F.col("hour"),
                     F.col("routeId"), F.col("stopId"), F.col("label"))
