"""Label-range expressions.

Both bounds are strict. NaN fails the upper bound because Spark orders NaN
above every number, so a NaN label is never trained on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from delayflow import settings


def label_passes(label: Column, low: float | None = None, high: float | None = None) -> Column:
    lo = settings.LABEL_LOW if low is None else low
    hi = settings.LABEL_HIGH if high is None else high
    return (label > F.lit(lo)) & (label < F.lit(hi))


def label_low(label: Column, low: float | None = None) -> Column:
    lo = settings.LABEL_LOW if low is None else low
    return label <= F.lit(lo)


def label_high(label: Column, high: float | None = None) -> Column:
    """At or above the upper bound, or NaN."""
    hi = settings.LABEL_HIGH if high is None else high
    return (label >= F.lit(hi)) | F.isnan(label)
