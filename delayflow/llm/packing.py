"""Integer arrays as compact byte strings, so that millions of them can be shuffled as a few rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def planes(values: np.ndarray) -> bytes:
    """First the lowest byte of every number, then the next; the high bytes, mostly equal, then compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unplaned(data: bytes, kind: type) -> np.ndarray:
    raw = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(raw.T).view(kind).ravel()


def parts_for(docs: DataFrame, text: str, size: int) -> int:
    """How many parts of about ``size`` bytes the texts make; 1 at least."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return total // size + 1
