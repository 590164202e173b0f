"""Online linear regression: one gradient step per micro-batch, computed as a distributed scan.

For a batch with n > 0 training points the model takes one step

    w <- w - eta * (1/n) * sum_i (w . x_i - y_i) x_i  =  w - (eta/n) (A w - c)

with A = sum x_i x_i^T and c = sum y_i x_i over the batch's points. So the
whole recurrence needs only each batch's (n, A, c), a few dozen numbers that
one partial-aggregated ``groupBy("batch_id")`` computes in a single shuffle.

Each step is the affine map w -> M w + q with M = I - (eta/n) A and
q = (eta/n) c, and affine maps compose associatively. That turns the
sequential fold into a parallel prefix scan:

1. batches are cut into contiguous batch_id ranges (chunks) and each chunk's
   maps are composed into one (M, q) in its own task;
2. the chunk summaries (a bounded number of small rows) are folded in order
   to find the weights entering every chunk;
3. each chunk replays its batches from those weights with the exact step
   formula, emitting the weights after every batch.

No observation or point ever reaches the driver, and no task holds more than
one chunk of per-batch moments.
"""

from __future__ import annotations

import math
import sys
from bisect import bisect_right
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark import cloudpickle

from delayflow import settings
from delayflow.session import written

# The per-chunk functions below run in Python workers; shipping this module's code with them means
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# At most this many per-batch rows go to one task, and at most this many chunks are folded in one task.
MAX_GROUP_ROWS = 50_000
SCAN = "batch_id bigint, n bigint, n_cum bigint, w array<double>, finite boolean"


def design_columns(features: Column, dim: int, scaler: list[tuple[float, float]] | None,
                   intercept: bool) -> list[Column]:
    """The model's input vector: optional leading 1, then raw or standardised features.

    A standardised feature is (x - mean) / std, or 0 when std is 0.
    """
    cols = [F.lit(1.0)] if intercept else []
    for i in range(dim):
        x = features[i]
        if scaler is not None:
            mean, std = scaler[i]
            x = F.lit(0.0) if std == 0 else (x - F.lit(mean)) / F.lit(std)
        cols.append(x.cast("double"))
    return cols


def batch_moments(points: DataFrame, design: list[Column], train: Column | None = None) -> DataFrame:
    """Per batch_id: training count n, upper triangle of A = X^T X and c = X^T y over training rows.

    Every batch with any point gets a row, so test-only batches appear with n = 0.
    """
    d = len(design)
    named = points.select("batch_id", F.col("label").cast("double").alias("y"),
                          (train if train is not None else F.lit(True)).alias("t"),
                          *[c.alias(f"x{i}") for i, c in enumerate(design)])
    t = F.col("t")
    aggs = [F.count_if(t).alias("n")]
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.sum(F.when(t, F.col(f"x{i}") * F.col(f"x{j}")).otherwise(0.0)).alias(f"a_{i}_{j}"))
    for i in range(d):
        aggs.append(F.sum(F.when(t, F.col("y") * F.col(f"x{i}")).otherwise(0.0)).alias(f"c_{i}"))
    return named.groupBy("batch_id").agg(*aggs)


def _matrices(pdf: pd.DataFrame, d: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    k = len(pdf)
    a = np.zeros((k, d, d))
    for i in range(d):
        for j in range(i, d):
            col = pdf[f"a_{i}_{j}"].to_numpy(dtype=float)
            a[:, i, j] = col
            a[:, j, i] = col
    c = np.stack([pdf[f"c_{i}"].to_numpy(dtype=float) for i in range(d)], axis=1) if d else np.zeros((k, 0))
    return a, c, pdf["n"].to_numpy(dtype=np.int64)


def _compose_chunk(d: int, step: float):
    def compose(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("batch_id")
        a, c, n = _matrices(pdf, d)
        m_total, q_total = np.eye(d), np.zeros(d)
        with np.errstate(all="ignore"):
            for k in range(len(pdf)):
                if n[k] == 0:
                    continue
                m_k = np.eye(d) - (step / n[k]) * a[k]
                q_k = (step / n[k]) * c[k]
                m_total = m_k @ m_total
                q_total = m_k @ q_total + q_k
        return pd.DataFrame({"chunk": [int(pdf["chunk"].iloc[0])], "m": [m_total.ravel().tolist()],
                             "q": [q_total.tolist()], "n": [int(n.sum())]})
    return compose


def _fold_chunks(d: int, w0: list[float], n0: int):
    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("chunk")
        w, total = np.asarray(w0, dtype=float), int(n0)
        starts, counts = [], []
        with np.errstate(all="ignore"):
            for m, q, n in zip(pdf["m"], pdf["q"], pdf["n"]):
                starts.append(w.tolist())
                counts.append(total)
                w = np.asarray(m, dtype=float).reshape(d, d) @ w + np.asarray(q, dtype=float)
                total += int(n)
        return pd.DataFrame({"chunk": pdf["chunk"].astype("int64"), "w_in": starts, "n_in": counts})
    return fold


def _replay_chunk(d: int, step: float):
    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("batch_id")
        a, c, n = _matrices(pdf, d)
        w = np.asarray(pdf["w_in"].iloc[0], dtype=float)
        total = int(pdf["n_in"].iloc[0])
        weights, cumulative, finite = [], [], []
        with np.errstate(all="ignore"):
            for k in range(len(pdf)):
                if n[k] > 0:
                    w = w - (step / n[k]) * (a[k] @ w - c[k])
                    total += int(n[k])
                weights.append(w.tolist())
                cumulative.append(total)
                finite.append(bool(np.all(np.isfinite(w))))
        return pd.DataFrame({"batch_id": pdf["batch_id"].astype("int64"), "n": n, "n_cum": cumulative,
                             "w": weights, "finite": finite})
    return replay


def chunk_cuts(moments: DataFrame) -> list[float]:
    """Batch ids that cut ``moments`` into chunks of about as many batches each, however the ids are spread."""
    parallelism = moments.sparkSession.sparkContext.defaultParallelism
    chunks = max(parallelism * 4, math.ceil(moments.count() / MAX_GROUP_ROWS))
    if chunks > MAX_GROUP_ROWS:
        raise ValueError(f"{chunks} chunks exceed the scan's two-level bound")
    return sorted(set(moments.approxQuantile("batch_id", [i / chunks for i in range(1, chunks)], 0.25 / chunks)))


def sgd_scan(moments: DataFrame, dim: int, step: float = settings.STEP_SIZE, w0: list[float] | None = None,
             n0: int = 0, cuts: list[float] | None = None) -> DataFrame:
    """Weights after every batch of ``moments`` (ascending batch_id), from w0 (zeros by default).

    Returns batch_id, n (this batch's training points), n_cum (n0 plus all
    training points so far), w (array<double> of length dim) and finite
    (whether every weight is finite). Batches with n = 0 keep the weights.
    """
    w0 = list(w0) if w0 is not None else [0.0] * dim
    splits = [-math.inf, *(chunk_cuts(moments) if cuts is None else cuts), math.inf]
    if len(splits) > 2:
        chunked = Bucketizer(splits=splits, inputCol="at", outputCol="bucket") \
            .transform(moments.withColumn("at", F.col("batch_id").cast("double"))) \
            .withColumn("chunk", F.col("bucket").cast("bigint")).drop("at", "bucket")
    else:
        chunked = moments.withColumn("chunk", F.lit(0).cast("bigint"))
    summary_schema = "chunk bigint, m array<double>, q array<double>, n bigint"
    summaries = chunked.groupBy("chunk").applyInPandas(_compose_chunk(dim, step), summary_schema)
    starts = summaries.groupBy(F.lit(0).alias("all")).applyInPandas(
        _fold_chunks(dim, w0, n0), "chunk bigint, w_in array<double>, n_in bigint")
    # One small row per chunk, MAX_GROUP_ROWS at most: the join is a broadcast within a proven size bound.
    seeded = chunked.join(F.broadcast(starts), "chunk")
    return seeded.groupBy("chunk").applyInPandas(_replay_chunk(dim, step), SCAN)


def sgd_scan_exact(moments: DataFrame, dim: int, step: float = settings.STEP_SIZE,
                   w0: list[float] | None = None, n0: int = 0, max_restarts: int = 64) -> DataFrame:
    """``sgd_scan`` whose first non-finite batch is exact even when the weights overflow.

    A chunk summary multiplies many steps together and can overflow a little
    before the weights themselves do, which would start the next chunk from
    non-finite weights. When weights turn non-finite, the scan is therefore
    rerun from the last finite weights, so the batch where they overflow is
    always reached by stepping from an exact state. Converging models never
    rerun; a diverging one reruns once or a few times.

    The moments, a small row per batch, are written once and read by all steps.
    """
    moments = written(moments, "moments")
    cuts, pieces, after = chunk_cuts(moments), [], None
    for _ in range(max_restarts):
        part = moments if after is None else moments.where(F.col("batch_id") > F.lit(after))
        scan = written(sgd_scan(part, dim, step, w0, n0, cuts), "scan")
        bad = first_non_finite(scan)
        if bad is None:
            return _united([*pieces, scan])
        last = scan.where((F.col("batch_id") < F.lit(bad)) & F.col("finite")) \
            .agg(F.max_by(F.struct("batch_id", "w", "n_cum"), F.col("batch_id")).alias("s")).first()["s"]
        first = part.agg(F.min("batch_id")).first()[0]
        if last is None or bisect_right(cuts, bad) == bisect_right(cuts, first):  # reached from an exact state
            return _united([*pieces, scan])
        pieces.append(scan.where(F.col("batch_id") <= F.lit(last["batch_id"])))
        w0, n0, after = list(last["w"]), int(last["n_cum"]), last["batch_id"]
    raise RuntimeError(f"the weights after batch {after} are not settled after {max_restarts} restarts")


def _united(pieces: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, pieces)


def first_non_finite(scan: DataFrame) -> int | None:
    """The smallest training batch_id whose weights are not all finite, or None (one aggregate row)."""
    return scan.agg(F.min(F.when(~F.col("finite") & (F.col("n") > 0), F.col("batch_id")))).first()[0]


def before(df: DataFrame, first_bad: int | None) -> DataFrame:
    """Rows strictly before batch ``first_bad`` (all rows when it is None)."""
    return df if first_bad is None else df.where(F.col("batch_id") < F.lit(first_bad))


class ModelDiverged(RuntimeError):
    """Raised when the online model's weights stop being finite."""

    def __init__(self, batch_id: int):
        super().__init__(f"online model weights became non-finite at batch {batch_id}")
        self.batch_id = batch_id
