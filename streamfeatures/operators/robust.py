"""Robust location per group: median, MAD and the Huber M-estimate.

The estimate is computed from a per-group histogram of integer values (count
per distinct value), which a partially aggregated shuffle builds. When the
values are bounded integers - whole-second errors within +-3600 here - each
group's histogram has a bounded number of rows however many rows feed it, so
the per-group solve in pandas never holds an unbounded group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAD_SCALE = 1.4826  # makes the MAD consistent with the standard deviation for normal data
HUBER_K = 1.345  # Huber tuning constant, 95% efficiency at the normal


def histogram_solver(keys: Sequence[str], scale: float):
    """The per-group solve, as one self-contained function.

    Everything it needs is defined inside it, so Spark ships it to the
    Python workers by value; executors need numpy and pandas, not this
    package.
    """
    mad_scale, huber_k = MAD_SCALE, HUBER_K

    def weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
        # Median of a histogram; the mean of the two middle values when the count is even.
        order = np.argsort(values, kind="stable")
        v, w = values[order], weights[order]
        cum = np.cumsum(w)
        n = int(cum[-1])
        lo = v[np.searchsorted(cum, (n - 1) // 2 + 1)]
        hi = v[np.searchsorted(cum, n // 2 + 1)]
        return (float(lo) + float(hi)) / 2.0

    def huber_location(v: np.ndarray, w: np.ndarray, c: float) -> float:
        # Root of sum w * clip(v - m, -c, c) = 0: bisection over the breakpoints
        # of this piecewise-linear, non-increasing function, then an exact
        # linear solve on the bracketing segment.
        def psi(m: float) -> float:
            return float(np.sum(w * np.clip(v - m, -c, c)))

        bp = np.unique(np.concatenate([v - c, v + c]))
        lo, hi = 0, len(bp) - 1  # psi(bp[0]) >= 0 >= psi(bp[-1])
        while hi - lo > 1:
            mid = (lo + hi) // 2
            if psi(bp[mid]) >= 0:
                lo = mid
            else:
                hi = mid
        a, b = bp[lo], bp[hi]
        pa, pb = psi(a), psi(b)
        if pa == pb:
            return (a + b) / 2.0
        return a + pa * (b - a) / (pa - pb)

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        v = group["value"].to_numpy(dtype=float) / scale
        w = group["count"].to_numpy(dtype=float)
        med = weighted_median(v, w)
        s = mad_scale * weighted_median(np.abs(v - med), w)
        robust = med if s == 0 else huber_location(v, w, huber_k * s)
        row = {k: group[k].iloc[0] for k in keys}
        row.update(rides=int(w.sum()), mean_bias=float(np.sum(v * w) / np.sum(w)), robust_bias=robust)
        return pd.DataFrame([row])

    return solve


def robust_location(df: DataFrame, keys: Sequence[str], value: str, scale: float = 1.0) -> DataFrame:
    """Per group: rows, plain mean and Huber M-estimate of ``value / scale``.

    ``value`` must be an integer column with a bounded range, so the
    histogram per group stays small.
    """
    hist = df.groupBy(*keys, F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.select(*keys).schema.fields)
    schema = f"{key_schema}, rides bigint, mean_bias double, robust_bias double"
    return hist.groupBy(*keys).applyInPandas(histogram_solver(list(keys), scale), schema)
