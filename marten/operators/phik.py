"""Phi-K association between mixed categorical and interval columns.

Following Baak, Koopman, Snoek and Klous (2020, arXiv:1811.11440): interval
columns are cut into equal-width bins, and for each pair of columns the
Pearson chi-square of their contingency table is mapped to the correlation
of a bivariate normal that, binned on the same grid, gives that chi-square.

Spark does all work that grows with the data: one aggregate for the bin
limits, one grouped count over all columns together, and one count per
(pair, cell).  Only the per-pair contingency tables -- bounded by the
number of cells, not rows -- reach the Pandas function that solves for the
correlation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(64)


def _cdf(x: np.ndarray) -> np.ndarray:
    """Standard normal distribution function, vectorised (Abramowitz and Stegun 26.2.17)."""
    x = np.asarray(x, dtype=float)
    ax = np.abs(x)
    t = 1.0 / (1.0 + 0.2316419 * ax)
    poly = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    upper = np.exp(-ax * ax / 2) / math.sqrt(2 * math.pi) * poly
    upper = np.where(np.isinf(ax), 0.0, upper)
    return np.where(x >= 0, 1.0 - upper, upper)


def _edges(n: int) -> np.ndarray:
    e = np.linspace(-5.0, 5.0, n + 1)
    e[0], e[-1] = -np.inf, np.inf
    return e


def binned_normal(rho: float, r: int, k: int) -> np.ndarray:
    """Cell probabilities of a standard bivariate normal with correlation ``rho`` on an r x k grid.

    The grid splits [-5, 5] into equal bins on each axis (outer bins run to
    infinity).
    """
    ex, ey = _edges(r), _edges(k)
    if rho >= 1.0:
        lo = np.maximum.outer(ex[:-1], ey[:-1])
        hi = np.minimum.outer(ex[1:], ey[1:])
        return np.where(hi > lo, _cdf(hi) - _cdf(lo), 0.0)
    s = math.sqrt(1.0 - rho * rho)
    p = np.zeros((r, k))
    for i in range(r):
        a, b = max(ex[i], -9.0), min(ex[i + 1], 9.0)
        x = (b - a) / 2 * _NODES + (a + b) / 2
        w = (b - a) / 2 * _WEIGHTS * np.exp(-x * x / 2) / math.sqrt(2 * math.pi)
        cy = _cdf((ey[:, None] - rho * x[None, :]) / s)  # (k + 1) x nodes
        p[i] = ((cy[1:] - cy[:-1]) * w[None, :]).sum(axis=1)
    return p


def _chi2_of(p: np.ndarray, n: float) -> float:
    rows, cols = p.sum(axis=1), p.sum(axis=0)
    denom = np.outer(rows, cols)
    mask = denom > 0
    return float(n * ((p[mask] ** 2 / denom[mask]).sum() - 1.0))


def phik_from_table(table: np.ndarray) -> float | None:
    """Phi-K for one contingency table of counts (empty rows and columns ignored)."""
    t = np.asarray(table, dtype=float)
    t = t[t.sum(axis=1) > 0][:, t.sum(axis=0) > 0]
    r, k = t.shape
    if r < 2 or k < 2:
        return None
    n = t.sum()
    chi2 = _chi2_of(t / n, n)
    floor = float((r - 1) * (k - 1))
    top = n * min(r - 1, k - 1)
    if chi2 <= floor:
        return 0.0
    if chi2 >= top:
        return 1.0
    full = _chi2_of(binned_normal(1.0, r, k), n)

    def target(rho: float) -> float:
        return floor + (top - floor) * _chi2_of(binned_normal(rho, r, k), n) / full

    lo, hi = 0.0, 1.0
    for _ in range(50):
        mid = (lo + hi) / 2
        if target(mid) < chi2:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def _solve_pair(pdf: pd.DataFrame) -> pd.DataFrame:
    """One pair's cells ``(column_x, column_y, x, y, n)`` -> one row with its Phi-K."""
    table = pdf.pivot_table(index="x", columns="y", values="n", aggfunc="sum", fill_value=0).to_numpy()
    return pd.DataFrame({
        "column_x": [pdf["column_x"].iloc[0]],
        "column_y": [pdf["column_y"].iloc[0]],
        "phik": [phik_from_table(table)],
    })


def phik_matrix(df: DataFrame, cols: Sequence[str], interval_cols: Sequence[str] = (), bins: int = 10) -> DataFrame:
    """Phi-K for every ordered pair of ``cols`` (1 on the diagonal), in long form.

    ``interval_cols`` are cut into ``bins`` equal-width bins between their
    minimum and maximum; the others are treated as categories.  NULLs are
    dropped pair by pair.
    """
    cols = list(cols)
    intervals = [c for c in cols if c in interval_cols]
    binned = df.select(*cols)
    if intervals:
        lim = df.agg(*[x for c in intervals for x in (F.min(F.col(c).cast("double")).alias(f"{c}__lo"),
                                                      F.max(F.col(c).cast("double")).alias(f"{c}__hi"))])
        binned = binned.crossJoin(F.broadcast(lim))
    exprs = []
    for c in cols:
        if c in intervals:
            x, lo, hi = F.col(c).cast("double"), F.col(f"{c}__lo"), F.col(f"{c}__hi")
            b = F.when(hi == lo, F.lit(0)).otherwise(
                F.least(F.floor((x - lo) / ((hi - lo) / bins)), F.lit(bins - 1)))
            exprs.append(F.when(x.isNotNull(), b).cast("string").alias(c))
        else:
            exprs.append(F.col(c).cast("string").alias(c))
    cells = binned.select(*exprs).groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    exploded = cells.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("column_x"), F.lit(b).alias("column_y"), F.col(a).alias("x"),
                 F.col(b).alias("y"), F.col("__n").alias("n")) for a, b in pairs])).alias("c")).select("c.*")
    per_cell = exploded.filter(F.col("x").isNotNull() & F.col("y").isNotNull()) \
        .groupBy("column_x", "column_y", "x", "y").agg(F.sum("n").alias("n"))
    solved = per_cell.groupBy("column_x", "column_y").applyInPandas(
        _solve_pair, "column_x string, column_y string, phik double")
    mirrored = solved.select(F.col("column_y").alias("column_x"), F.col("column_x").alias("column_y"), "phik")
    diag = df.sparkSession.createDataFrame([(c, c, 1.0) for c in cols], "column_x string, column_y string, phik double")
    return solved.unionByName(mirrored).unionByName(diag)
