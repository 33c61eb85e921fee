"""Outlier trimming, box-plot statistics and category collapsing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marten.functions import cut
from marten.operators.quantiles import exact_quantiles


@dataclass(frozen=True)
class TrimRule:
    """Keep rows with ``lo < col < hi`` where ``lo``/``hi`` are percentile fractions.

    ``lo`` or ``hi`` may be None for a one-sided rule; ``keep_null`` says whether
    a NULL value passes.
    """

    col: str
    lo: float | None = None
    hi: float | None = None
    keep_null: bool = True


def trim_limits(df: DataFrame, rules: Sequence[TrimRule], approx_accuracy: int | None = None) -> DataFrame:
    """One row of percentile limits, named ``<col>_lo`` / ``<col>_hi``.

    Exact limits are discrete percentiles computed by
    :func:`marten.operators.quantiles.exact_quantiles`; with ``approx_accuracy`` the
    Greenwald-Khanna sketch ``percentile_approx`` is used instead, whose
    buffer size is fixed by the accuracy rather than by the data.
    """
    wanted = [(r.col, side, p) for r in rules for side, p in (("lo", r.lo), ("hi", r.hi)) if p is not None]
    if approx_accuracy is not None:
        return df.agg(*[F.percentile_approx(c, p, approx_accuracy).alias(f"{c}_{side}") for c, side, p in wanted])
    cols = list(dict.fromkeys(c for c, _, _ in wanted))
    fracs = sorted({p for _, _, p in wanted})
    pairs = [x for c in cols for x in (F.lit(c), F.col(c).cast("double"))]
    long = df.select(F.stack(F.lit(len(cols)), *pairs).alias("column_name", "value"))
    q = exact_quantiles(long, "value", fracs, by=["column_name"], method="disc")
    return q.agg(*[
        F.max(F.when(F.col("column_name") == c, F.col("q")[fracs.index(p)])).alias(f"{c}_{side}")
        for c, side, p in wanted
    ])


def trim_condition(rules: Sequence[TrimRule], limits_prefix: str = "") -> F.Column:
    cond = F.lit(True)
    for r in rules:
        x = F.col(r.col)
        ok = F.lit(True)
        if r.lo is not None:
            ok = ok & (x > F.col(f"{limits_prefix}{r.col}_lo"))
        if r.hi is not None:
            ok = ok & (x < F.col(f"{limits_prefix}{r.col}_hi"))
        ok = F.coalesce(ok, F.lit(False))
        if r.keep_null:
            ok = x.isNull() | ok
        cond = cond & ok
    return cond


def trim(df: DataFrame, rules: Sequence[TrimRule], limits: DataFrame | None = None) -> DataFrame:
    """Rows of ``df`` that pass every rule, with limits from the whole table.

    The one-row limits table is broadcast (its size is one row by
    construction) and the filter runs map-side without a shuffle.
    """
    limits = trim_limits(df, rules) if limits is None else limits
    lim_cols = limits.columns
    return (
        df.crossJoin(F.broadcast(limits))
        .filter(trim_condition(rules))
        .drop(*lim_cols)
    )


def box_stats(df: DataFrame, col: str) -> DataFrame:
    """Quartiles (linear), 1.5 x IQR fences, whiskers and outlier counts for ``col`` (one row)."""
    return box_stats_many(df, [col]).drop("column_name")


def box_stats_many(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Box-plot statistics for several columns, one row per ``column_name``.

    The columns are unpivoted once into ``(column_name, x)``; one grouped
    aggregate gives the quartiles, and a second, against the broadcast fences
    (one row per column), gives whiskers and counts.  NULLs are ignored.
    """
    pairs = [x for c in cols for x in (F.lit(c), F.col(c).cast("double"))]
    long = df.select(F.stack(F.lit(len(cols)), *pairs).alias("column_name", "__x")) \
        .filter(F.col("__x").isNotNull())
    q = exact_quantiles(long, "__x", [0.25, 0.75], by=["column_name"]).select(
        "column_name", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
    q = q.select("*", (F.col("q3") - F.col("q1")).alias("iqr"))
    q = q.select("*", (F.col("q3") + 1.5 * F.col("iqr")).alias("upper_fence"),
                 (F.col("q1") - 1.5 * F.col("iqr")).alias("lower_fence"))
    v = F.col("__x")
    stats = long.join(F.broadcast(q), "column_name").groupBy("column_name").agg(
        F.min(F.when(v >= F.col("lower_fence"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("upper_fence"), v)).alias("whisker_high"),
        F.count_if(v > F.col("upper_fence")).alias("above"),
        F.count_if(v < F.col("lower_fence")).alias("below"),
        F.count_if(v < 0).alias("negatives"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    # a column without values still yields a row of NULL quartiles and zero counts
    return names.join(q, "column_name", "left").join(stats, "column_name", "left").select(
        "column_name", "q1", "q3", "iqr", "upper_fence", "lower_fence", "whisker_low", "whisker_high",
        F.coalesce("above", F.lit(0)).cast("long").alias("above"),
        F.coalesce("below", F.lit(0)).cast("long").alias("below"),
        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
    )


def flag_outliers(df: DataFrame, by: str, col: str, flag: str = "is_outlier") -> DataFrame:
    """Flag rows strictly above their group's ``q3 + 1.5 * (q3 - q1)``; no lower fence.

    The per-group quartiles (exact, spread over tasks even for a huge group)
    are joined back on the group.
    """
    fences = exact_quantiles(df, col, [0.25, 0.75], by=[by]).select(
        by, (F.col("q")[1] + 1.5 * (F.col("q")[1] - F.col("q")[0])).alias("__upper"))
    return (
        df.join(fences, df[by].eqNullSafe(fences[by]), "left")
        .drop(fences[by])
        .withColumn(flag, F.coalesce(F.col(col) > F.col("__upper"), F.lit(False)))
        .drop("__upper")
    )


def tier_by_frequency(df: DataFrame, col: str, edges: Sequence[float], labels: Sequence[str],
                      exempt: Sequence[str] = ()) -> DataFrame:
    """Row count per value of ``col`` (exempt values excluded) and its tier by right-closed bins."""
    counts = (
        df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*exempt) if exempt else F.col(col).isNotNull())
        .groupBy(col).agg(F.count(F.lit(1)).alias("companies"))
    )
    return counts.withColumn("tier", cut("companies", edges, labels))


def collapse_rare(df: DataFrame, col: str, tiers: DataFrame, keep_tier: str) -> DataFrame:
    """Replace every value whose tier is not ``keep_tier`` by its tier name.

    Values absent from ``tiers`` (such as exempt ones) stay as they are.
    """
    t = tiers.select(F.col(col).alias("__v"), F.col("tier").alias("__tier"))
    j = df.join(t, df[col] == t["__v"], "left")
    new = F.when(F.col("__tier").isNotNull() & (F.col("__tier") != keep_tier), F.col("__tier")) \
        .otherwise(F.col(col))
    return j.withColumn(col, new).drop("__v", "__tier")


def long_tail(df: DataFrame, by: Sequence[str], col: str, id_col: str, min_pct: float = 5.0,
              other: str = "Другие") -> DataFrame:
    """Percentage of distinct ``id_col`` per value of ``col`` within ``by``, with
    values under ``min_pct`` merged into ``other``.

    The base of each percentage is the sum of the per-value distinct counts.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(*by, col).agg(
        F.count_distinct(id_col).alias("__n"))
    w = Window.partitionBy(*by)
    pct = counts.withColumn("__pct", F.lit(100.0) * F.col("__n") / F.sum("__n").over(w))
    relabel = pct.withColumn(col, F.when(F.col("__pct") < min_pct, F.lit(other)).otherwise(F.col(col)))
    return relabel.groupBy(*by, col).agg(F.sum("__pct").alias("pct"))


def keep_supported(df: DataFrame, by: str, weight: str, minimum: float) -> DataFrame:
    """Rows whose group (``by``) sums ``weight`` to at least ``minimum``."""
    ok = df.groupBy(by).agg(F.sum(weight).alias("__w")).filter(F.col("__w") >= minimum).select(by)
    return df.join(ok, by, "left_semi")
