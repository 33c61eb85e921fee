"""Exact quantiles without gathering or shuffling a group's values.

Spark's exact ``percentile`` aggregates keep one counter per distinct value of a
group in a single buffer, so a group holding a third of the rows is sorted by
one task.  Here a sketch of fixed size first brackets each wanted quantile.  A
second pass counts the values below and above the brackets, which every task
does for itself, and only the few distinct values inside them are shuffled and
ranked.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marten.session import run_dir

_V = "__value"


def _value_at(rank: Column) -> Column:
    """Value at a 0-based rank; rows below or above a bracket know only their outermost values."""
    before = F.col("__cum") - F.col("__n")
    value = (
        F.when(rank == before, F.col("__low"))
        .when((rank == F.col("__cum") - 1) | (F.col("__low") == F.col("__high")), F.col("__high"))
        .otherwise(F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double"))
    )
    return F.when((rank >= before) & (rank < F.col("__cum")), value)


def exact_quantiles(df: DataFrame, col: str, fracs: Sequence[float], by: Sequence[str] = (),
                    method: str = "linear", accuracy: int = 10_000) -> DataFrame:
    """Exact quantiles of ``col`` (NULLs ignored) per group of ``by``, as an array ``q`` in ``fracs`` order.

    ``method="linear"`` interpolates between the closest ranks at position
    ``p * (n - 1)`` (as SQL ``percentile_cont``); ``method="disc"`` returns the
    smallest value whose cumulative share reaches ``p`` (as SQL
    ``percentile_disc``).  NULL is a group like any other; groups without a
    non-NULL value are absent.  A bracket spans about ``4 / accuracy`` of a
    group's rows.
    """
    if method not in ("linear", "disc"):
        raise ValueError("method must be 'linear' or 'disc'")
    by, fracs = list(by), list(fracs)
    spark = df.sparkSession
    vals = df.select(*by, F.col(col).cast("double").alias(_V)).filter(F.col(_V).isNotNull() & ~F.isnan(_V))
    slack = 2 / accuracy  # twice the sketch's error in rank
    probs = [max(0.0, p - slack) for p in fracs] + [min(1.0, p + slack) for p in fracs]
    sketch = vals.groupBy(*[F.col(b).alias(f"__by{i}") for i, b in enumerate(by)]).agg(
        F.percentile_approx(_V, probs, accuracy).alias("__cuts"))
    # a stored table has a known size, by which Spark decides whether to broadcast it
    path = run_dir(spark, "quantile_brackets")
    sketch.write.parquet(path)
    sketch = spark.read.schema(sketch.schema).parquet(path)
    same = F.lit(True)
    for i, b in enumerate(by):
        same = same & F.col(b).eqNullSafe(F.col(f"__by{i}"))
    place = [
        F.struct(
            F.lit(i).alias("i"),
            F.when(F.col(_V) < F.col("__cuts")[i], -1).when(F.col(_V) > F.col("__cuts")[len(fracs) + i], 1)
            .otherwise(0).alias("side"))
        for i in range(len(fracs))
    ]
    placed = vals.join(sketch, same).select(*by, _V, F.explode(F.array(*place)).alias("__p"))
    counted = placed.groupBy(
        *by, F.col("__p.i").alias("__i"), F.col("__p.side").alias("__side"),
        F.when(F.col("__p.side") == 0, F.col(_V)).alias("__key"),
    ).agg(F.count(F.lit(1)).alias("__n"), F.min(_V).alias("__low"), F.max(_V).alias("__high"))
    group = Window.partitionBy(*by, "__i")
    ranked = counted.select(
        *by, "__i", "__n", "__low", "__high",
        F.sum("__n").over(group.orderBy("__side", "__key").rowsBetween(Window.unboundedPreceding, 0)).alias("__cum"),
        F.sum("__n").over(group).alias("__rows"))
    outs, quantiles = [], []
    for i, p in enumerate(fracs):
        own = lambda c, i=i: F.max(F.when(F.col("__i") == i, c))
        if method == "disc":
            rank = F.greatest(F.ceil(F.lit(Decimal(repr(float(p)))) * F.col("__rows")) - 1, F.lit(0))
            outs.append(own(_value_at(rank)).alias(f"__q{i}"))
            quantiles.append(F.col(f"__q{i}"))
            continue
        pos = (F.col("__rows") - 1) * F.lit(float(p))
        outs += [own(_value_at(F.floor(pos))).alias(f"__lo{i}"), own(_value_at(F.ceil(pos))).alias(f"__hi{i}"),
                 own(pos).alias(f"__pos{i}")]
        at, lo, hi = F.col(f"__pos{i}"), F.col(f"__lo{i}"), F.col(f"__hi{i}")
        down, up = F.floor(at), F.ceil(at)
        quantiles.append(F.when((down == up) | (lo == hi), lo).otherwise((up - at) * lo + (at - down) * hi))
    picked = ranked.groupBy(*by).agg(*outs, F.count(F.lit(1)).alias("__found")).filter("__found > 0")
    return picked.select(*by, F.array(*quantiles).alias("q"))
