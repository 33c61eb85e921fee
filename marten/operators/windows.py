"""Window-based operators: running totals and unique suffixes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marten.session import saved


RANGE = "__range"
_OVER = {"sum": F.sum, "max": F.max}


def in_ranges(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Rows cut into ranges of about equal size along ``by`` and ``order``, for :func:`running`.

    A group that holds a third of all rows becomes many ranges, and small groups
    share one.  The column ``__range`` numbers them.  Rows with equal ``by`` and
    ``order`` stay together, so ``order`` should tell most rows apart.
    """
    return saved(df.repartitionByRange(*by, *order).withColumn(RANGE, F.spark_partition_id()), "ranges")


def running(ranged: DataFrame, by: Sequence[str], order: Sequence[str], found: dict[str, tuple[str, str]],
            before: bool = False) -> DataFrame:
    """Running sums and maxima within each group of ``by``, in ``order``, over rows cut by :func:`in_ranges`.

    ``found`` maps a new column to ``("sum" or "max", column)``; with ``before`` the
    row itself does not count.  Every range is worked on by itself and then
    takes in what the earlier ranges of its group came to, one row per range.
    """
    here = Window.partitionBy(*by, RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    earlier = Window.partitionBy(*by).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    keys = [*by, RANGE]
    within = ranged.select("*", *[_OVER[kind](c).over(here).alias(new) for new, (kind, c) in found.items()])
    totals = ranged.groupBy(*keys).agg(*[_OVER[kind](c).alias(new) for new, (kind, c) in found.items()])
    offsets = totals.select(*[F.col(k).alias(f"__of_{k}") for k in keys],
                            *[_OVER[kind](new).over(earlier).alias(f"__at_{new}") for new, (kind, _) in found.items()])
    same = [F.col(k).eqNullSafe(F.col(f"__of_{k}")) for k in keys]

    def joined(new: str, kind: str) -> Column:
        if kind == "max":
            return F.greatest(new, f"__at_{new}")
        return F.coalesce(new, F.lit(0)) + F.coalesce(f"__at_{new}", F.lit(0))

    return within.join(offsets, same).select(
        *ranged.columns, *[joined(new, kind).alias(new) for new, (kind, _) in found.items()])


def running_totals(df: DataFrame, by: Sequence[str], ts: str, measures: Sequence[str]) -> DataFrame:
    """Per ``(by, ts)``: running sums ``cum_<m>`` of additive ``measures`` over rows at or before ``ts``.

    NULL measures count as 0.
    """
    per_ts = df.groupBy(*by, ts).agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])
    runs = running(in_ranges(per_ts, by, [ts]), by, [ts], {f"cum_{m}": ("sum", m) for m in measures})
    return runs.select(*by, ts, *[f"cum_{m}" for m in measures])


def suffix_duplicates(df: DataFrame, col: str, order: Sequence[str], block: Column | None = None) -> DataFrame:
    """Make repeated values unique: the first stays, later ones get ``_1``, ``_2`` in ``order``.

    With ``block`` -- a coarse column that never decreases along ``order``,
    such as the input partition of a row id -- rows are numbered within
    ``(value, block)`` and offset by the counts of earlier blocks, so a value
    repeated in a third of all rows is numbered by many tasks, not one.
    """
    if block is None:
        w = Window.partitionBy(col).orderBy(*order)
        n = F.row_number().over(w) - 1
        return df.withColumn(
            col,
            F.when(F.col(col).isNull() | (n == 0), F.col(col))
            .otherwise(F.concat(F.col(col), F.lit("_"), n.cast("string"))),
        )
    b = df.withColumn("__blk", block)
    sizes = b.groupBy(col, "__blk").agg(F.count(F.lit(1)).alias("__k"))
    earlier = Window.partitionBy(col).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(col, "__blk", F.coalesce(F.sum("__k").over(earlier), F.lit(0)).alias("__off"))
    within = Window.partitionBy(col, "__blk").orderBy(*order)
    numbered = b.join(offsets, [col, "__blk"], "left").withColumn(  # a NULL value has no offset and stays
        "__n", F.coalesce(F.col("__off"), F.lit(0)) + F.row_number().over(within) - 1)
    n = F.col("__n")
    return numbered.withColumn(
        col,
        F.when(F.col(col).isNull() | (n == 0), F.col(col)).otherwise(F.concat(F.col(col), F.lit("_"), n.cast("string"))),
    ).drop("__blk", "__off", "__n")
