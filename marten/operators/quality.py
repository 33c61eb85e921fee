"""Profiling and integrity checks.

Each check is one or two aggregations over the input; results are small
tables, never collected rows of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marten.operators.quantiles import exact_quantiles


def _stack(pairs: Sequence[tuple[str, Sequence[Column]]], names: Sequence[str]) -> Column:
    """``stack`` expression turning one wide row into one row per pair."""
    args: list[Column] = [F.lit(len(pairs))]
    for key, values in pairs:
        args.append(F.lit(key))
        args.extend(values)
    return F.stack(*args).alias(*names)


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type, row count, NULL count and NULL percentage.

    One pass over the data: a single aggregate of ``count_if(isNull)`` per
    column, then unpivoted.
    """
    types = dict(df.dtypes)
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    pairs = [(c, [F.lit(types[c]), F.col(f"__n{i}")]) for i, c in enumerate(cols)]
    out = agg.select(F.col("__rows").alias("row_count"),
                     _stack(pairs, ["column_name", "data_type", "null_count"]))
    return out.select(
        "column_name",
        "data_type",
        "row_count",
        "null_count",
        F.try_divide(F.lit(100.0) * F.col("null_count"), F.col("row_count")).alias("null_pct"),
    )


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row with ``surplus_rows``: rows that repeat an earlier identical row.

    NULLs compare equal, as grouping does.
    """
    return (
        df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).count()
        .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("surplus_rows"))
    )


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row per key in ascending ``order``; NULL keys are equal.

    ``order`` must end in a unique column so the pick is deterministic.  The
    pick is an aggregate (``min_by``), so each task keeps one candidate per
    key before the shuffle and a key holding a third of the rows costs no
    more than any other.
    """
    cols = df.columns
    rank = F.struct(*[F.col(o) for o in order])
    first = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(f"`{c}`") for c in cols]), rank).alias("__r"))
    return first.select(*[F.col("__r").getField(c).alias(c) for c in cols])


def describe(df: DataFrame, cols: Sequence[str], table_name: str | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, linear quartiles and max per column.

    Values are taken as doubles over the non-NULL rows.  One wide aggregate
    gives the moments; the quartiles are exact and come from one
    distributed quantile pass over the unpivoted columns.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(f"`{c}`").cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"std{i}"),
                 F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]
    wide = df.agg(*aggs)
    pairs = [(c, [F.col(f"n{i}"), F.col(f"mean{i}"), F.col(f"std{i}"), F.col(f"min{i}"), F.col(f"max{i}")])
             for i, c in enumerate(cols)]
    moments = wide.select(_stack(pairs, ["column_name", "n", "mean", "std", "min", "max"]))
    long = df.select(_stack([(c, [F.col(f"`{c}`").cast("double")]) for c in cols], ["column_name", "value"]))
    q = exact_quantiles(long, "value", [0.25, 0.5, 0.75], by=["column_name"])
    out = moments.join(q, "column_name", "left").select(
        "column_name", "n", "mean", "std", "min",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max")
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def low_cardinality(df: DataFrame, limit: int = 15, cols: Sequence[str] | None = None) -> DataFrame:
    """Values (with row counts) of text columns having at most ``limit`` distinct non-NULL values.

    The columns are unpivoted into ``(column_name, value)`` and counted in one
    aggregation.  The number of values per column is a second aggregate (one
    row per column, broadcast back), so a column with millions of values is
    never gathered into one task.
    """
    cols = list(cols) if cols is not None else [c for c, t in df.dtypes if t == "string"]
    pairs = [(c, [F.col(f"`{c}`")]) for c in cols]
    long = df.select(_stack(pairs, ["column_name", "value"])).filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    small = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("__values")) \
        .filter(F.col("__values") <= limit).select("column_name")
    # one row per input column
    return counts.join(F.broadcast(small), "column_name", "left_semi")


def pk_violations(df: DataFrame, key: str, check: str = "primary_key") -> DataFrame:
    """Key values that are NULL or occur in more than one row, with their row counts."""
    return (
        df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("key_value").isNull() | (F.col("rows") > 1))
        .select(F.lit(check).alias("check"), "key_value", "rows")
    )


def fk_violations(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None,
                  check: str = "foreign_key") -> DataFrame:
    """Distinct non-NULL child keys without a parent row, with the child's row count.

    The child is counted per key before the anti join, so a hot key is a single
    row by the time it meets the parent.
    """
    parent_key = parent_key or child_key
    counts = (
        child.filter(F.col(child_key).isNotNull())
        .groupBy(F.col(child_key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    )
    parents = parent.select(F.col(parent_key).alias("key_value"))
    return counts.join(parents, "key_value", "left_anti").select(
        F.lit(check).alias("check"), "key_value", "rows")


def join_coverage(fact: DataFrame, dim: DataFrame, key: str, entity: str) -> DataFrame:
    """Rows and distinct entities before a join, after a left join and after an inner join.

    The fact table is first reduced to ``(key, entity, rows)``; the dimension to
    ``(key, matches)``.  One left join then yields every figure, so the fact is
    scanned once.  A NULL entity counts as one entity; a NULL key never matches.
    """
    f = fact.groupBy(key, entity).agg(F.count(F.lit(1)).alias("__rows"))
    d = dim.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__m"))
    j = f.join(d, key, "left")
    per_entity = j.groupBy(entity).agg(
        F.sum("__rows").alias("__rows"),
        F.sum(F.col("__rows") * F.coalesce(F.col("__m"), F.lit(1))).alias("__left"),
        F.sum(F.col("__rows") * F.coalesce(F.col("__m"), F.lit(0))).alias("__inner"),
    )
    return per_entity.agg(
        F.sum("__rows").cast("long").alias("rows_log"),
        F.sum("__left").cast("long").alias("rows_left"),
        F.sum("__inner").cast("long").alias("rows_inner"),
        F.count(F.lit(1)).alias("users_log"),
        F.count(F.lit(1)).alias("users_left"),
        F.count_if(F.col("__inner") > 0).alias("users_inner"),
    )


def attrition(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows before and after cleaning, rows lost and the lost percentage (whole number)."""
    b = before.agg(F.count(F.lit(1)).alias("rows_before"))
    a = after.agg(F.count(F.lit(1)).alias("rows_after"))
    return b.crossJoin(a).select(
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_lost"),
        F.bround(F.lit(100.0) - F.try_divide(F.lit(100.0) * F.col("rows_after"), F.col("rows_before")), 0)
        .alias("pct_lost"),
    )


def order_violations(df: DataFrame, checks: Sequence[tuple[str, str, str]],
                     keep: Sequence[str]) -> DataFrame:
    """Rows where ``later < earlier`` for each ``(check, later, earlier)``; NULL fails nothing."""
    parts = [
        df.filter(F.col(later) < F.col(earlier)).select(F.lit(name).alias("check"), *keep)
        for name, later, earlier in checks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def date_coverage(df: DataFrame, cols: Sequence[str], start: str, end: str) -> DataFrame:
    """Per date column: earliest and latest value within whole days ``start``..``end``,
    rows inside the period and distinct calendar months covered."""
    pairs = [(c, [F.col(c).cast("timestamp_ntz")]) for c in cols]
    long = df.select(_stack(pairs, ["column_name", "value"]))
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")
    inside = (F.col("value") >= lo) & (F.col("value") < hi)
    v = F.when(inside, F.col("value"))
    got = long.groupBy("column_name").agg(
        F.min(v).alias("min_date"),
        F.max(v).alias("max_date"),
        F.count_if(inside).alias("rows_in_period"),
        F.count_distinct(F.trunc(v.cast("date"), "month")).cast("int").alias("months_covered"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(got, "column_name", "left").select(
        "column_name", "min_date", "max_date",
        F.coalesce("rows_in_period", F.lit(0)).alias("rows_in_period"),
        F.coalesce("months_covered", F.lit(0)).alias("months_covered"),
    )
