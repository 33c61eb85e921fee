"""Tables of a namespace in Spark's catalog, and row changes on immutable files.

Parquet files cannot be changed in place, so each change returns a new
DataFrame that the caller writes to a new location.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def save_tables(tables: Mapping[str, DataFrame], namespace: str, path: str) -> None:
    """Store each of ``tables`` under ``path``, a new folder, as the table ``namespace.<name>`` of the catalog.

    A table of that name is replaced; its old files stay where they are.
    """
    spark = next(iter(tables.values())).sparkSession
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    for name, rows in tables.items():
        rows.write.mode("overwrite").option("path", f"{path}/{name}").saveAsTable(f"{namespace}.{name}")


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column | object]) -> DataFrame:
    """Set columns on rows where ``cond`` is true; rows where it is false or NULL keep their values."""
    hit = F.coalesce(cond, F.lit(False))
    cols = {}
    for name, value in assignments.items():
        v = value if isinstance(value, Column) else F.lit(value)
        cols[name] = F.when(hit, v.cast(dict(df.dtypes)[name])).otherwise(F.col(name))
    return df.withColumns(cols)


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; keep rows where it is false or NULL."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def widen(df: DataFrame, col: str, dtype: str = "bigint") -> DataFrame:
    """Widen a column's type (for example int to bigint); values are unchanged."""
    return df.withColumn(col, F.col(col).cast(dtype))
