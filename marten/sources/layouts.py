"""Storage layouts for fast reads: yearly ranges, hash buckets and range clustering.

These take the place of database partitions and indexes: the layout is
chosen at write time, and Spark's partition pruning, bucket pruning and
Parquet min/max statistics skip the data a query cannot need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_by_year(df: DataFrame, ts: str, years: Sequence[int], path: str,
                  year_col: str = "year") -> None:
    """Store rows in half-open yearly ranges ``[1 Jan Y, 1 Jan Y+1)`` of ``ts``.

    Like a range-partitioned table without a default partition, a NULL or
    out-of-range ``ts`` is an error: the check runs (reading only ``ts``)
    before anything is written, so a failed load leaves no output.
    """
    lo, hi = min(years), max(years)
    y = F.year(F.col(ts))
    bad = df.select(ts).filter(F.col(ts).isNull() | (y < lo) | (y > hi) | ~y.isin(*years))
    if not bad.isEmpty():
        raise ValueError(f"rows with {ts} NULL or outside the years {lo}..{hi}; nothing written")
    df.withColumn(year_col, y.cast("int")).write.mode("overwrite").partitionBy(year_col).parquet(path)


def read_year(spark: SparkSession, path: str, year: int, year_col: str = "year") -> DataFrame:
    """Read one yearly range; the filter on the partition column prunes the other years."""
    return spark.read.parquet(path).filter(F.col(year_col) == F.lit(year))


def bucket_of(key: str, buckets: int) -> Column:
    """Bucket number of an integer id; ids at a fixed stride fall into few buckets."""
    return F.pmod(F.col(key), F.lit(buckets)).cast("int")


def write_bucketed(df: DataFrame, key: str, buckets: int, path: str) -> None:
    """Store ``df`` at ``path`` with one folder per bucket of the integer ``key``.

    Files are cut by ranges of ``key`` within a bucket, so a large bucket is
    written and read by several tasks.  A Bloom filter on ``key`` tells of most ids
    that a block of a file doesn't hold them.
    """
    (df.withColumn("bucket", bucket_of(key, buckets)).repartitionByRange("bucket", key)
       .sortWithinPartitions("bucket", key).write.partitionBy("bucket")
       .option(f"parquet.bloom.filter.enabled#{key}", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
       .parquet(path))


def lookup_keys(spark: SparkSession, path: str, key: str, buckets: int, wanted: DataFrame, few: int = 1000) -> DataFrame:
    """Rows of a bucketed table whose ``key`` is in the column ``key`` of ``wanted``.

    Up to ``few`` ids are handed to the scan itself, which then skips files' blocks
    by their ranges and Bloom filters, however the ids scatter.  More ids are
    joined, and only the folders of their buckets are read.
    """
    ids = [r[0] for r in wanted.select(key).dropna().distinct().limit(few + 1).collect()]
    rows = spark.read.parquet(path)
    if len(ids) <= few:
        found = F.col("bucket").isin({i % buckets for i in ids}) & F.col(key).isin(ids)
        return rows.where(found).drop("bucket")
    numbers = wanted.select(bucket_of(key, buckets).alias("bucket")).dropna().distinct().collect()
    return rows.where(F.col("bucket").isin([r.bucket for r in numbers])).drop("bucket").join(
        wanted.select(key), key, "left_semi")


def write_clustered(df: DataFrame, key: str, path: str, partitions: int | None = None,
                    ties: Sequence[str] = ()) -> None:
    """Store ``df`` range-partitioned and sorted by ``key``.

    Every file (and Parquet row group) then covers a narrow ``key`` range, so
    range predicates skip whole files and row groups via min/max statistics.
    Rows of one very common key value are split between files by ``ties``.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, key, *ties).sortWithinPartitions(key, *ties)
       .write.mode("overwrite").parquet(path))


def read_range(spark: SparkSession, path: str, key: str, low: object, high: object) -> DataFrame:
    """Rows with ``low <= key < high`` of a clustered table; NULL never qualifies."""
    k: Column = F.col(key)
    return spark.read.parquet(path).filter((k >= F.lit(low)) & (k < F.lit(high)))
