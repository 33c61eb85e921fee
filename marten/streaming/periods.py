"""Keep a report correct while its rows arrive late, twice and in any order.

The report is made in parts, such as days or groups of keys.  Files are read as a stream whose checkpoint knows which of them were taken in.
Each batch is added to a store of rows under its own number, so a batch that is
repeated after a stop replaces itself.  Then only the parts that the batch touches
are reported anew, from all their stored rows.  What must be remembered about
earlier rows lies in the store, not in executors' memory, however late a copy comes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def correct_periods(spark: SparkSession, landing: str, store: str, columns: Sequence[str], key: Sequence[str],
                    part: Column, report: Callable[[DataFrame], DataFrame], report_part: Column,
                    files_at_once: int | None = None) -> DataFrame:
    """Take in new Parquet files of ``landing``, a folder or pattern, and return the report over all rows so far.

    ``report`` sums up the rows of whole parts; ``part`` is a row's part and
    ``report_part`` that of a row of the report.  Rows with the same ``key`` are
    copies, so they have one part, and count once.  Rows without a part are left
    out of the report and stay in the store, where :func:`set_aside` finds them.
    ``files_at_once`` limits a batch.  The result reads the report's files,
    which the next run may replace.
    """
    rows_at, report_at = f"{store}/rows", f"{store}/report"
    arriving = spark.read.parquet(landing).select(*columns)
    schema, kind = arriving.schema, arriving.select(part.alias("part")).schema["part"].dataType
    stored = StructType([*schema, StructField("part", kind), StructField("batch", LongType())])

    def replace(rows: DataFrame, path: str, *parts: str) -> None:
        """Write the parts that ``rows`` has and leave the others; a large one is written by several tasks."""
        (rows.hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(path))

    def take_in(batch: DataFrame, number: int) -> None:
        arrived = batch.withColumns({"part": part, "batch": F.lit(number).cast("long")})
        replace(arrived.dropDuplicates(["part", *key]), rows_at, "part", "batch")
        rows = batch.sparkSession.read.schema(stored).parquet(rows_at).where("part IS NOT NULL")
        # no more values than the report has parts
        parts = [r.part for r in rows.where(F.col("batch") == number).select("part").distinct().collect()]
        if parts:
            touched = rows.where(F.col("part").isin(parts)).dropDuplicates(["part", *key])
            replace(report(touched.select(*columns)).withColumn("part", report_part), report_at, "part")

    empty = report(spark.createDataFrame([], schema)).withColumn("part", report_part)
    replace(empty, report_at, "part")  # makes the folder of a report without rows, and changes no other
    source = spark.readStream.schema(schema)
    if files_at_once:
        source = source.option("maxFilesPerTrigger", files_at_once)
    query = (source.parquet(landing).writeStream.foreachBatch(take_in)
             .option("checkpointLocation", f"{store}/progress").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(empty.schema).parquet(report_at).drop("part")


def set_aside(spark: SparkSession, store: str) -> DataFrame:
    """The rows taken into ``store`` that belong to no part of its report."""
    return spark.read.parquet(f"{store}/rows").where("part IS NULL").drop("part", "batch")
