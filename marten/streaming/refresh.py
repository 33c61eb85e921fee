"""Refresh a summary table whenever new files land in a folder.

The folder is read as a file stream: the checkpoint records which files
were processed, so each file counts once across stops and restarts, and a
file overwritten in place under an old name is not seen again.  The running
aggregate state is one row per group; each micro-batch replaces the whole
target with the complete result.  ``trigger(availableNow=True)`` processes
what has arrived and stops, so a scheduler can run it at any interval; when
no new file arrived no batch runs and nothing is written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def payment_state(stream: DataFrame) -> DataFrame:
    """Mergeable per-payment-type state: counts and sums, not averages."""
    return stream.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("runs_count"),
        F.sum("fare").alias("fare_sum"),
        F.count("fare").alias("fare_n"),
        F.sum("tips").alias("tips_sum"),
        F.count("tips").alias("tips_n"),
        F.sum("trip_total").alias("sum_trip_total"),
    )


def payment_finish(state: DataFrame) -> DataFrame:
    return state.select(
        "payment_type",
        "runs_count",
        F.try_divide(F.col("fare_sum"), F.col("fare_n")).alias("avg_fare"),
        F.try_divide(F.col("tips_sum"), F.col("tips_n")).alias("avg_tips"),
        "sum_trip_total",
    )


def refresh_on_arrival(spark: SparkSession, landing_dir: str, schema: StructType, target: str,
                       checkpoint: str,
                       state: Callable[[DataFrame], DataFrame] = payment_state,
                       finish: Callable[[DataFrame], DataFrame] = payment_finish,
                       file_format: str = "parquet", order_by: str | None = "payment_type") -> bool:
    """Process files that arrived in ``landing_dir`` since the last run; replace ``target``.

    Returns True when at least one micro-batch ran (and so the target was
    replaced), False when no new file had arrived.
    """
    wrote = {"batches": 0}

    def replace_target(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch)
        if order_by:
            out = out.orderBy(F.col(order_by).asc_nulls_first())
        out.write.mode("overwrite").parquet(target)
        wrote["batches"] += 1

    stream = spark.readStream.schema(schema).format(file_format).load(landing_dir)
    query = (
        state(stream).writeStream
        .outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(replace_target)
        .start()
    )
    query.awaitTermination()
    return wrote["batches"] > 0
