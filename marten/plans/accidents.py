"""Road accidents and their participants: preparation, crosstabs, comparisons,
box-plot statistics and Phi-K associations.

All analyses run on participant rows of the prepared table, so one accident
appears once per participant; distinct-accident counts use ``count_distinct``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marten.operators.outliers import box_stats_many, long_tail
from marten.operators.phik import phik_matrix
from marten.session import spread

ACCIDENT_COLUMNS = ("id", "datetime", "category", "weather", "light", "road_conditions",
                    "participants_count", "injured_count")
PARTICIPANT_COLUMNS = ("role", "gender", "health_status", "years_of_driving_experience")
DRIVER = "Водитель"
NOT_INJURED = "Не пострадал"
COMPARE_DIMENSIONS = ("weather", "light", "gender", "category", "road_conditions")
PHIK_COLUMNS = ("category", "injured_count", "participants_count", "road_conditions", "light", "gender",
                "health_status", "years_of_driving_experience")
PHIK_INTERVAL_COLUMNS = ("injured_count", "participants_count", "years_of_driving_experience")


def clean_names(df: DataFrame, prefix: str = "properties.") -> DataFrame:
    """Strip whitespace and a fixed prefix from column names (names may contain dots)."""
    names = []
    for c in df.columns:
        c = c.strip()
        names.append(c[len(prefix):] if c.startswith(prefix) else c)
    return df.toDF(*names)


def prepare(accidents: DataFrame, participants: DataFrame) -> DataFrame:
    """Left-join accidents to participants on id, drop exact repeats, truncate the time to the day.

    Both tables are dealt out by id in the same way, so neither the join nor the
    search for repeats moves rows again.
    """
    a = clean_names(accidents).select(*ACCIDENT_COLUMNS)
    p = clean_names(participants).select("id", *PARTICIPANT_COLUMNS)
    rows = a.count() + p.count()
    j = spread(a, "id", rows=rows).join(spread(p, "id", rows=rows), "id", "left").distinct()
    return j.withColumn("datetime", F.date_trunc("day", F.col("datetime")).cast("timestamp_ntz")) \
        .select(*ACCIDENT_COLUMNS, *PARTICIPANT_COLUMNS)


def weather_matrix(prepared: DataFrame) -> DataFrame:
    """Distinct accidents per (weather, category), the long form of the crosstab."""
    known = prepared.filter(F.col("weather").isNotNull() & F.col("category").isNotNull())
    return spread(known.select("id", "weather", "category"), "id") \
        .groupBy("weather", "category").agg(F.count_distinct("id").alias("accidents"))


def light_gender(prepared: DataFrame) -> DataFrame:
    """For drivers: distinct accidents per (light, gender) and the gender share within each light."""
    drivers = prepared.filter((F.col("role") == DRIVER) & F.col("light").isNotNull() & F.col("gender").isNotNull())
    g = spread(drivers.select("id", "light", "gender"), "id") \
        .groupBy("light", "gender").agg(F.count_distinct("id").alias("accidents"))
    return g.withColumn("share", F.col("accidents") / F.sum("accidents").over(Window.partitionBy("light")))


def injury_compare(prepared: DataFrame, dims: Sequence[str] = COMPARE_DIMENSIONS, min_pct: float = 5.0) -> DataFrame:
    """Accident shares on several dimensions for uninjured and other participants, long tail merged."""
    side = F.when(F.coalesce(F.col("health_status") == NOT_INJURED, F.lit(False)), F.lit("not_injured")) \
        .otherwise(F.lit("injured"))
    stack = F.stack(F.lit(len(dims)), *[x for d in dims for x in (F.lit(d), F.col(d).cast("string"))]) \
        .alias("dimension", "value")
    rows = spread(prepared.select(*dict.fromkeys(["id", "health_status", *dims])), "id")
    long = rows.select(side.alias("side"), "id", stack)
    return long_tail(long, ["side", "dimension"], "value", "id", min_pct).select("side", "dimension", "value", "pct")


def count_box_stats(prepared: DataFrame, cols: Sequence[str] = ("participants_count", "injured_count")) -> DataFrame:
    """Box-plot statistics for each count column, one row per column."""
    return box_stats_many(prepared, cols)


def phik_associations(prepared: DataFrame, cols: Sequence[str] = PHIK_COLUMNS,
                      interval_cols: Sequence[str] = PHIK_INTERVAL_COLUMNS, bins: int = 10) -> DataFrame:
    """Phi-K association for every pair of the mixed-type columns (long form of the matrix)."""
    return phik_matrix(prepared, cols, interval_cols, bins)
