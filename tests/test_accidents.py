import pytest
from pyspark.sql import functions as F

from marten import session
from marten.plans import accidents

ROWS = 4000


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 100)


def prepared(spark, n=ROWS):
    """Participants of made-up accidents, two for each."""
    k = F.floor(F.col("id") / 2)
    return spark.range(n).select(
        k.alias("id"), F.lit("rain").alias("weather"), F.lit("dusk").alias("light"), F.lit("fall").alias("category"),
        F.lit("wet").alias("road_conditions"), F.lit(accidents.DRIVER).alias("role"), F.lit("x").alias("gender"),
        F.lit("hurt").alias("health_status"))


def dealt_by_id(df) -> int:
    """Number of tasks of the widest exchange by accident in the plan of ``df``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    parts = [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "REPARTITION_BY_NUM" in line]
    return max((int(p.split(")")[0].split(",")[-1]) for p in parts), default=0)


def test_light_gender_counts_in_tasks_of_bounded_size(spark, small_tasks):
    got = accidents.light_gender(prepared(spark))
    assert dealt_by_id(got) == ROWS / 100
    assert [tuple(r) for r in got.collect()] == [("dusk", "x", ROWS / 2, 1.0)]


def test_injury_compare_counts_in_tasks_of_bounded_size(spark, small_tasks):
    got = accidents.injury_compare(prepared(spark))
    assert dealt_by_id(got) == ROWS / 100
    assert {(r.side, r.dimension, r.value): r.pct for r in got.collect()} == {
        ("injured", "weather", "rain"): 100, ("injured", "light", "dusk"): 100, ("injured", "gender", "x"): 100,
        ("injured", "category", "fall"): 100, ("injured", "road_conditions", "wet"): 100}


def raw_tables(spark):
    """Made-up accidents, and two equal participants for each but the last half."""
    info = spark.range(ROWS).select(
        "id", F.lit("2024-05-01 13:00:00").alias("datetime"), F.lit("fall").alias("category"),
        F.lit("rain").alias("weather"), F.lit("dusk").alias("light"), F.lit("wet").alias("road_conditions"),
        F.lit(2).alias("participants_count"), (F.col("id") % 5).cast("int").alias("injured_count"))
    people = spark.range(ROWS).select(
        F.floor(F.col("id") / 2).alias("id"), F.lit("driver").alias("role"), F.lit("x").alias("gender"),
        F.lit("hurt").alias("health_status"), F.lit(3.0).alias("years_of_driving_experience"))
    return info, people


def test_prepare_joins_in_tasks_of_bounded_size(spark, small_tasks):
    got = accidents.prepare(*raw_tables(spark))
    assert dealt_by_id(got) == 2 * ROWS / 100
    assert got.count() == ROWS and got.where("role is null").count() == ROWS / 2


def test_box_stats_start_from_tasks_of_bounded_size(spark, small_tasks):
    table = accidents.prepare(*raw_tables(spark))
    assert dealt_by_id(table) == 2 * ROWS / 100
    stats = {r.column_name: r for r in accidents.count_box_stats(table).collect()}
    assert [stats["injured_count"][c] for c in ("q1", "q3", "whisker_low", "whisker_high", "above")] == [1, 3, 0, 4, 0]
    assert stats["participants_count"].iqr == 0
