"""Plan-shape checks and invariants: pruning, no Python in the hot path, order independence."""

import re

import pytest
from pyspark.sql import functions as F

from marten.operators.quality import duplicate_count, keep_first
from marten.plans import experiment
from marten.session import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    
    experiment.ab_conversion,
])
def test_no_python_in_plan(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "FlatMapGroupsInPandas" not in plan


def test_dedup_is_idempotent(spark, odd_dir):
    trips = read_table(spark, odd_dir, "trips")
    once = trips.distinct()
    assert duplicate_count(once).first().surplus_rows == 0
    assert once.distinct().count() == once.count()
    first = keep_first(trips.withColumn("r", F.monotonically_increasing_id()), ["trip_id"], ["r"])
    assert first.count() == trips.select("trip_id").distinct().count()


def test_shares_sum_to_one(spark, sf_dir):
    bal = experiment.ab_covariate_balance(spark, sf_dir).groupBy("group", "dimension").agg(F.sum("share").alias("s"))
    assert all(abs(r.s - 1) < 1e-9 for r in bal.collect())
    audit = experiment.ab_assignment_audit(spark, sf_dir).agg(F.sum("share")).first()[0]
    assert audit == pytest.approx(1.0)
