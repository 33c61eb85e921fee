import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marten.operators.quantiles import exact_quantiles


def _disc(values, p):
    v = np.sort(np.asarray(values, dtype=float))
    n = len(v)
    for i in range(n):
        if (i + 1) >= p * n - 1e-12:
            return v[i]


def test_edges(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    lin = exact_quantiles(df, "x", [0.25, 0.5], method="linear").first().q
    disc = exact_quantiles(df, "x", [0.5], method="disc").first().q
    assert lin == [1.75, 2.5]
    assert disc == [2.0]


def test_grouped_against_pandas(spark):
    rng = np.random.default_rng(7)
    g = rng.choice(["a", "b", "c"], size=3000, p=[0.7, 0.2, 0.1])
    x = np.round(rng.lognormal(3, 1, size=3000), 1)
    pdf = pd.DataFrame({"g": g, "x": x})
    got = exact_quantiles(spark.createDataFrame(pdf), "x", [0.01, 0.25, 0.5, 0.99], by=["g"], accuracy=50).toPandas().set_index("g")
    disc = exact_quantiles(spark.createDataFrame(pdf), "x", [0.5, 0.99], by=["g"], method="disc", accuracy=50).toPandas().set_index("g")
    for key, part in pdf.groupby("g"):
        exp = part.x.quantile([0.01, 0.25, 0.5, 0.99]).tolist()
        assert got.loc[key, "q"] == pytest.approx(exp)
        assert disc.loc[key, "q"] == pytest.approx([_disc(part.x, 0.5), _disc(part.x, 0.99)])


@settings(max_examples=6, deadline=None)
@given(st.lists(st.integers(min_value=-5, max_value=5), min_size=1, max_size=40),
       st.sampled_from([0.01, 0.25, 0.5, 0.75, 0.99]))
def test_property_matches_sorting(spark, values, p):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    lin = exact_quantiles(df, "x", [p], accuracy=10).first().q[0]
    disc = exact_quantiles(df, "x", [p], method="disc", accuracy=10).first().q[0]
    assert lin == pytest.approx(float(np.quantile(values, p)))
    assert disc == _disc(values, p)


def test_null_group_and_repeated_value(spark):
    rows = [(None, float(i % 7)) for i in range(500)] + [("a", 5.0)] * 4_000 + [("a", float(i)) for i in range(300)] + [("b", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r.q for r in exact_quantiles(df, "x", [0.02, 0.5, 0.99], by=["g"], accuracy=100).collect()}
    for g in (None, "a"):
        assert got[g] == pytest.approx(np.quantile([x for k, x in rows if k == g], [0.02, 0.5, 0.99]).tolist())
    assert set(got) == {None, "a"}
