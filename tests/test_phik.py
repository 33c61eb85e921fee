import numpy as np
import pytest
from pyspark.sql import functions as F

from marten.operators.phik import binned_normal, phik_from_table, phik_matrix


def test_binned_normal_is_a_distribution():
    for rho in (0.0, 0.5, 0.95, 1.0):
        p = binned_normal(rho, 4, 6)
        assert p.sum() == pytest.approx(1.0, abs=1e-6)
        assert (p >= -1e-12).all()


def test_identical_and_independent_tables():
    assert phik_from_table(np.diag([50, 60, 70])) == 1.0
    assert phik_from_table(np.full((3, 4), 25)) == 0.0


def test_phik_grows_with_dependence():
    weak = np.array([[30, 20], [20, 30]])
    strong = np.array([[45, 5], [5, 45]])
    assert 0 < phik_from_table(weak) < phik_from_table(strong) < 1


def test_phik_matrix_on_rows(spark):
    rows = [(str(i % 3), float(i % 3) + (i % 7) / 100.0, str(i % 2), None if i % 11 == 0 else i % 5)
            for i in range(600)]
    df = spark.createDataFrame(rows, "a string, b double, c string, d int")
    got = {(r.column_x, r.column_y): r.phik for r in phik_matrix(df, ["a", "b", "c", "d"], ["b", "d"]).collect()}
    assert len(got) == 16
    assert got[("a", "a")] == 1.0
    assert got[("a", "b")] == pytest.approx(got[("b", "a")])
    assert got[("a", "b")] > 0.9
    assert got[("a", "c")] < 0.2
