import pytest

from marten.operators.outliers import TrimRule, trim
from marten.session import read_table


def test_trim_edges(spark):
    rows = [(float(i),) for i in range(1, 101)] + [(None,)]
    df = spark.createDataFrame(rows, "x double")
    kept = trim(df, [TrimRule("x", lo=0.01, hi=0.99, keep_null=False)]).toPandas()["x"].tolist()
    assert sorted(kept) == [float(i) for i in range(2, 99)]
    with_null = trim(df, [TrimRule("x", lo=0.01, hi=0.99, keep_null=True)]).count()
    assert with_null == 98
