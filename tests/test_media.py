import pytest
from marten.session import read_table


def test_version_key_orders_numerically(spark):
    from pyspark.sql import functions as F
    from marten.functions import version_key
    df = spark.createDataFrame([("1.9",), ("1.10",), ("1.2.3",), ("beta",)], "v string")
    top = df.filter(F.forall(version_key("v"), lambda x: x.isNotNull())) \
        .orderBy(version_key("v").desc()).first().v
    assert top == "1.10"
