from datetime import date, datetime, timedelta

import pytest

from marten.plans import kpi
from tests.conftest import compare_with_sql


def test_funnel_matches_sql(spark, small_dir, sf_dir, odd_dir):
    for folder in (small_dir, sf_dir, odd_dir):
        compare_with_sql(kpi.kpi_purchase_funnel(spark, folder), folder, kpi.PURCHASE_FUNNEL_SQL)


def test_funnel_by_hand(spark):
    noon = datetime(2024, 3, 1, 12)
    at = lambda hours, seconds=0: noon + timedelta(hours=hours, seconds=seconds)
    rows = [
        (1, at(0), "view"), (1, at(0), "view"), (1, at(1), "view"), (1, at(2), "click"), (1, at(24), "purchase"),  # just in time
        (2, at(0), "view"), (2, at(0), "click"), (2, at(0), "purchase"),  # at the same moment, so not after it
        (3, at(0), "view"), (3, at(3), "purchase"), (3, at(5), "click"), (3, at(24, 1), "purchase"),  # bought too early or too late
        (4, at(0), "view"), (4, at(25), "click"),
        (5, at(0), "view"), (5, at(1), "click"), (5, at(2), "purchase"), (5, at(3), "purchase"),
        (6, at(0), "VIEW"), (None, at(0), "view"), (7, None, "view"), (8, at(48), "view"),
    ]
    got = kpi.purchase_funnel(spark.createDataFrame(rows, "user_id long, ts timestamp_ntz, event_type string")).orderBy("day").collect()
    assert [tuple(r) for r in got] == [(date(2024, 3, 1), 5, 3, 2, pytest.approx(0.4), pytest.approx(13.0)),
                                       (date(2024, 3, 3), 1, 0, 0, 0.0, None)]
