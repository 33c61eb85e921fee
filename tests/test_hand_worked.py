"""Reports over a few rows whose results are worked out by hand; all rows are made up."""

import datetime

import pytest
from pyspark.sql import functions as F

from marten.functions import days_between, normal_cdf, normalize_text, parse_number, parse_ts
from marten.operators.windows import suffix_duplicates
from marten.plans import library

IOS, WEB = "Книжник iOS", "Книжник Web"


@pytest.fixture()
def service(spark):
    content = spark.createDataFrame(
        [("b1", "Book", "Т", "А"), ("a1", "Audiobook", "Т", "А"), ("b2", "Book", "У", "Б"), ("a3", "Audiobook", "Х", "В")],
        "main_content_id string, main_content_type string, main_content_name string, main_author_name string")
    log = spark.createDataFrame(
        [(IOS, "b1", 1.0), (IOS, "b1", 2.0), (IOS, "a1", 4.0), (WEB, "b1", 10.0), (IOS, "b2", 50.0), (WEB, "a3", 7.0),
         (IOS, "a1", -1.0)],
        "usage_platform_ru string, main_content_id string, hours double")
    return log, content


PLACE_LOG = "usage_country_name string, usage_geo_id_name string, usage_platform_ru string, hours double"


def test_activity_mart(spark):
    day = datetime.datetime(2024, 5, 1)
    tables = [
        spark.createDataFrame([(1, None), (2, "X")], "player_id long, country string"),
        spark.createDataFrame([(1, g) for g in (10, 10, 11, 12)] + [(2, 10)], "player_id long, game_id long"),
        spark.createDataFrame([(10, "G"), (11, "H"), (12, "I")], "game_id long, title string"),
        spark.createDataFrame([("10-a", 10), ("11-a", 11), ("13-a", 13)], "achievement_id string, game_id long"),
        spark.createDataFrame(
            [(1, "10-a", day), (1, "11-a", day.replace(year=2023)), (1, "13-a", day), (2, "10-a", day)],
            "player_id long, achievement_id string, date_acquired timestamp_ntz"),
        spark.createDataFrame(
            [(1, 10, 5, "fine", None, 2, 3)],
            "player_id long, game_id long, review_id long, review string, helpful int, funny int, awards int"),
    ]
    rows = [tuple(r) for r in library.activity_mart(*tables, "2024-01-01", "2024-12-31").collect()]
    one = (1, library.NO_COUNTRY, 10, "G", "10-a", day, 5, "fine", 0, 2, 3)
    assert rows == [one, one]  # the game was bought twice


def test_days_do_not_depend_on_the_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2011-11-20", "2012-11-20"), ("2012-03-11", "2012-03-12"), ("2012-03-12", "2012-03-11")], ["a", "b"])
        found = df.select(days_between(parse_ts("a"), parse_ts("b"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r[0] for r in found] == [366, 1, -1]


def test_text_and_numbers(spark):
    df = spark.createDataFrame([("İstanbul ÖA_1|b!", " 1,200 "), ("é", "12d"), ("-", "0x1p3"), (None, "nan"), ("x", "-")], ["t", "n"])
    rows = df.select(normalize_text("t"), parse_number("n")).collect()
    assert [r[0] for r in rows] == ["istanbulöa_1|b", "é", "", None, "x"]
    assert [r[1] for r in rows] == [1200.0, None, None, None, None]


def test_normal_distribution(spark):
    import statistics

    points = [-8.0, -3.0, -1.0, 0.0, 0.5, 1.96, 6.0, 40.0]
    found = spark.createDataFrame([(z,) for z in points], "z double").select(normal_cdf("z")).collect()
    assert [r[0] for r in found] == pytest.approx([statistics.NormalDist().cdf(z) for z in points], abs=1e-14)


def test_repeated_names_keep_rows_without_a_name(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "a"), (4, None), (5, "a")], "i long, name string")
    found = suffix_duplicates(df, "name", ["i"], block=F.shiftright("i", 1)).orderBy("i").collect()
    assert [r.name for r in found] == ["a", None, "a_1", None, "a_2"]
