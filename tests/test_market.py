import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from marten.plans import market
from marten.session import read_table
from tests.conftest import compare_with_sql


def test_survival_by_hand(spark):
    # five sold after 1, 2, 2, 4 and 6 days; three still waiting after 2, 5 and 6
    waits = [(1, True), (2, True), (2, True), (4, True), (6, True), (2, False), (5, False), (6, False)]
    df = spark.createDataFrame([("x", float(d), e) for d, e in waits] + [("y", 3.0, True)], "g string, d double, e boolean")
    got = {(r.g, r.d): (r.at_risk, r.sold, r.share_left) for r in market.survival(df, "g", "d", "e").collect()}
    left = [7 / 8, 7 / 8 * 5 / 7, 7 / 8 * 5 / 7 * 3 / 4, 7 / 8 * 5 / 7 * 3 / 4 * 1 / 2]
    expected = {("x", d): (*n, pytest.approx(s)) for d, n, s in zip((1, 2, 4, 6), ((8, 1), (7, 2), (4, 1), (2, 1)), left)}
    assert got == expected | {("y", 3.0): (1, 1, 0.0)}


def test_time_to_sell_matches_sql(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        compare_with_sql(market.realty_time_to_sell(spark, folder), folder, market.TIME_TO_SELL_SQL)


def test_price_estimates_beat_the_plain_estimate(spark, small_dir, sf_dir):
    for folder in (small_dir, sf_dir):
        flats = read_table(spark, folder, "flats").select("id", "total_area")
        rows = market.realty_price_estimates(spark, folder).join(flats, "id").toPandas()
        assert len(rows) > 150 and (rows.estimated_price > 0).all()
        plain = rows.total_area * rows.last_price.sum() / rows.total_area.sum()
        assert (rows.estimated_price - rows.last_price).abs().mean() <= 0.9 * (plain - rows.last_price).abs().mean()


def test_own_price_has_no_part_in_its_estimate(spark, small_dir):
    flats, adverts = (read_table(spark, small_dir, t) for t in ("flats", "adverts"))
    one = market.price_estimates(flats, adverts).orderBy("id").first()
    price = F.when(F.col("id") == one.id, F.col("last_price") * 50).otherwise(F.col("last_price"))
    again = market.price_estimates(flats, adverts.withColumn("last_price", price)).where(F.col("id") == one.id).first()
    assert again.last_price == 50 * one.last_price
    assert again.estimated_price == pytest.approx(one.estimated_price, rel=1e-12)


def test_every_listing_gets_an_estimate(spark, odd_dir):
    flats, adverts = (read_table(spark, odd_dir, t) for t in ("flats", "adverts"))
    listings = market.trimmed_listings(flats).join(adverts, "id")
    got = market.price_estimates(flats, adverts)
    assert got.where("estimated_price > 0").count() == listings.count()
    alone = flats.limit(1).withColumn("total_area", F.lit(0.0))
    assert market.price_estimates(alone, adverts).where("NOT coalesce(estimated_price > 0, false)").count() == 0


def test_market_stock_matches_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        compare_with_sql(market.realty_market_stock(spark, folder), folder, market.MARKET_STOCK_SQL)


def test_comparable_sales_match_sql(spark, small_dir, sf_dir, odd_dir):
    for folder in (small_dir, sf_dir, odd_dir):
        compare_with_sql(market.realty_comparable_sales(spark, folder), folder, market.COMPARABLE_SALES_SQL)


def test_comparable_sales_with_ties_and_fine_areas(spark, monkeypatch):
    # areas with three places, so that rounding ties listings of neighbouring shelves
    monkeypatch.setattr(market, "trimmed_listings", lambda flats: flats)
    chance = random.Random(5)
    rows = [(i, "c", "t", chance.choice([1, 1, 1, 2, None]), round(40 + chance.randrange(60) / 1000 + chance.choice([0, 0, 3]), 3),
             date(2019, 1, 1 + chance.randrange(4)), chance.choice([None, 5.0]), 100.0 * i) for i in range(400)]
    rows.append((999, "c", "t", 3, 50.0, date(2019, 1, 1), None, 1.0))  # like no other
    flats = spark.createDataFrame([r[:5] for r in rows], "id long, city_id string, type_id string, rooms int, total_area double")
    adverts = spark.createDataFrame([(r[0], *r[5:]) for r in rows],
                                    "id long, first_day_exposition date, days_exposition double, last_price double")

    def gap(a, b):  # areas are doubles: their difference is taken first and then rounded half up
        return Decimal(repr(abs(a[4] - b[4]))).quantize(Decimal("0.01"), ROUND_HALF_UP)

    expected = {}
    for own in (r for r in rows if r[6] is None and r[3]):
        near = sorted((gap(own, r), -r[5].toordinal(), r[0]) for r in rows if r[6] is not None and r[3] == own[3])
        expected[own[0]] = [(i + 1, s, float(g)) for i, (g, _, s) in enumerate(near[:5])]
    got = {}
    for r in market.comparable_sales(flats, adverts).orderBy("id", "position").collect():
        got.setdefault(r.id, []).append((r.position, r.sold_id, r.area_gap))
    del expected[999]
    assert got == expected
