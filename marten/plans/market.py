"""The property market: how long listings take to sell, and what a fair price would be."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marten.plans.realty import MAIN_CITY, MAIN_REGION, OTHER_REGION, _TRIMMED_CTE, trimmed_listings
from marten.session import read_table, saved

# From coarse to fine: listings are comparable within the same values of these columns.
COMPARABLE = ((), ("market",), ("city_id",), ("city_id", "rooms"))
PRIOR_PRICE = 100_000.0  # roubles per square metre where no other listing tells anything


def survival(durations: DataFrame, by: str, days: str, ended: str) -> DataFrame:
    """Kaplan-Meier curve per group: for every duration that ended, who was at risk, how many ended, the share left.

    ``ended`` is false where the wait was still on when it was last seen.  The
    windows run over one row per group and distinct duration.
    """
    counts = durations.groupBy(by, days).agg(F.count(F.lit(1)).alias("all"), F.count_if(ended).alias("sold"))
    order = Window.partitionBy(by).orderBy(days)
    risk = counts.withColumn(
        "at_risk", F.sum("all").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    left = F.product(1 - F.col("sold") / F.col("at_risk")).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return risk.withColumn("share_left", left).where("sold > 0").select(by, days, "at_risk", "sold", "share_left")


def in_regions(flats: DataFrame, adverts: DataFrame, cities: DataFrame) -> DataFrame:
    """Trimmed listings with their advert and region."""
    region = F.when(F.col("city") == MAIN_CITY, MAIN_REGION).otherwise(OTHER_REGION)
    return trimmed_listings(flats).select("id", "city_id").join(adverts, "id").join(cities, "city_id") \
        .withColumn("region", region)


def time_to_sell(flats: DataFrame, adverts: DataFrame, cities: DataFrame) -> DataFrame:
    """How long trimmed listings take to sell, by region, counting those still unsold for as long as they were watched."""
    last = adverts.agg(F.max("first_day_exposition").alias("last_day"))
    watched = F.datediff("last_day", "first_day_exposition").cast("double")
    sold = F.col("days_exposition").isNotNull() & (F.col("days_exposition") <= watched)
    waits = in_regions(flats, adverts, cities).crossJoin(F.broadcast(last)).select(
        "region", F.when(sold, F.col("days_exposition")).otherwise(watched).alias("days"), sold.alias("ended"))
    return survival(waits, "region", "days", "ended").withColumnRenamed("share_left", "share_unsold")


def realty_time_to_sell(spark: SparkSession, base_dir: str) -> DataFrame:
    return time_to_sell(*(read_table(spark, base_dir, t) for t in ("flats", "adverts", "realty_cities")))


def market_stock(flats: DataFrame, adverts: DataFrame, cities: DataFrame) -> DataFrame:
    """Listings published, sold and on the market on every day of the adverts, by region.

    Listings are first counted per region and day; what follows works on the calendar.
    """
    published = F.col("first_day_exposition")
    sold = F.date_add(published, F.col("days_exposition").cast("int"))
    events = F.array(F.struct(published.alias("day"), F.lit(1).alias("published"), F.lit(0).alias("sold")),
                     F.struct(sold.alias("day"), F.lit(0).alias("published"), F.lit(1).alias("sold")))
    counts = in_regions(flats, adverts, cities).select("region", F.inline(events)).where("day IS NOT NULL") \
        .groupBy("region", "day").agg(F.sum("published").alias("published"), F.sum("sold").alias("sold"))
    days = adverts.agg(F.explode(F.sequence(F.min(published), F.max(published))).alias("day"))
    every = counts.select("region").distinct().crossJoin(F.broadcast(days)).join(counts, ["region", "day"], "left") \
        .withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in ("published", "sold")})
    so_far = Window.partitionBy("region").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return every.withColumn("on_market", F.sum(F.col("published") - F.col("sold")).over(so_far))


def realty_market_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return market_stock(*(read_table(spark, base_dir, t) for t in ("flats", "adverts", "realty_cities")))


def price_estimates(flats: DataFrame, adverts: DataFrame, folds: int = 5, weight: float = 4.0,
                    levels: Sequence[Sequence[str]] = COMPARABLE) -> DataFrame:
    """A fair price for every trimmed listing from comparable ones: ``estimated_price`` and the gap to it in per cent.

    The mean logarithm of the price per square metre is taken over all listings,
    over places with a market of that size, over the city, and over its flats with as
    many rooms.  Each level counts by its number of listings and leans on the level above as if
    that were ``weight`` more, so rare places get an estimate too.  Listings are
    dealt into ``folds``, and each is estimated from the other folds alone: its
    own price has no part in its estimate.
    """
    listings = saved(trimmed_listings(flats).select("id", "city_id", "rooms", "total_area").join(
        adverts.select("id", "last_price"), "id"), "listings")
    size = listings.groupBy("city_id").agg(F.floor(F.log2(F.count(F.lit(1)))).alias("market"))
    fold = F.pmod(F.xxhash64("id"), F.lit(folds)).cast("int")
    known = listings.join(size, "city_id").withColumns({"rooms": F.coalesce("rooms", F.lit(-1)), "fold": fold})

    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda f: f != F.col("fold"))
    seen = known.where("total_area > 0 AND last_price > 0").select(
        F.explode(others).alias("fold"), "market", "city_id", "rooms",
        F.ln(F.col("last_price") / F.col("total_area")).alias("price"))
    places = known.select("fold", "market", "city_id", "rooms").distinct()  # one row per kind of listing and fold
    places = places.withColumn("price", F.ln(F.lit(PRIOR_PRICE)))
    for i, level in enumerate(levels):
        sums = seen.groupBy("fold", *level).agg(F.sum("price").alias("total"), F.count(F.lit(1)).alias("n"))
        leaning = F.lit(weight if i else 0.0)
        nearer = (F.col("total") + leaning * F.col("price")) / (F.col("n") + leaning)
        places = places.join(sums, ["fold", *level], "left").withColumn("price", F.coalesce(nearer, "price")) \
            .drop("total", "n")
    area = F.when(F.col("total_area") > 0, F.col("total_area")).otherwise(1.0)
    return known.join(places, ["fold", "market", "city_id", "rooms"]) \
        .withColumn("estimated_price", F.exp("price") * area) \
        .select("id", "last_price", "estimated_price",
                (100 * (F.col("last_price") / F.col("estimated_price") - 1)).alias("gap_pct"))


def realty_price_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_estimates(read_table(spark, base_dir, "flats"), read_table(spark, base_dir, "adverts"))


def comparable_sales(flats: DataFrame, adverts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` sold listings closest in area to each unsold one, among those of its city, settlement type and rooms.

    Gaps in area are compared after rounding to hundredths; ties go to the later
    advert, then to the smaller id.  A NULL city, type or number of rooms is like no other.

    Sold listings are first reduced to the best ``k`` of each area and put on
    shelves of a hundredth of a square metre.  A city has no more shelves than
    areas differ, however many listings it has, and an unsold listing needs only the
    ``k`` nearest filled shelves on either side, and two more that rounding may tie with them.
    """
    kind = ["city_id", "type_id", "rooms"]
    listings = saved(
        trimmed_listings(flats).dropna(subset=kind).select("id", *kind, "total_area").join(
            adverts.select("id", "first_day_exposition", "days_exposition", "last_price"), "id")
        .withColumn("shelf", F.floor(F.col("total_area") * 100)), "comparable_listings")
    unsold = listings.where("days_exposition IS NULL").select("id", *kind, "total_area", "shelf")

    best = Window.partitionBy(*kind, "total_area").orderBy(F.desc_nulls_last("first_day_exposition"), "id")
    age = F.coalesce(-F.unix_date("first_day_exposition"), F.lit(2**31 - 1))
    sale = F.struct("total_area", age.alias("age"), F.col("id").alias("sold_id"),
                    F.try_divide("last_price", "total_area").alias("price_per_area"))
    along = Window.partitionBy(*kind).orderBy("shelf")
    shelves = listings.where("days_exposition IS NOT NULL").withColumn("place", F.row_number().over(best)) \
        .where(F.col("place") <= k).groupBy(*kind, "shelf").agg(F.collect_list(sale).alias("sales")) \
        .withColumn("at", F.row_number().over(along))

    asked = unsold.select(*kind, "shelf").distinct().withColumn("at", F.lit(None).cast("int"))
    marks = asked.withColumn("asked", F.lit(True)).unionByName(
        shelves.select(*kind, "shelf", "at").withColumn("asked", F.lit(False)))
    nearest = F.coalesce(F.max("at").over(along), F.lit(0))  # the last filled shelf up to the listing's own
    around = marks.withColumn("nearest", nearest).where("asked").select(
        *kind, "shelf", F.explode(F.sequence(F.col("nearest") - k - 1, F.col("nearest") + k + 2)).alias("at"))
    offers = around.join(shelves.drop("shelf"), [*kind, "at"]).groupBy(*kind, "shelf") \
        .agg(F.flatten(F.collect_list("sales")).alias("sales"))

    by_gap = F.transform("sales", lambda s: F.struct(
        F.round(F.abs(F.col("total_area") - s.total_area), 2).alias("area_gap"), s.age, s.sold_id, s.price_per_area))
    closest = F.slice(F.array_sort(by_gap), 1, k)
    return unsold.join(offers, [*kind, "shelf"]).select("id", F.posexplode(closest).alias("position", "sale")).select(
        "id", (F.col("position") + 1).alias("position"), "sale.sold_id", "sale.area_gap", "sale.price_per_area")


def realty_comparable_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return comparable_sales(read_table(spark, base_dir, "flats"), read_table(spark, base_dir, "adverts"))


TIME_TO_SELL_SQL = _TRIMMED_CTE + """,
w AS (SELECT CASE WHEN city = 'Невоград' THEN 'Невоград' ELSE 'Невоградская область' END AS region, days_exposition AS d,
             date_diff('day', first_day_exposition, (SELECT max(first_day_exposition) FROM adverts)) AS watched
      FROM trimmed JOIN adverts USING (id) JOIN realty_cities USING (city_id)),
t AS (SELECT region, coalesce(d <= watched, false) AS over, CASE WHEN d <= watched THEN d ELSE watched END AS days FROM w),
c AS (SELECT region, days, count(*) AS n, count(*) FILTER (WHERE over) AS sold FROM t GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY region ORDER BY days DESC)::BIGINT AS at_risk FROM c),
s AS (SELECT *, product(1 - sold / at_risk) OVER (PARTITION BY region ORDER BY days) AS share FROM r)
SELECT region, days::DOUBLE AS days, at_risk, sold, share AS share_unsold FROM s WHERE sold > 0
"""

MARKET_STOCK_SQL = _TRIMMED_CTE + """,
l AS (SELECT CASE WHEN city = 'Невоград' THEN 'Невоград' ELSE 'Невоградская область' END AS region,
             first_day_exposition AS first, first_day_exposition + trunc(days_exposition)::INTEGER AS gone
      FROM trimmed JOIN adverts USING (id) JOIN realty_cities USING (city_id)),
d AS (SELECT unnest(generate_series(min(first_day_exposition), max(first_day_exposition), INTERVAL 1 DAY))::DATE AS day FROM adverts)
SELECT region, day, count(*) FILTER (WHERE first = day) AS published, count(*) FILTER (WHERE gone = day) AS sold,
       count(*) FILTER (WHERE first <= day) - count(*) FILTER (WHERE gone <= day) AS on_market
FROM l, d GROUP BY region, day
"""

COMPARABLE_SALES_SQL = _TRIMMED_CTE + """,
l AS (SELECT * FROM trimmed JOIN adverts USING (id)),
p AS (SELECT u.id, s.id AS sold_id, round(abs(u.total_area - s.total_area), 2) AS area_gap, s.first_day_exposition AS day,
             CASE WHEN s.total_area <> 0 THEN s.last_price / s.total_area END AS price_per_area
      FROM l u JOIN l s ON u.city_id = s.city_id AND u.type_id = s.type_id AND u.rooms = s.rooms
      WHERE u.days_exposition IS NULL AND s.days_exposition IS NOT NULL)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY area_gap, day DESC NULLS LAST, sold_id)::INTEGER AS position,
       sold_id, area_gap, price_per_area
FROM p QUALIFY position <= 5
"""
