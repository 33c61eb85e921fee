"""Dashboard metrics over purchases: monthly cohorts, retention, LTV and monthly activity; and the way from a view to a purchase.

Purchases are de-duplicated on ``purchase_id`` first (repeats are copies).
Cohorts come from one per-user aggregate joined back on the user; the
cohort-by-age tables are bounded by (months of data)^2 and small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marten.operators.quantiles import exact_quantiles
from marten.operators.windows import in_ranges, running
from marten.session import read_table, saved


def _purchases(purchases: DataFrame, key: str = "purchase_id", ts: str = "event_dt") -> DataFrame:
    return purchases.dropDuplicates([key]).filter(F.col(ts).isNotNull())


def _months_between(later: str, earlier: str) -> F.Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def _with_cohort(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    p = _purchases(purchases).filter(F.col("user_id").isNotNull()).withColumn("month", F.trunc("event_dt", "month"))
    cohorts = p.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    j = p.join(cohorts, "user_id").withColumn("age_months", _months_between("month", "cohort_month"))
    return j, sizes


def cohort_retention(events: DataFrame, user: str = "user_id", ts: str = "event_dt",
                     by: tuple[str, ...] = ()) -> DataFrame:
    """Share of each monthly cohort (per ``by`` group) active at each month of age.

    Events are reduced to one row per user and month first, so copies do no harm; a user's cohort is the month of the
    user's first event within the group.
    """
    months = events.filter(F.col(ts).isNotNull() & F.col(user).isNotNull()).select(
        *by, F.col(user).alias("user_id"), F.trunc(ts, "month").alias("month")).distinct()
    cohorts = months.groupBy(*by, "user_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy(*by, "cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    aged = months.join(cohorts, [*by, "user_id"]).withColumn("age_months", _months_between("month", "cohort_month"))
    active = aged.groupBy(*by, "cohort_month", "age_months").agg(F.count(F.lit(1)).alias("active_users"))
    return active.join(sizes, [*by, "cohort_month"]).select(
        *by, "cohort_month", "age_months", "cohort_size", "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"))


def cohort_ltv(purchases: DataFrame) -> DataFrame:
    """Cumulative revenue per cohort user by month of age, every age up to the data's last month."""
    j, sizes = _with_cohort(purchases)
    rev = j.groupBy("cohort_month", "age_months").agg(
        F.sum(F.coalesce(F.col("revenue"), F.lit(0.0))).alias("revenue"))
    last = j.agg(F.max("month").alias("__last"))
    grid = sizes.crossJoin(last).select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), _months_between("__last", "cohort_month"))).alias("age_months"))
    g = grid.join(rev, ["cohort_month", "age_months"], "left") \
        .withColumn("revenue", F.coalesce(F.col("revenue"), F.lit(0.0)))
    w = Window.partitionBy("cohort_month").orderBy("age_months").rowsBetween(Window.unboundedPreceding, 0)
    return g.select("cohort_month", F.col("age_months").cast("int").alias("age_months"), "cohort_size",
                    "revenue", (F.sum("revenue").over(w) / F.col("cohort_size")).alias("ltv"))


def monthly_activity(purchases: DataFrame) -> DataFrame:
    """Monthly active buyers, purchases, revenue and average payment."""
    return _purchases(purchases).groupBy(F.trunc("event_dt", "month").alias("month")).agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("purchases"),
        F.sum("revenue").alias("revenue"),
        F.avg("revenue").alias("avg_payment"),
    )


def purchase_funnel(events: DataFrame, hours: int = 24) -> DataFrame:
    """How many of each day's viewers click and then buy within ``hours`` of their first view, and how fast.

    A click must come after the view and a purchase after the first such click;
    both may fall on the next day.  Events without a time or user are left out and
    copies change nothing.  The next click and purchase are found by running
    through each user's events backwards, in ranges of equal size.
    """
    steps = F.array(*map(F.lit, ("view", "click", "purchase")))
    step = F.array_position(steps, F.col("event_type")).cast("int")
    time = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', ts)")
    known = events.where("user_id IS NOT NULL AND ts IS NOT NULL").select(
        "user_id", F.col("ts").cast("timestamp_ntz").alias("ts"), step.alias("step")).where("step > 0")
    # of a day's views only the first counts; other events are reduced to their distinct times
    moment = F.when(F.col("step") == 1, F.to_date("ts").cast("timestamp_ntz")).otherwise(F.col("ts"))
    first = known.groupBy("user_id", "step", moment.alias("moment")).agg(F.min("ts").alias("ts"))
    # later events come first; at the same moment a view comes before a click and that before a purchase,
    # so neither counts as following
    back = first.select("user_id", "step", F.to_date("ts").alias("day"), (-time).alias("back"))
    by, order = ["user_id"], ["back", "step"]
    ranged = in_ranges(back.withColumn("bought", F.when(F.col("step") == 3, F.col("back"))), by, order)
    buying = running(ranged, by, order, {"purchase": ("max", "bought")}, before=True)
    clicks = buying.withColumn("clicked", F.when(F.col("step") == 2, F.struct("back", "purchase")))
    viewers = running(clicks, by, order, {"click": ("max", "clicked")}, before=True).where("step = 1")

    def within(then: str) -> F.Column:
        """Hours from the view to ``then``, NULL if that is too late or never."""
        passed = (F.col("back") - F.col(then)) / 3.6e9
        return F.when(passed <= hours, passed)

    waits = saved(viewers.select("day", within("click.back").alias("to_click"), within("click.purchase").alias("to_purchase")),
                  "funnel")
    counts = waits.groupBy("day").agg(F.count(F.lit(1)).alias("viewers"), F.count("to_click").alias("clickers"),
                                      F.count("to_purchase").alias("buyers"))
    median = exact_quantiles(waits, "to_purchase", [0.5], by=["day"]).select("day", F.col("q")[0].alias("median_hours"))
    return counts.join(median, "day", "left").select(
        "day", "viewers", "clickers", "buyers", (F.col("buyers") / F.col("viewers")).alias("conversion"), "median_hours")


def kpi_purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchase_funnel(read_table(spark, base_dir, "events"))


def kpi_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort_retention(read_table(spark, base_dir, "ab_purchases"))


def kpi_cohort_ltv(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort_ltv(read_table(spark, base_dir, "ab_purchases"))


def kpi_monthly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_activity(read_table(spark, base_dir, "ab_purchases"))


def media_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly retention of usage-log users per platform (copies of a log row count once)."""
    log = read_table(spark, base_dir, "audition").withColumnRenamed("usage_platform_ru", "platform")
    return cohort_retention(log, user="puid", ts="msk_business_dt_str", by=("platform",))


_DEDUP = """
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id) rn FROM ab_purchases) WHERE rn = 1
      AND event_dt IS NOT NULL)
"""

_COHORTS = "WITH " + _DEDUP + """,
u AS (SELECT * FROM p WHERE user_id IS NOT NULL),
c AS (SELECT user_id, date_trunc('month', min(event_dt))::DATE AS cohort_month FROM u GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
j AS (SELECT u.*, c.cohort_month, date_trunc('month', u.event_dt)::DATE AS month,
             ((year(u.event_dt) - year(c.cohort_month)) * 12 + month(u.event_dt) - month(c.cohort_month))::INTEGER
               AS age_months
      FROM u JOIN c USING (user_id))
"""

COHORT_RETENTION_SQL = _COHORTS + """
SELECT j.cohort_month, j.age_months, s.cohort_size, count(DISTINCT j.user_id) AS active_users,
       count(DISTINCT j.user_id) / s.cohort_size AS retention
FROM j JOIN s USING (cohort_month) GROUP BY 1, 2, 3
"""

COHORT_LTV_SQL = _COHORTS + """,
last AS (SELECT max(month) AS m FROM j),
grid AS (SELECT s.cohort_month, s.cohort_size, unnest(range(0,
           ((year(last.m) - year(s.cohort_month)) * 12 + month(last.m) - month(s.cohort_month)) + 1)) AS age_months
         FROM s, last),
r AS (SELECT cohort_month, age_months, sum(coalesce(revenue, 0)) AS revenue FROM j GROUP BY 1, 2)
SELECT g.cohort_month, g.age_months::INTEGER AS age_months, g.cohort_size, coalesce(r.revenue, 0) AS revenue,
       sum(coalesce(r.revenue, 0)) OVER (PARTITION BY g.cohort_month ORDER BY g.age_months) / g.cohort_size AS ltv
FROM grid g LEFT JOIN r ON r.cohort_month = g.cohort_month AND r.age_months = g.age_months
"""

MONTHLY_ACTIVITY_SQL = "WITH " + _DEDUP + """
SELECT date_trunc('month', event_dt)::DATE AS month, count(DISTINCT user_id) AS active_users, count(*) AS purchases,
       sum(revenue) AS revenue, avg(revenue) AS avg_payment
FROM p GROUP BY 1
"""

MEDIA_COHORT_RETENTION_SQL = """
WITH u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY audition_id) rn FROM audition)
           WHERE rn = 1 AND msk_business_dt_str IS NOT NULL AND puid IS NOT NULL),
c AS (SELECT usage_platform_ru AS platform, puid, date_trunc('month', min(msk_business_dt_str))::DATE AS cohort_month
      FROM u GROUP BY 1, 2),
s AS (SELECT platform, cohort_month, count(*) AS cohort_size FROM c GROUP BY 1, 2),
j AS (SELECT c.platform, c.cohort_month, u.puid,
             ((year(u.msk_business_dt_str) - year(c.cohort_month)) * 12
              + month(u.msk_business_dt_str) - month(c.cohort_month))::INTEGER AS age_months
      FROM u JOIN c ON c.platform = u.usage_platform_ru AND c.puid = u.puid)
SELECT j.platform, j.cohort_month, j.age_months, s.cohort_size, count(DISTINCT j.puid) AS active_users,
       count(DISTINCT j.puid) / s.cohort_size AS retention
FROM j JOIN s USING (platform, cohort_month) GROUP BY 1, 2, 3, 4
"""

PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT user_id, ts::DATE AS day, min(ts) AS start FROM e WHERE event_type = 'view' GROUP BY ALL),
c AS (SELECT v.*, min(ts) AS click FROM v LEFT JOIN e ON e.user_id = v.user_id AND event_type = 'click'
                                              AND ts > start AND ts <= start + INTERVAL 24 HOUR GROUP BY ALL),
b AS (SELECT c.*, min(ts) AS bought FROM c LEFT JOIN e ON e.user_id = c.user_id AND event_type = 'purchase'
                                               AND ts > click AND ts <= start + INTERVAL 24 HOUR GROUP BY ALL)
SELECT day, count(*) AS viewers, count(click) AS clickers, count(bought) AS buyers, count(bought) / count(*) AS conversion,
       median((epoch_us(bought) - epoch_us(start)) / 3.6e9) AS median_hours
FROM b GROUP BY day
"""
