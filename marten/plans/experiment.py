"""A/B experiment: assignment audit, covariate balance, activity, conversion,
cumulative metrics, the z-test and an input review.

Participant rows of one test are small next to sessions and purchases;
those facts are reduced per user (and per day) before they meet the
participants, so each join handles one row per user rather than one per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marten.functions import hours_between, normal_cdf
from marten.operators.quality import duplicate_count, null_profile
from marten.operators.stats import proportion_ztest
from marten.operators.windows import in_ranges, running, running_totals
from marten.session import read_table
from marten.sources.files import read_csv_inferred

TEST = "checkout_redesign_test"
WITHIN_95 = 1.959964  # deviations around the mean that hold 95 % of a normal distribution
INPUTS = ("ab_users", "ab_participants", "ab_sessions", "ab_purchases")


def _arm(participants: DataFrame, test: str) -> DataFrame:
    return participants.filter(F.col("ab_test") == test)


def assignment_audit(participants: DataFrame, test: str = TEST) -> DataFrame:
    """Rows, users and share of each arm, and the users sitting in both arms A and B."""
    rows = _arm(participants, test)
    per_group = rows.groupBy("group").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users"))
    both = rows.filter(F.col("group").isin("A", "B")).groupBy("user_id") \
        .agg(F.count_distinct("group").alias("g")) \
        .agg(F.count_if(F.col("g") == 2).alias("users_in_both"))
    total = F.sum("rows").over(Window.partitionBy())  # over the few arm rows
    return per_group.crossJoin(both).select(
        "group", "rows", "users", (F.col("rows") / total).alias("share"), "users_in_both")


def covariate_balance(participants: DataFrame, users: DataFrame, test: str = TEST,
                      dims: tuple[str, ...] = ("device", "region")) -> DataFrame:
    """Per arm and dimension, the share of distinct users holding each value."""
    j = _arm(participants, test).select("group", "user_id").join(users.select("user_id", *dims), "user_id")
    stack = F.stack(F.lit(len(dims)), *[x for d in dims for x in (F.lit(d), F.col(d))]).alias("dimension", "value")
    long = j.select("group", "user_id", stack).filter(F.col("value").isNotNull())
    counts = long.groupBy("group", "dimension", "value").agg(F.count_distinct("user_id").alias("users"))
    return counts.withColumn(
        "share", F.col("users") / F.sum("users").over(Window.partitionBy("group", "dimension")))


def daily_activity(participants: DataFrame, sessions: DataFrame, test: str = TEST) -> DataFrame:
    """Joined session rows per arm and day (repeated participant rows multiply)."""
    p = _arm(participants, test).groupBy("user_id", "group").agg(F.count(F.lit(1)).alias("pn"))
    s = sessions.groupBy("user_id", F.to_date("session_start").alias("day")).agg(F.count(F.lit(1)).alias("sn"))
    return p.join(s, "user_id").groupBy("group", "day").agg(
        F.sum(F.col("pn") * F.col("sn")).cast("long").alias("sessions"))


def _conversion_counts(participants: DataFrame, users: DataFrame, purchases: DataFrame,
                       test: str) -> DataFrame:
    arm_users = _arm(participants, test).select("group", "user_id").distinct()
    buyers = purchases.select("user_id").distinct().withColumn("__bought", F.lit(True))
    known = users.select("user_id").distinct().withColumn("__known", F.lit(True))
    j = arm_users.join(buyers, "user_id", "left").join(known, "user_id", "left")
    return j.groupBy("group").agg(
        F.count_if(F.col("__bought").isNotNull()).alias("m"),
        F.count_if(F.col("__known").isNotNull()).alias("n"),
    )


def conversion(participants: DataFrame, users: DataFrame, purchases: DataFrame, test: str = TEST) -> DataFrame:
    """Per arm: buyers m, registered participants n, p = m / n and the A-B gap in points."""
    c = _conversion_counts(participants, users, purchases, test) \
        .withColumn("p", F.try_divide(F.col("m").cast("double"), F.col("n").cast("double")))
    gap = c.agg(
        (F.abs(F.max(F.when(F.col("group") == "A", F.col("p")))
               - F.max(F.when(F.col("group") == "B", F.col("p")))) * 100).alias("gap_points"))
    return c.crossJoin(gap).select("group", "m", "n", "p", "gap_points")


def cumulative_metrics(participants: DataFrame, purchases: DataFrame, test: str = TEST) -> DataFrame:
    """Per arm and purchase time: running revenue and purchase count, and their shares of the totals."""
    p = _arm(participants, test).groupBy("user_id", "group").agg(F.count(F.lit(1)).alias("pn"))
    buys = purchases.groupBy("user_id", "event_dt").agg(
        F.count(F.lit(1)).alias("bn"), F.sum("revenue").alias("bs"), F.count("revenue").alias("bc"))
    j = p.join(buys, "user_id").select(
        "group", "event_dt",
        (F.col("pn") * F.col("bn")).alias("rows"),
        (F.col("pn") * F.col("bs")).alias("rev"),
        (F.col("pn") * F.col("bc")).alias("revn"),
    )
    runs = running_totals(j, ["group"], "event_dt", ["rows", "rev", "revn"])
    totals = j.groupBy("group").agg(F.sum("rows").alias("tn"), F.sum("rev").alias("ts"))
    out = runs.join(totals, "group")
    cum_n = F.col("cum_rows").cast("long")
    cum_rev = F.when(F.col("cum_revn") > 0, F.col("cum_rev"))
    return out.select(
        "group", "event_dt",
        cum_rev.alias("cum_revenue"),
        cum_n.alias("cum_purchases"),
        F.try_divide(cum_rev, F.col("ts")).alias("cum_revenue_share"),
        (cum_n / F.col("tn")).alias("cum_purchases_share"),
    )


def revenue_effect(participants: DataFrame, users: DataFrame, purchases: DataFrame, test: str = TEST,
                   arms: tuple[str, str] = ("A", "B")) -> DataFrame:
    """Difference in revenue per registered participant between two arms, with its 95 % interval and p-value.

    Users without a purchase count with 0, copies of a purchase count once, and
    a user in both arms counts in each.  Means and variances come from sums that
    tasks merge, one row per user.
    """
    in_arms = _arm(participants, test).filter(F.col("group").isin(*arms)).select("user_id", "group").distinct() \
        .join(users.select("user_id"), "user_id", "left_semi")
    spent = purchases.select("purchase_id", "user_id", "revenue").dropDuplicates(["purchase_id"]) \
        .groupBy("user_id").agg(F.sum("revenue").alias("revenue"))
    per_user = in_arms.join(spent, "user_id", "left").withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
    here = {x: F.when(F.col("group") == arm, F.col("revenue")) for x, arm in zip("ab", arms)}
    found = per_user.agg(
        *[F.count(here[x]).alias(f"n_{x}") for x in "ab"],
        *[F.avg(here[x]).alias(f"mean_{x}") for x in "ab"],
        *[F.var_samp(here[x]).alias(f"var_{x}") for x in "ab"],
    )
    parts = [F.when(F.col(f"n_{x}") > 1, F.col(f"var_{x}") / F.col(f"n_{x}")) for x in "ab"]
    diff, se = F.col("diff"), F.col("se")
    return found.withColumns({"diff": F.col("mean_b") - F.col("mean_a"), "se": F.sqrt(parts[0] + parts[1])}).select(
        "n_a", "n_b", "mean_a", "mean_b", "diff", "se",
        (diff - WITHIN_95 * se).alias("low"), (diff + WITHIN_95 * se).alias("high"),
        F.when(se > 0, 2 * normal_cdf(-F.abs(diff) / se)).alias("p_value"))


def purchase_sessions(purchases: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every purchase with the visit it came from: the user's last session that had started by then.

    Of sessions that start at one moment the largest id counts.  Visits and
    purchases are laid on one time line per user, along which the latest visit is
    carried forward, so nothing is paired and a very busy user is spread over tasks.
    Copies of a purchase count once.
    """
    visit = F.struct("session_start", "session_id", "device", "page_counter")
    visits = sessions.select("user_id", F.col("session_start").alias("at"), F.lit(0).alias("buys"), visit.alias("visit"))
    bought = purchases.dropDuplicates(["purchase_id"]).select(
        "user_id", F.col("event_dt").alias("at"), F.lit(1).alias("buys"), "purchase_id", "revenue")
    order = ["at", "buys"]  # a session that starts with the purchase comes first
    line = in_ranges(visits.unionByName(bought, allowMissingColumns=True), ["user_id"], order)
    seen = running(line, ["user_id"], order, {"last": ("max", "visit")}).where("buys = 1")
    return seen.select(
        "purchase_id", "user_id", F.col("at").alias("event_dt"), "revenue", "last.session_id", "last.device",
        "last.page_counter", hours_between("last.session_start", "at").alias("hours_since_start"))


def ztest(participants: DataFrame, users: DataFrame, purchases: DataFrame, test: str = TEST,
          alpha: float = 0.05) -> DataFrame:
    """Two-proportion z-test of arm A against arm B on conversion (both one-sided alternatives)."""
    c = _conversion_counts(participants, users, purchases, test)
    g = F.col("group")
    one = c.agg(
        F.coalesce(F.max(F.when(g == "A", F.col("m"))), F.lit(0)).alias("m_a"),
        F.coalesce(F.max(F.when(g == "A", F.col("n"))), F.lit(0)).alias("n_a"),
        F.coalesce(F.max(F.when(g == "B", F.col("m"))), F.lit(0)).alias("m_b"),
        F.coalesce(F.max(F.when(g == "B", F.col("n"))), F.lit(0)).alias("n_b"),
    )
    return proportion_ztest(one, alpha)


def input_review(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: type, rows, NULL count and share, and the table's surplus identical rows."""
    out = None
    for name, df in tables.items():
        part = null_profile(df).crossJoin(duplicate_count(df)).select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out.select("table_name", "column_name", "data_type", "row_count", "null_count", "null_pct",
                      "surplus_rows")


def read_new_users_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load the new-users file (CSV with a header), inferring types; ids stay text."""
    return read_csv_inferred(spark, path, text_columns=("user_id",))


# --- registered jobs ----------------------------------------------------------

def ab_assignment_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return assignment_audit(read_table(spark, base_dir, "ab_participants"))


def ab_covariate_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return covariate_balance(read_table(spark, base_dir, "ab_participants"),
                             read_table(spark, base_dir, "ab_users"))


def ab_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_activity(read_table(spark, base_dir, "ab_participants"), read_table(spark, base_dir, "ab_sessions"))


def ab_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    return conversion(read_table(spark, base_dir, "ab_participants"), read_table(spark, base_dir, "ab_users"),
                      read_table(spark, base_dir, "ab_purchases"))


def ab_revenue_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_effect(*(read_table(spark, base_dir, t) for t in ("ab_participants", "ab_users", "ab_purchases")))


def ab_purchase_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchase_sessions(read_table(spark, base_dir, "ab_purchases"), read_table(spark, base_dir, "ab_sessions"))


def ab_cumulative_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return cumulative_metrics(read_table(spark, base_dir, "ab_participants"),
                              read_table(spark, base_dir, "ab_purchases"))


def ab_proportion_ztest(spark: SparkSession, base_dir: str) -> DataFrame:
    return ztest(read_table(spark, base_dir, "ab_participants"), read_table(spark, base_dir, "ab_users"),
                 read_table(spark, base_dir, "ab_purchases"))


def ab_input_review(spark: SparkSession, base_dir: str) -> DataFrame:
    return input_review({t: read_table(spark, base_dir, t) for t in INPUTS})


# --- the same results in SQL (DuckDB dialect), used by the tests ---------------------

ASSIGNMENT_AUDIT_SQL = """
WITH r AS (SELECT * FROM ab_participants WHERE ab_test = 'checkout_redesign_test'),
b AS (SELECT count(*) AS users_in_both FROM (
        SELECT user_id FROM r WHERE "group" IN ('A', 'B') GROUP BY user_id HAVING count(DISTINCT "group") = 2))
SELECT "group", count(*) AS rows, count(DISTINCT user_id) AS users,
       count(*) / (SELECT count(*) FROM r) AS share, any_value(b.users_in_both) AS users_in_both
FROM r, b GROUP BY "group"
"""

COVARIATE_BALANCE_SQL = """
WITH j AS (SELECT p."group", p.user_id, u.device, u.region
           FROM ab_participants p JOIN ab_users u USING (user_id) WHERE p.ab_test = 'checkout_redesign_test'),
l AS (SELECT "group", user_id, 'device' AS dimension, device AS value FROM j
      UNION ALL SELECT "group", user_id, 'region', region FROM j),
c AS (SELECT "group", dimension, value, count(DISTINCT user_id) AS users FROM l WHERE value IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, users / sum(users) OVER (PARTITION BY "group", dimension) AS share FROM c
"""

DAILY_ACTIVITY_SQL = """
SELECT p."group", s.session_start::DATE AS day, count(*) AS sessions
FROM ab_participants p JOIN ab_sessions s USING (user_id)
WHERE p.ab_test = 'checkout_redesign_test' GROUP BY 1, 2
"""

_CONV = """
WITH a AS (SELECT DISTINCT "group", user_id FROM ab_participants WHERE ab_test = 'checkout_redesign_test'),
c AS (SELECT "group",
             count(*) FILTER (WHERE user_id IN (SELECT user_id FROM ab_purchases)) AS m,
             count(*) FILTER (WHERE user_id IN (SELECT user_id FROM ab_users)) AS n
      FROM a GROUP BY 1)
"""

CONVERSION_SQL = _CONV + """,
q AS (SELECT *, CASE WHEN n = 0 THEN NULL ELSE m / n END AS p FROM c)
SELECT "group", m, n, p,
       abs(max(p) FILTER (WHERE "group" = 'A') OVER () - max(p) FILTER (WHERE "group" = 'B') OVER ()) * 100
         AS gap_points
FROM q
"""

CUMULATIVE_METRICS_SQL = """
WITH j AS (SELECT p."group", b.event_dt, b.revenue
           FROM ab_participants p JOIN ab_purchases b USING (user_id)
           WHERE p.ab_test = 'checkout_redesign_test'),
t AS (SELECT "group", event_dt, sum(revenue) AS rev, count(revenue) AS revn, count(*) AS n FROM j GROUP BY 1, 2),
c AS (SELECT "group", event_dt,
             sum(rev) OVER w AS cum_rev, sum(revn) OVER w AS cum_revn, sum(n) OVER w AS cum_n,
             sum(rev) OVER (PARTITION BY "group") AS tot_rev, sum(n) OVER (PARTITION BY "group") AS tot_n
      FROM t WINDOW w AS (PARTITION BY "group" ORDER BY event_dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT "group", event_dt, CASE WHEN cum_revn > 0 THEN cum_rev END AS cum_revenue, cum_n::BIGINT AS cum_purchases,
       CASE WHEN cum_revn > 0 AND tot_rev <> 0 THEN cum_rev / tot_rev END AS cum_revenue_share,
       cum_n / tot_n AS cum_purchases_share
FROM c
"""

INPUT_REVIEW_COUNTS_SQL = """
SELECT 'ab_purchases' AS table_name, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ab_purchases)) AS surplus_rows
FROM ab_purchases
"""

PROPORTION_ZTEST_SQL = _CONV + """,
one AS (SELECT coalesce(max(m) FILTER (WHERE "group" = 'A'), 0) AS m_a,
               coalesce(max(n) FILTER (WHERE "group" = 'A'), 0) AS n_a,
               coalesce(max(m) FILTER (WHERE "group" = 'B'), 0) AS m_b,
               coalesce(max(n) FILTER (WHERE "group" = 'B'), 0) AS n_b FROM c),
z AS (SELECT *, (m_a > 10 AND n_a - m_a > 10 AND m_b > 10 AND n_b - m_b > 10) AS precondition,
             CASE WHEN n_a > 0 AND n_b > 0 AND (m_a + m_b) > 0 AND (m_a + m_b) < (n_a + n_b) THEN
               (m_a / n_a - m_b / n_b) / sqrt(((m_a + m_b) / (n_a + n_b)) * (1 - (m_a + m_b) / (n_a + n_b))
                                               * (1 / n_a + 1 / n_b)) END AS z
      FROM one),
t AS (SELECT *, 1 / (1 + 0.2316419 * abs(z)) AS t FROM z),
u AS (SELECT *, exp(-z * z / 2) / sqrt(2 * pi())
                * t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
                AS upper FROM t),
p AS (SELECT *, CASE WHEN z >= 0 THEN 1 - upper ELSE upper END AS cdf FROM u),
alts AS (SELECT unnest(['smaller', 'larger']) AS alternative)
SELECT alternative, m_a::BIGINT AS m_a, n_a::BIGINT AS n_a, m_b::BIGINT AS m_b, n_b::BIGINT AS n_b, precondition, z,
       CASE WHEN alternative = 'smaller' THEN cdf ELSE 1 - cdf END AS p_value,
       CASE WHEN alternative = 'smaller' THEN cdf ELSE 1 - cdf END < 0.05 AS reject
FROM alts, p
"""

# Spark type names of the four experiment inputs, in table order
INPUT_TYPES = {
    "ab_users": (("user_id", "string"), ("first_date", "date"), ("region", "string"), ("device", "string")),
    "ab_participants": (("user_id", "string"), ("group", "string"), ("ab_test", "string")),
    "ab_sessions": (("session_id", "bigint"), ("user_id", "string"), ("session_start", "timestamp_ntz"),
                    ("session_end", "timestamp_ntz"), ("device", "string"), ("page_counter", "int")),
    "ab_purchases": (("purchase_id", "bigint"), ("user_id", "string"), ("event_dt", "timestamp_ntz"),
                     ("revenue", "double")),
}

INPUT_REVIEW_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{ty}' AS data_type, count(*) AS row_count, "
    f"count(*) - count(\"{c}\") AS null_count, 100.0 * (count(*) - count(\"{c}\")) / count(*) AS null_pct, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS surplus_rows FROM {t}"
    for t, cols in INPUT_TYPES.items() for c, ty in cols
)

PURCHASE_SESSIONS_SQL = """
WITH p AS (SELECT DISTINCT ON (purchase_id) * FROM ab_purchases),
s AS (SELECT user_id, session_start, max(session_id) AS session_id, arg_max(device, session_id) AS device,
             arg_max(page_counter, session_id) AS page_counter FROM ab_sessions GROUP BY ALL)
SELECT purchase_id, p.user_id, event_dt, revenue, session_id, device, page_counter,
       (epoch_us(event_dt) - epoch_us(session_start)) / 3.6e9 AS hours_since_start
FROM p ASOF LEFT JOIN s ON p.user_id = s.user_id AND p.event_dt >= s.session_start
"""

REVENUE_EFFECT_SQL = """
WITH p AS (SELECT DISTINCT ON (purchase_id) user_id, coalesce(revenue, 0) AS revenue FROM ab_purchases),
u AS (SELECT DISTINCT "group" AS arm, user_id FROM ab_participants
      WHERE ab_test = 'checkout_redesign_test' AND user_id IN (SELECT user_id FROM ab_users)),
r AS (SELECT arm, user_id, coalesce(sum(revenue), 0) AS x FROM u LEFT JOIN p USING (user_id) GROUP BY ALL),
a AS (SELECT count(*) AS n_a, avg(x) AS mean_a, var_samp(x) AS v_a FROM r WHERE arm = 'A'),
b AS (SELECT count(*) AS n_b, avg(x) AS mean_b, var_samp(x) AS v_b FROM r WHERE arm = 'B'),
e AS (SELECT n_a, n_b, mean_a, mean_b, mean_b - mean_a AS diff, sqrt(v_a / n_a + v_b / n_b) AS se FROM a, b)
SELECT *, diff - 1.959964 * se AS low, diff + 1.959964 * se AS high FROM e
"""
