import datetime
import re

import numpy as np
import pandas as pd
import pytest
from marten.session import read_table


def _parse_date(x):
    if x is None or (isinstance(x, float) and np.isnan(x)):
        return None
    try:
        return datetime.datetime.strptime(x, "%Y-%m-%d")
    except (TypeError, ValueError):
        return None


def _norm_text(x):
    if x is None or (isinstance(x, float) and np.isnan(x)):
        return None
    return re.sub(r"[^\w\s|]", "", x.lower().replace(" ", ""))


def _parse_total(x):
    if x is None or (isinstance(x, float) and np.isnan(x)):
        return None
    try:
        v = float(x.replace(",", "").strip())
    except ValueError:
        return None
    return None if np.isnan(v) else v


def _month(x):
    d = _parse_date(f"{x}-01") if isinstance(x, str) and re.fullmatch(r"\d{4}-\d{2}", x) else None
    return d.date() if d else None


def _quarter(x):
    m = re.fullmatch(r"(\d{4})-[Qq]([1-4])", x.strip()) if isinstance(x, str) else None
    return datetime.date(int(m.group(1)), (int(m.group(2)) - 1) * 3 + 1, 1) if m else None


def test_clean_steps_edge_rows(spark):
    from marten.functions import normalize_text, parse_number, parse_quarter, fill_midpoint
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(" 1,200 ", "Café-Мир X", "2012-Q2")], "t string, n string, q string")
    r = df.select(parse_number("t").alias("t"), normalize_text("n").alias("n"),
                  parse_quarter("q").alias("q")).first()
    assert r.t == 1200.0 and r.n == "caféмирx" and r.q == datetime.date(2012, 4, 1)
    bad = spark.createDataFrame([("-",), ("nan",), (None,)], "t string").select(parse_number("t").alias("t"))
    assert [x.t for x in bad.collect()] == [None, None, None]
    ts = spark.createDataFrame([(datetime.datetime(2024, 1, 1), datetime.datetime(2024, 1, 4))], "a timestamp_ntz, b timestamp_ntz")
    m = ts.select(fill_midpoint(F.lit(None).cast("timestamp_ntz"), "a", "b").alias("m")).first().m
    assert m == datetime.datetime(2024, 1, 2, 12, 0)


def _kept_pandas(clean: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    counts = clean[clean.market != "unknown"].groupby("market").size()
    tier = pd.cut(counts, [0, 35, 120, np.inf], labels=["niche", "mid", "mass"]).astype(str)
    t = clean.copy()
    t["market"] = [tier.get(m, "mass") if tier.get(m, "mass") != "mass" else m for m in t.market]
    q = t.groupby("market")["funding_total_usd"].quantile([0.25, 0.75]).unstack()
    upper = q[0.75] + 1.5 * (q[0.75] - q[0.25])
    t["is_outlier"] = t.funding_total_usd > t.market.map(upper)
    names = set(t[t.is_outlier].name)
    rest = t[~t.name.isin(names)].copy()
    rest["mid_funding_year"] = [d.year for d in pd.to_datetime(rest.mid_funding_at)]
    ok = rest.groupby("mid_funding_year").funding_rounds.sum()
    kept = rest[rest.mid_funding_year.isin(ok[ok >= 50].index)]
    return t, kept


def test_suffix_duplicates_in_blocks(spark):
    from marten.operators.windows import suffix_duplicates
    from pyspark.sql import functions as F
    rows = [("a", i) for i in range(7)] + [("b", 100), ("a", 200)]
    df = spark.createDataFrame(rows, "name string, r long").repartition(3)
    plain = {r.r: r.name for r in suffix_duplicates(df, "name", ["r"]).collect()}
    blocked = {r.r: r.name for r in suffix_duplicates(df, "name", ["r"], block=F.floor(F.col("r") / 3)).collect()}
    assert plain == blocked
    assert plain[0] == "a" and plain[6] == "a_6" and plain[200] == "a_7" and plain[100] == "b"


def test_keep_first_ignores_row_order(spark):
    from marten.operators.quality import keep_first
    rows = [("k", None, 3, "x"), ("k", None, 1, "y"), ("j", 1, 2, "z")]
    df = spark.createDataFrame(rows, "a string, b int, r int, v string").repartition(2)
    got = sorted((r.a, r.v) for r in keep_first(df, ["a", "b"], ["r"]).collect())
    assert got == [("j", "z"), ("k", "y")]
