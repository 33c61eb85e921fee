"""Column expressions shared by the analyses.

Everything here compiles to built-in Spark expressions, so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- labels and bins -------------------------------------------------------

def label(cases: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """First-match labelling, as SQL ``CASE WHEN ... END``.

    ``cases`` is a sequence of ``(condition, value)``; the first true condition
    wins and ``default`` applies when none is true.
    """
    expr = None
    for cond, value in cases:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if expr is None else expr.otherwise(d)


def cut(c: ColumnOrName, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label values by right-closed bins ``(edges[i], edges[i+1]]``.

    Values outside every bin (including the lowest edge itself) give NULL,
    like ``pandas.cut`` with its default ``right=True``.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need exactly one label per bin")
    x = _col(c)
    cases = [((x > lo) & (x <= hi), lab) for lo, hi, lab in zip(edges[:-1], edges[1:], labels)]
    return label(cases, None)


# --- conditional aggregates ------------------------------------------------

def sum_if(c: ColumnOrName, cond: Column, zero_when_empty: bool = True) -> Column:
    """Sum of ``c`` over rows where ``cond`` holds; 0 (not NULL) when no row matches."""
    s = F.sum(F.when(cond, _col(c)))
    return F.coalesce(s, F.lit(0)) if zero_when_empty else s


def arg_max(value: ColumnOrName, key: ColumnOrName) -> Column:
    """Value at the greatest ``key``, skipping rows whose value is NULL.

    Ties on the key are broken by the larger value, so the result does not
    depend on row order.
    """
    v = _col(value)
    k = _col(key)
    return F.max(F.when(v.isNotNull(), F.struct(k.alias("k"), v.alias("v")))).getField("v")


# --- text and numbers -----------------------------------------------------

def normalize_text(c: ColumnOrName) -> Column:
    """Lower-case, delete spaces, then keep only letters and digits of any script,
    underscores, whitespace and ``|``; loose combining marks go.
    """
    x = F.lower(_col(c))
    x = F.replace(x, F.lit(" "), F.lit(""))
    return F.regexp_replace(x, r"(?U)[^\p{L}\p{Nd}_\s|]", "")


def parse_number(c: ColumnOrName) -> Column:
    """Parse text such as ``' 1,200 '`` to a double; junk, ``'-'`` and ``'nan'`` give NULL."""
    s = F.trim(F.replace(_col(c).cast("string"), F.lit(","), F.lit("")))
    return F.when(s.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), s.try_cast("double"))


def parse_ts(c: ColumnOrName, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse a date to midnight as ``timestamp_ntz``, whatever the session time zone; other text gives NULL."""
    return F.try_to_date(_col(c), fmt).cast("timestamp_ntz")


def parse_month(c: ColumnOrName) -> Column:
    """Parse ``'YYYY-MM'`` to the first day of that month; failures give NULL."""
    return F.try_to_date(_col(c), "yyyy-MM")


def parse_quarter(c: ColumnOrName) -> Column:
    """Parse ``'YYYY-Qn'`` to the first day of that quarter; failures give NULL."""
    s = F.trim(_col(c))
    m = F.regexp_extract(s, r"^(\d{4})-[Qq]([1-4])$", 1)
    q = F.regexp_extract(s, r"^(\d{4})-[Qq]([1-4])$", 2)
    return F.when(
        m != "",
        F.make_date(m.cast("int"), (q.cast("int") - 1) * 3 + 1, F.lit(1)),
    )


# --- dates -----------------------------------------------------------------


def is_weekend(c: ColumnOrName) -> Column:
    """True on Saturday and Sunday; a NULL date is not a weekend."""
    return F.coalesce(F.dayofweek(_col(c)).isin(1, 7), F.lit(False))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole elapsed days from ``start`` to ``end`` (rounded down), whatever the session time zone."""
    span = _col(end).cast("timestamp_ntz") - _col(start).cast("timestamp_ntz")
    days = F.extract(F.lit("DAY"), span)
    return F.when(span < F.expr("INTERVAL '1' DAY") * days, days - 1).otherwise(days).cast("long")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Elapsed hours from ``start`` to ``end`` with their fraction, whatever the session time zone."""
    span = _col(end).cast("timestamp_ntz") - _col(start).cast("timestamp_ntz")
    days, hours, minutes, seconds = (F.extract(F.lit(unit), span) for unit in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return ((days * 24 + hours) * 3600 + minutes * 60 + seconds).cast("double") / 3600


def fill_midpoint(c: ColumnOrName, first: ColumnOrName, last: ColumnOrName) -> Column:
    """Fill a NULL timestamp with the midpoint of ``first`` and ``last``."""
    f = _col(first)
    return F.coalesce(_col(c), f + (_col(last) - f) / 2)


# --- versions and arrays ------------------------------------------------------

def version_key(c: ColumnOrName) -> Column:
    """``'1.10.2'`` -> ``[1, 10, 2]``; a non-numeric part becomes NULL.

    Arrays compare element by element and a proper prefix is smaller, so the
    key orders versions numerically.
    """
    return F.transform(F.split(_col(c), r"\."), lambda x: x.try_cast("long"))


def version_is_numeric(c: ColumnOrName) -> Column:
    """True when every dot-separated part of the version is a whole number."""
    return F.coalesce(F.forall(version_key(c), lambda x: x.isNotNull()), F.lit(False))


def has(c: ColumnOrName, value: object) -> Column:
    """Array membership that is never NULL: a NULL array holds nothing."""
    return F.coalesce(F.array_contains(_col(c), value), F.lit(False))


# --- statistics ----------------------------------------------------------------

def normal_cdf(z: ColumnOrName) -> Column:
    """Standard normal distribution function as a column expression.

    Sums the series ``x + x^3/3 + x^5/(3*5) + ...`` times the density, which has
    no cancellation; beyond 9 deviations the result is 0 or 1.
    """
    x = F.greatest(F.lit(-9.0), F.least(F.lit(9.0), _col(z).cast("double")))
    zero = F.struct(x.alias("term"), x.alias("total"))

    def add(acc: Column, k: Column) -> Column:
        term = acc["term"] * x * x / (2 * k + 1)
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    total = F.aggregate(F.sequence(F.lit(1), F.lit(200)), zero, add, lambda acc: acc["total"])
    share = F.lit(0.5) + total * F.exp(-x * x / 2) / F.lit((2 * math.pi) ** 0.5)
    return F.when(_col(z).isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)))
