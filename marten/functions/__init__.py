"""Column-level helpers; every function returns a JVM-side ``Column``."""

from marten.functions.columns import (
    arg_max,
    cut,
    days_between,
    fill_midpoint,
    has,
    hours_between,
    is_weekend,
    label,
    normal_cdf,
    normalize_text,
    parse_month,
    parse_number,
    parse_quarter,
    parse_ts,
    sum_if,
    version_is_numeric,
    version_key,
)
