"""Statistical tests expressed as column arithmetic on small aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marten.functions import normal_cdf


def proportion_ztest(counts: DataFrame, alpha: float = 0.05, min_count: int = 10) -> DataFrame:
    """Pooled two-proportion z-test for both one-sided alternatives.

    ``counts`` is one row with ``m_a, n_a, m_b, n_b`` (successes and trials per
    arm).  ``precondition`` says whether successes and failures exceed
    ``min_count`` in both arms.  z, p-value and decision are NULL when the
    pooled proportion is 0 or 1 or an arm is empty.
    """
    ma, na, mb, nb = (F.col(c).cast("double") for c in ("m_a", "n_a", "m_b", "n_b"))
    pooled = F.try_divide(ma + mb, na + nb)
    defined = (na > 0) & (nb > 0) & (pooled > 0) & (pooled < 1)
    z = F.when(defined, (ma / na - mb / nb) / F.sqrt(pooled * (1 - pooled) * (1 / na + 1 / nb)))
    pre = ((F.col("m_a") > min_count) & (F.col("n_a") - F.col("m_a") > min_count)
           & (F.col("m_b") > min_count) & (F.col("n_b") - F.col("m_b") > min_count))
    base = counts.select("m_a", "n_a", "m_b", "n_b", F.coalesce(pre, F.lit(False)).alias("precondition"),
                         z.alias("z"))
    alts = F.explode(F.array(F.lit("smaller"), F.lit("larger"))).alias("alternative")
    out = base.select(alts, "*")
    cdf = normal_cdf(F.col("z"))
    p = F.when(F.col("alternative") == "smaller", cdf).otherwise(F.lit(1.0) - cdf)
    return out.select("alternative", "m_a", "n_a", "m_b", "n_b", "precondition", "z",
                      p.alias("p_value"), (p < alpha).alias("reject"))
