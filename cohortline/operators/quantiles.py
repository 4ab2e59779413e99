"""Exact order statistics from value counts and a global running count.

Values are first counted per (keys, value), which map-side combines repeated
values. A range-partitioned running count then gives every distinct value
its rank interval ``(cum_prev, cum]``. Any rank k is answered by joining the
(small, broadcast) table of requested ranks on the keys with
``cum_prev < k <= cum``.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline.operators.ordered import running_sums


def counted_values(long_df: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Distinct non-null values per key with count ``cnt`` and rank bounds."""
    counts = long_df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("cnt"))
    ranked = running_sums(counts, keys, [value], {"cum": "cnt"})
    return ranked.withColumn("cum_prev", F.col("cum") - F.col("cnt"))


def values_at_ranks(counted: DataFrame, probes: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """For each probe row (keys..., _rank) the value of that rank (1-based)."""
    extra = [c for c in probes.columns if c not in (*keys, "_rank")]
    p = probes.select(*[F.col(k).alias(f"_p_{k}") for k in keys], "_rank", *extra)
    cond = [counted[k].eqNullSafe(p[f"_p_{k}"]) for k in keys] + [
        counted["cum_prev"] < p["_rank"],
        p["_rank"] <= counted["cum"],
    ]
    # The probe table holds a few rows per key: broadcast is bounded by it.
    j = counted.join(F.broadcast(p), cond, "inner")
    return j.select(*[F.col(f"_p_{k}").alias(k) for k in keys], "_rank", F.col(value).alias("at"), *extra)


def _frac(p: float) -> Fraction:
    return Fraction(p).limit_denominator(10_000)


def quantiles_type2(counted: DataFrame, sizes: DataFrame, keys: Sequence[str], ps: Sequence[float]) -> DataFrame:
    """Quantiles by averaging at discontinuities (type 2).

    When n*p is a whole number j, the mean of the j-th and (j+1)-th values,
    otherwise the value at rank ceil(n*p). ``sizes`` holds (keys..., n).
    Returns (keys..., p, q).
    """
    parts = []
    for p in ps:
        fr = _frac(p)
        num, den = fr.numerator, fr.denominator
        whole = (F.col("n") * num) % den == 0
        j = F.floor(F.col("n") * num / den).cast(T.LongType())
        lo = F.when(whole, j).otherwise(j + 1)
        hi = F.when(whole, j + 1).otherwise(j + 1)
        parts.append(
            sizes.where(F.col("n") > 0).select(*keys, F.lit(float(p)).alias("p"), F.least(F.greatest(lo, F.lit(1)), F.col("n")).alias("lo"),
                                              F.least(hi, F.col("n")).alias("hi"))
        )
    return _two_point(counted, parts, keys, weight_hi=None)


def quantiles_type7(counted: DataFrame, sizes: DataFrame, keys: Sequence[str], ps: Sequence[float]) -> DataFrame:
    """Linear-interpolation quantiles (type 7): position 1 + (n - 1) p."""
    parts = []
    for p in ps:
        h = F.lit(1.0) + (F.col("n") - 1) * F.lit(float(p))
        lo = F.floor(h).cast(T.LongType())
        parts.append(
            sizes.where(F.col("n") > 0).select(
                *keys, F.lit(float(p)).alias("p"), lo.alias("lo"), F.least(lo + 1, F.col("n")).alias("hi"), (h - lo).alias("frac")
            )
        )
    return _two_point(counted, parts, keys, weight_hi="frac")


def _two_point(counted: DataFrame, parts: list[DataFrame], keys: Sequence[str], weight_hi: str | None) -> DataFrame:
    req = parts[0]
    for d in parts[1:]:
        req = req.unionByName(d)
    if weight_hi is None:
        req = req.withColumn("frac", F.lit(0.5))
    probes = req.select(*keys, "p", "frac", F.col("lo").alias("_rank"), F.lit("lo").alias("side")).unionByName(
        req.select(*keys, "p", "frac", F.col("hi").alias("_rank"), F.lit("hi").alias("side"))
    )
    got = values_at_ranks(counted, probes, keys)
    wide = got.groupBy(*keys, "p").agg(
        F.max(F.when(F.col("side") == "lo", F.col("at"))).alias("x_lo"),
        F.max(F.when(F.col("side") == "hi", F.col("at"))).alias("x_hi"),
        F.max("frac").alias("frac"),
    )
    return wide.select(*keys, "p", (F.col("x_lo") + F.col("frac") * (F.col("x_hi") - F.col("x_lo"))).alias("q"))
