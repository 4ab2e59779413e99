"""Kaplan-Meier curves and log-rank tests from per-time aggregates.

Rows are first reduced to one row per (group, time); the risk sets and the
running product of the curve come from range-partitioned running sums, so no
group's whole history is gathered into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline.functions.distributions import chi2_upper
from cohortline.operators.ordered import running_sums


def _curve_steps(df: DataFrame, group: str, time: str, event: str) -> DataFrame:
    """The curve of each group with, per distinct time, the survival just before it."""
    rows = df.where(F.col(group).isNotNull() & F.col(time).isNotNull() & F.col(event).isNotNull())
    per = rows.groupBy(F.col(group).cast("string").alias("group"), F.col(time).cast("double").alias("time")).agg(
        F.count("*").alias("n_at"),
        F.count_if(F.col(event) == 1).alias("n_event"),
        F.count_if(F.col(event) == 0).alias("n_censor"),
    )
    risk = running_sums(per, ["group"], [F.col("time").desc()], {"n_risk": "n_at"})
    d, n = F.col("n_event"), F.col("n_risk")
    term = F.when((d > 0) & (d < n), F.log1p(-d / n)).otherwise(F.lit(0.0))
    wiped = F.when((d > 0) & (d >= n), F.lit(1.0)).otherwise(F.lit(0.0))
    curve = running_sums(risk, ["group"], ["time"], {"_logs": term, "_wiped": wiped})
    return curve.select(
        "group",
        "time",
        F.col("n_risk").cast(T.LongType()).alias("n_risk"),
        F.col("n_event").cast(T.LongType()).alias("n_event"),
        F.col("n_censor").cast(T.LongType()).alias("n_censor"),
        F.when(F.col("_wiped") > 0, F.lit(0.0)).otherwise(F.exp("_logs")).alias("survival"),
        F.when(F.col("_wiped") - wiped > 0, F.lit(0.0)).otherwise(F.exp(F.col("_logs") - term)).alias("survival_before"),
    )


def kaplan_meier(df: DataFrame, group: str, time: str, event: str) -> DataFrame:
    """(group, time, n_risk, n_event, n_censor, survival) per distinct time.

    A row censored at t is still at risk at t. survival is the product of
    (1 - d/n) over event times up to t; once everyone at risk has died it is
    exactly 0.
    """
    return _curve_steps(df, group, time, event).drop("survival_before")


def cumulative_incidence(df: DataFrame, group: str, time: str, event: str, cause: str) -> DataFrame:
    """(group, cause, time, n_risk, n_event, incidence) per time with an event of that cause.

    The other causes compete: each event adds the survival from all causes just
    before it, divided by the rows at risk.
    """
    steps = _curve_steps(df, group, time, event).select("group", "time", "n_risk", "survival_before")
    deaths = df.where(F.col(event) == 1).groupBy(
        F.col(group).cast("string").alias("group"), F.col(cause).alias("cause"), F.col(time).cast("double").alias("time")
    ).agg(F.count("*").alias("n_event"))
    share = F.col("survival_before") * F.col("n_event") / F.col("n_risk")
    return running_sums(deaths.join(steps, ["group", "time"]), ["group", "cause"], ["time"], {"incidence": share}).select(
        "group", "cause", "time", "n_risk", "n_event", "incidence"
    )


#: How far a curve, a product of many factors, may miss one half by rounding.
HALF_TOLERANCE = 1e-9

LOG_RANK_SCHEMA = T.StructType(
    [
        T.StructField("grouping", T.StringType()),
        T.StructField("groups", T.LongType()),
        T.StructField("statistic", T.DoubleType()),
        T.StructField("df", T.LongType()),
        T.StructField("p_value", T.DoubleType()),
    ]
)


def log_rank(df: DataFrame, group: str, time: str, event: str, grouping: str) -> DataFrame:
    """Log-rank test of equal survival across the groups present.

    Per distinct time the numbers at risk per group come from one running sum
    over the per-time group counts (groups are a known, small list); observed
    minus expected events and their hypergeometric covariances are then summed
    over event times, and U' V^-1 U is taken on k - 1 groups.
    """
    rows = df.where(F.col(group).isNotNull() & F.col(time).isNotNull() & F.col(event).isNotNull())
    groups = sorted(r[0] for r in rows.select(F.col(group).cast("string")).distinct().collect())  # category levels
    spark = df.sparkSession
    k = len(groups)
    if k < 2:
        return spark.createDataFrame([(grouping, k, None, max(k - 1, 0), None)], LOG_RANK_SCHEMA)
    g = F.col(group).cast("string")
    per = rows.groupBy(F.col(time).cast("double").alias("time")).agg(
        *[F.count_if(g == lv).alias(f"m{i}") for i, lv in enumerate(groups)],
        *[F.count_if((g == lv) & (F.col(event) == 1)).alias(f"d{i}") for i, lv in enumerate(groups)],
    )
    risk = running_sums(per, [], [F.col("time").desc()], {f"n{i}": f"m{i}" for i in range(k)})
    d = sum((F.col(f"d{i}") for i in range(k)), F.lit(0))
    n = sum((F.col(f"n{i}") for i in range(k)), F.lit(0.0))
    ev = risk.where(d > 0).withColumns({"_d": d.cast("double"), "_n": n})
    factor = F.when(F.col("_n") > 1, F.col("_d") * (F.col("_n") - F.col("_d")) / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    aggs = [F.sum(F.col(f"d{i}") - F.col(f"n{i}") * F.col("_d") / F.col("_n")).alias(f"u{i}") for i in range(k - 1)]
    for i in range(k - 1):
        for j in range(k - 1):
            delta = 1.0 if i == j else 0.0
            aggs.append(
                F.sum(factor * (F.col(f"n{i}") / F.col("_n")) * (F.lit(delta) - F.col(f"n{j}") / F.col("_n"))).alias(f"v{i}_{j}")
            )
    sums = ev.agg(*aggs, F.sum("_d").alias("events"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                r = r._asdict()
                if not r["events"]:
                    out.append((grouping, k, None, k - 1, None))
                    continue
                u = np.array([r[f"u{i}"] for i in range(k - 1)], dtype=float)
                v = np.array([[r[f"v{i}_{j}"] for j in range(k - 1)] for i in range(k - 1)], dtype=float)
                try:
                    stat = float(u @ np.linalg.solve(v, u))
                except np.linalg.LinAlgError:
                    stat = float(u @ np.linalg.pinv(v) @ u)
                out.append((grouping, k, stat, k - 1, chi2_upper(stat, k - 1)))
            yield pd.DataFrame(out, columns=[f.name for f in LOG_RANK_SCHEMA.fields])

    return sums.mapInPandas(solve, LOG_RANK_SCHEMA)


def survival_at(curves: DataFrame, rows: DataFrame, landmarks: list[int], time: str) -> DataFrame:
    """Curve value at the largest time <= m and numbers at risk at m.

    ``curves`` is (group, time, ..., survival); ``rows`` holds (group, time)
    of the rows behind the curves.
    """
    # One conditional aggregate per landmark: neither side is joined before it has one row per group.
    reached = curves.groupBy("group").agg(
        *(F.max(F.when(F.col("time") <= m, F.struct("time", "survival"))).alias(f"at_{m}") for m in landmarks)
    )
    at_risk = rows.groupBy("group").agg(*(F.count_if(F.col(time) >= m).alias(f"n_{m}") for m in landmarks))
    marks = F.array(*(
        F.struct(
            F.lit(m).cast("int").alias("landmark"), F.coalesce(F.col(f"at_{m}.survival"), F.lit(1.0)).alias("survival"),
            F.col(f"n_{m}").alias("n_risk"),
        )
        for m in landmarks
    ))
    return reached.join(at_risk, "group").select("group", F.inline(marks))


def median_survival(curves: DataFrame) -> DataFrame:
    """Smallest time with survival <= 0.5; the midpoint to the next event
    time when survival is exactly 0.5 there. Null when never reached."""
    c = curves.where(F.col("n_event") > 0).select("group", "time", "survival")
    first = c.where(F.col("survival") <= 0.5 + HALF_TOLERANCE).groupBy("group").agg(F.min_by(F.struct("time", "survival"), "time").alias("_f"))
    nxt = c.join(first, "group").where(F.col("time") > F.col("_f.time")).groupBy("group").agg(F.min("time").alias("_next"))
    out = first.join(nxt, "group", "left").select(
        "group",
        F.when((F.abs(F.col("_f.survival") - F.lit(0.5)) <= HALF_TOLERANCE) & F.col("_next").isNotNull(), (F.col("_f.time") + F.col("_next")) / 2.0)
        .otherwise(F.col("_f.time"))
        .alias("median_months"),
    )
    return curves.select("group").distinct().join(out, "group", "left")
