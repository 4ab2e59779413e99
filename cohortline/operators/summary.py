"""Grouped summary tables: continuous and categorical variables by group.

Inputs are wide tables; variables are unpivoted to long (variable, group,
value) rows so that all variables are summarised by one set of jobs. An
``overall`` group duplicates every row under one more group label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline.operators.quantiles import counted_values, quantiles_type2, quantiles_type7


def to_long(
    df: DataFrame,
    variables: Sequence[str],
    group: str,
    overall: str | None = None,
    as_text: bool = False,
) -> DataFrame:
    """(variable, group, value) rows; with ``overall``, each row twice."""
    vtype = T.StringType() if as_text else T.DoubleType()
    g = F.col(group).cast(T.StringType())
    groups = F.array(g, F.lit(overall)) if overall is not None else F.array(g)
    wide = df.select(F.explode(groups).alias("group"), *[F.col(v).cast(vtype).alias(v) for v in variables])
    return wide.unpivot("group", list(variables), "variable", "value").select("variable", "group", "value")


def _grid(spark: SparkSession, variables: Sequence[str], groups: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(v, g) for v in variables for g in groups], "variable string, group string")


def continuous_summary(
    df: DataFrame, variables: Sequence[str], group: str, groups: Sequence[str], overall: str | None
) -> DataFrame:
    """n, n_missing, median, p25, p75 (type 2), min, max and SD per group."""
    longf = to_long(df.where(F.col(group).isNotNull()), variables, group, overall)
    basic = longf.groupBy("variable", "group").agg(
        F.count("value").alias("n"),
        F.count_if(F.col("value").isNull()).alias("n_missing"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.stddev_samp("value").alias("sd"),
    )
    counted = counted_values(longf, ["variable", "group"])
    qs = quantiles_type2(counted, basic.select("variable", "group", "n"), ["variable", "group"], [0.25, 0.5, 0.75])
    qwide = qs.groupBy("variable", "group").agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(n) for p, n in ((0.5, "median"), (0.25, "p25"), (0.75, "p75"))]
    )
    all_groups = list(groups) + ([overall] if overall is not None else [])
    grid = _grid(df.sparkSession, variables, all_groups)
    out = grid.join(basic, ["variable", "group"], "left").join(qwide, ["variable", "group"], "left")
    return out.select(
        "variable",
        "group",
        F.coalesce(F.col("n"), F.lit(0)).cast(T.LongType()).alias("n"),
        F.coalesce(F.col("n_missing"), F.lit(0)).cast(T.LongType()).alias("n_missing"),
        "median", "p25", "p75", "min", "max", "sd",
    )


def observed_levels(df: DataFrame, variables: Sequence[str], group: str) -> DataFrame:
    """(variable, value) rows of the levels that occur in grouped rows."""
    longf = to_long(df.where(F.col(group).isNotNull()), variables, group, as_text=True)
    return longf.where(F.col("value").isNotNull()).select("variable", "value").distinct()


def categorical_summary(
    df: DataFrame, variables: Sequence[str], group: str, groups: Sequence[str], overall: str | None, levels: DataFrame | None = None
) -> DataFrame:
    """n and column percent per level and group, zero levels included, plus a
    null-level row per variable and group counting missing values.

    The levels are those that occur, or the given (variable, value) rows."""
    longf = to_long(df.where(F.col(group).isNotNull()), variables, group, overall, as_text=True)
    counts = longf.groupBy("variable", "group", "value").agg(F.count("*").alias("n"))
    all_groups = list(groups) + ([overall] if overall is not None else [])
    grid = _grid(df.sparkSession, variables, all_groups)
    if levels is None:
        levels = counts.where(F.col("value").isNotNull()).select("variable", "value").distinct()
    cells = grid.join(levels, "variable")  # levels per variable times a fixed few groups
    denom = counts.where(F.col("value").isNotNull()).groupBy("variable", "group").agg(F.sum("n").alias("_d"))
    filled = (
        cells.join(counts, ["variable", "group", "value"], "left")
        .join(denom, ["variable", "group"], "left")
        .select(
            "variable", "group", F.col("value").alias("level"),
            F.coalesce(F.col("n"), F.lit(0)).cast(T.LongType()).alias("n"),
            F.when(F.col("_d") > 0, F.lit(100.0) * F.coalesce(F.col("n"), F.lit(0)) / F.col("_d")).alias("pct"),
        )
    )
    missing = grid.join(counts.where(F.col("value").isNull()), ["variable", "group"], "left").select(
        "variable", "group", F.lit(None).cast(T.StringType()).alias("level"),
        F.coalesce(F.col("n"), F.lit(0)).cast(T.LongType()).alias("n"), F.lit(None).cast(T.DoubleType()).alias("pct"),
    )
    return filled.unionByName(missing)


def box_stats(long_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Type-7 quartiles, 1.5-IQR whiskers and outlier counts per key."""
    present = long_df.where(F.col("value").isNotNull())
    sizes = present.groupBy(*keys).agg(F.count("*").alias("n"))
    counted = counted_values(present, keys)
    qs = quantiles_type7(counted, sizes, keys, [0.25, 0.5, 0.75])
    q = qs.groupBy(*keys).agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(n) for p, n in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]
    ).withColumns(
        {
            "_lo": F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1")),
            "_hi": F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1")),
        }
    )
    # Fences are one row per key: a small table with a proven bound.
    fenced = counted.join(F.broadcast(q), list(keys))
    v = F.col("value")
    w = fenced.groupBy(*keys).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"),
        F.sum(F.when((v < F.col("_lo")) | (v > F.col("_hi")), F.col("cnt")).otherwise(0)).cast(T.LongType()).alias("n_outliers"),
    )
    return sizes.join(q.drop("_lo", "_hi"), list(keys)).join(w, list(keys)).select(
        *keys, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"
    )


def fixed_width_histogram(long_df: DataFrame, keys: Sequence[str], width: float, origin: float = 0.0) -> DataFrame:
    """Counts per half-open bin [start, start + width) of non-null values."""
    start = F.lit(origin) + F.lit(float(width)) * F.floor((F.col("value") - F.lit(origin)) / F.lit(float(width)))
    return (
        long_df.where(F.col("value").isNotNull())
        .groupBy(*keys, start.alias("bin_start"))
        .agg(F.count("*").alias("n"))
        .select(*keys, F.col("bin_start").cast(T.DoubleType()), (F.col("bin_start") + F.lit(float(width))).alias("bin_end"), "n")
    )
