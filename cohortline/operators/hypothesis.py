"""Two-group significance tests computed from Spark aggregates.

Spark reduces the rows to per-value or per-cell counts; the tail probabilities
are computed in ``mapInPandas`` over one row per test, so nothing is collected
to the driver. Fisher's test shares the tables of each variable out over tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline.functions.distributions import chi2_upper, rank_sum_exact_p, two_sided_normal_p
from cohortline.operators.exact_tables import fisher_tests
from cohortline.operators.ordered import running_sums
from cohortline.session import cut_lineage

TEST_SCHEMA = T.StructType(
    [
        T.StructField("variable", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("statistic", T.DoubleType()),
        T.StructField("df", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("significant", T.BooleanType()),
    ]
)
EXACT_LIMIT = 50  # exact rank-sum p below this size in both groups, without ties


def rank_sum_tests(long_df: DataFrame, first: str, second: str) -> DataFrame:
    """Wilcoxon rank-sum per variable of (variable, group, value) rows.

    W is the rank sum of group ``first`` minus n1(n1+1)/2, with mid-ranks for
    ties. The p-value is exact when both groups have fewer than 50 values and
    there are no ties, else normal with tie-corrected variance and a 0.5
    continuity correction.
    """
    x = long_df.where(F.col("value").isNotNull() & F.col("group").isin(first, second))
    counts = x.groupBy("variable", "value").agg(
        F.count_if(F.col("group") == first).alias("c1"), F.count_if(F.col("group") == second).alias("c2")
    ).withColumn("t", F.col("c1") + F.col("c2"))
    ranked = running_sums(counts, ["variable"], ["value"], {"cum": "t"})
    mid = F.col("cum") - F.col("t") + (F.col("t") + 1) / 2.0
    per = ranked.groupBy("variable").agg(
        F.sum(F.col("c1") * mid).alias("r1"),
        F.sum("c1").cast(T.LongType()).alias("n1"),
        F.sum("c2").cast(T.LongType()).alias("n2"),
        F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t")).alias("ties"),
        F.max("t").alias("max_t"),
    )
    return per.mapInPandas(_rank_sum_p, TEST_SCHEMA)


def _rank_sum_p(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for r in pdf.itertuples(index=False):
            n1, n2 = int(r.n1), int(r.n2)
            if n1 == 0 or n2 == 0:
                rows.append((r.variable, "rank_sum", None, None, None, None))
                continue
            w = float(r.r1) - n1 * (n1 + 1) / 2.0
            if n1 < EXACT_LIMIT and n2 < EXACT_LIMIT and int(r.max_t) == 1:
                p = rank_sum_exact_p(w, n1, n2)
            else:
                n = n1 + n2
                z = w - n1 * n2 / 2.0
                sigma = math.sqrt((n1 * n2 / 12.0) * ((n + 1) - float(r.ties) / (n * (n - 1))))
                if sigma == 0:
                    p = None
                else:
                    correction = 0.5 * np.sign(z)
                    p = two_sided_normal_p((z - correction) / sigma)
            rows.append((r.variable, "rank_sum", w, None, p, None if p is None else bool(p < 0.05)))
        yield pd.DataFrame(rows, columns=[f.name for f in TEST_SCHEMA.fields])


def contingency_tests(long_df: DataFrame, first: str, second: str) -> DataFrame:
    """Chi-square or Fisher test per variable of (variable, group, value) rows.

    Pearson's chi-square without continuity correction when every expected
    count is at least 5, else Fisher's exact test on the level-by-group table.
    """
    x = long_df.where(F.col("value").isNotNull() & F.col("group").isin(first, second))
    cells = x.groupBy("variable", "value").agg(
        F.count_if(F.col("group") == first).alias("c1"), F.count_if(F.col("group") == second).alias("c2")
    )
    # One row per variable with its table; its size is the number of levels.
    tables = cells.groupBy("variable").agg(
        F.sort_array(F.collect_list(F.struct("value", "c1", "c2"))).alias("cells")
    )
    flat = cut_lineage(tables.select("variable", F.col("cells.c1").alias("c1"), F.col("cells.c2").alias("c2")))
    tests = flat.mapInPandas(_contingency_p, TEST_SCHEMA)
    filled = F.exists("c1", lambda n: n > 0) & F.exists("c2", lambda n: n > 0) & (F.size("c1") > 1)
    exact = flat.where(filled).join(tests.where("method = 'fisher'").select("variable"), "variable", "left_semi")
    p_value = F.coalesce("p_value", "exact_p")
    return (
        tests.join(fisher_tests(exact).withColumnRenamed("p_value", "exact_p"), "variable", "left")
        .withColumns({"p_value": p_value, "significant": p_value < 0.05}).select(tests.columns)
    )


def _contingency_p(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for r in pdf.itertuples(index=False):
            c1 = np.asarray(r.c1, dtype=np.int64)
            c2 = np.asarray(r.c2, dtype=np.int64)
            rows.append(_one_table(r.variable, c1, c2))
        yield pd.DataFrame(rows, columns=[f.name for f in TEST_SCHEMA.fields])


def _one_table(variable: str, c1: np.ndarray, c2: np.ndarray):
    """Method of one table, and its chi-square test if that is the method."""
    row_tot = c1 + c2
    n1, n2 = int(c1.sum()), int(c2.sum())
    n = n1 + n2
    if n == 0:
        return (variable, "chi_square", None, None, None, None)
    expected1 = row_tot * n1 / n
    expected2 = row_tot * n2 / n
    use_chi = bool((expected1 >= 5).all() and (expected2 >= 5).all())
    method = "chi_square" if use_chi else "fisher"
    if n1 == 0 or n2 == 0 or len(row_tot) < 2 or not use_chi:
        return (variable, method, None, None, None, None)
    stat = float((((c1 - expected1) ** 2) / expected1).sum() + (((c2 - expected2) ** 2) / expected2).sum())
    df = float(len(row_tot) - 1)
    p = chi2_upper(stat, df)
    return (variable, method, stat, df, p, bool(p < 0.05))
