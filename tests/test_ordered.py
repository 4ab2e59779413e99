"""Properties of the range-partitioned running sums."""

import numpy as np
import pandas as pd
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from cohortline.operators.ordered import global_row_number, running_sums
from cohortline.operators.selection import asc, first_per_key


@settings(max_examples=5, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-5, 5)), min_size=1, max_size=60),
    st.integers(1, 7),
)
def test_running_sums_match_pandas(spark, rows, parts):
    df = spark.createDataFrame([(g, v, i) for i, (g, v) in enumerate(rows)], "g string, v long, id long")
    got = running_sums(df, ["g"], ["v", "id"], {"c": "v"}, num_partitions=parts).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "v"]).assign(id=range(len(rows)))
    pdf["g2"] = pdf["g"].fillna("<null>")
    pdf = pdf.sort_values(["g2", "v", "id"])
    pdf["c"] = pdf.groupby("g2")["v"].cumsum()
    merged = got.merge(pdf[["id", "c"]], on="id", suffixes=("", "_want"))
    assert len(merged) == len(rows)
    assert np.allclose(merged["c"], merged["c_want"])


def test_row_numbers_ignore_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") % 3).alias("g"), ((F.col("id") * 7) % 11).alias("v"), "id")
    a = {r["id"]: r["row_number"] for r in global_row_number(df, ["g"], ["v", "id"]).collect()}
    b = {r["id"]: r["row_number"] for r in global_row_number(df.repartition(13), ["g"], ["v", "id"]).collect()}
    assert a == b
    assert sorted(v for k, v in a.items() if k % 3 == 0) == list(range(1, 168))


def test_first_per_key_puts_nulls_last(spark):
    df = spark.createDataFrame([(1, None, 1), (1, 5.0, 2), (1, 3.0, 3), (2, None, 4)], "k int, gap double, row_no int")
    got = {r["k"]: r["row_no"] for r in first_per_key(df, ["k"], [asc("gap"), asc("row_no")], ["row_no"]).collect()}
    assert got == {1: 3, 2: 4}
