"""Plan shape and end-to-end invariants on the small tables."""

import pytest
from pyspark.sql import functions as F

from cohortline.plans import features, linkage, screening, survival


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_link_plan_has_no_cartesian_or_row_udf(spark, sf0001):
    plan = _plan(linkage.link_cohort(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan


def test_scans_pushed_down(spark, sf0001):
    plan = _plan(screening.pretreatment_body_size(spark, sf0001))
    assert "ReadSchema" in plan


def test_link_cohort_one_row_per_aliquot(spark, sf0001):
    df = linkage.link_cohort(spark, sf0001)
    assert df.count() == df.select("dna_aliquot_number_1_lv_id").distinct().count()


def test_attrition_never_rises(spark, sf0001):
    rows = [r["patients"] for r in screening.screening_attrition(spark, sf0001).orderBy("step").collect()]
    assert rows == sorted(rows, reverse=True) and len(rows) == 5


def test_survival_never_rises(spark, sf0001):
    curve = survival.kaplan_meier_by_ch_status(spark, sf0001).orderBy("group", "time").collect()
    last = {}
    for r in curve:
        assert r["survival"] <= last.get(r["group"], 1.0) + 1e-12
        last[r["group"]] = r["survival"]


def test_tertile_sizes_differ_by_at_most_one(spark, sf0001):
    t = features.feature_tertiles(spark, sf0001).where(F.col("tertile").isNotNull())
    sizes = t.groupBy("feature", "tertile").count().groupBy("feature").agg((F.max("count") - F.min("count")).alias("d"))
    assert sizes.where(F.col("d") > 1).count() == 0
