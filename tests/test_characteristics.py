"""Small hand-worked cases of incidence by cause, display cells and call changes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortline.operators.summary import categorical_summary, observed_levels
from cohortline.operators.survival import cumulative_incidence, kaplan_meier, survival_at
from cohortline.plans.characteristics import one_decimal
from cohortline.plans.recalls import call_changes
from cohortline.plans.survival import cause_of_death


def test_incidence_of_competing_causes(spark):
    rows = [("g", 1.0, 1, "X"), ("g", 2.0, 1, "X"), ("g", 2.0, 1, "Y"), ("g", 3.0, 0, "X"), ("g", 4.0, 1, "X")]
    got = cumulative_incidence(spark.createDataFrame(rows, "grp string, t double, e int, cause string"), "grp", "t", "e", "cause")
    found = {(r["cause"], r["time"]): (r["n_risk"], r["n_event"], round(r["incidence"], 9)) for r in got.collect()}
    assert found == {("X", 1.0): (5, 1, 0.2), ("X", 2.0): (4, 1, 0.4), ("Y", 2.0): (4, 1, 0.2), ("X", 4.0): (1, 1, 0.8)}


def test_landmarks_before_and_after_the_curve(spark):
    rows = spark.createDataFrame([("g", 5.0, 1), ("g", 12.0, 0), ("h", 30.0, 0)], "group string, t double, e int")
    got = survival_at(kaplan_meier(rows, "group", "t", "e"), rows, [4, 12, 24], "t").collect()
    assert sorted((r["group"], r["landmark"], round(r["survival"], 9), r["n_risk"]) for r in got) == [
        ("g", 4, 1.0, 2), ("g", 12, 0.5, 1), ("g", 24, 0.5, 0), ("h", 4, 1.0, 1), ("h", 12, 1.0, 1), ("h", 24, 1.0, 1),
    ]


def test_causes_are_trimmed_and_named(spark):
    df = spark.createDataFrame([(" \tsepsis\n",), ("NA",), ("  ",), (None,)], "c string")
    assert [r[0] for r in df.select(cause_of_death(F.col("c"))).collect()] == ["SEPSIS", "UNKNOWN", "UNKNOWN", "UNKNOWN"]


def test_halves_round_away_from_zero(spark):
    df = spark.createDataFrame([(0.25,), (-0.25,), (0.35,), (2.4499,), (-0.04,)], "x double")
    assert [r[0] for r in df.select(one_decimal(F.col("x"))).collect()] == ["0.3", "-0.3", "0.4", "2.4", "0.0"]


def test_given_levels_show_zero(spark):
    df = spark.createDataFrame([("CH", "a", "White"), ("CH", "b", "Other"), ("No CH", None, "White")], "s string, v string, race string")
    white = df.where("race = 'White'")
    got = categorical_summary(white, ["v"], "s", ["No CH", "CH"], None, observed_levels(df, ["v"], "s"))
    assert {(r["group"], r["level"]): (r["n"], r["pct"]) for r in got.collect()} == {
        ("CH", "a"): (1, 100.0), ("CH", "b"): (0, 0.0), ("CH", None): (0, None),
        ("No CH", "a"): (0, None), ("No CH", "b"): (0, None), ("No CH", None): (1, None),
    }


@pytest.mark.parametrize("swapped", [False, True])
def test_swapped_dates_swap_lost_and_gained(spark, swapped):
    old, new, older = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1), dt.datetime(2019, 1, 1)
    if swapped:
        old, new = new, old
    rows = [
        ("s", older, "CH", "TP53", "z"), ("s", old, "CH", "TP53", "a"), ("s", old, "CH", "TP53", None), ("s", old, "No CH", "NA", "NA"),
        ("s", new, None, "TP53", "NA"), ("s", new, None, "TET2", "b"), ("s", new, None, "DNMT3A", "c"), ("once", old, "CH", "TP53", "a"),
    ]
    calls = spark.createDataFrame(rows, "source_sample_id string, called_on timestamp_ntz, ch_status string, gene string, variant_p string")
    got = call_changes(calls.withColumns({"l_ch": F.lit(True), "vaf": F.lit(0.1)})).collect()
    lost, gained = (2, 1) if swapped else (1, 2)
    assert [(r["source_sample_id"], r["status_changed"], r["variants_kept"], r["variants_lost"], r["variants_gained"]) for r in got] == [("s", True, 1, lost, gained)]
