"""Checks of Cox models against hand-worked cases and pairwise loops."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortline.operators.regression import ModelSpec, Term, build_model_frame, fit_cox
from cohortline.operators.survival_checks import concordance, proportionality_tests
from cohortline.plans.models import compare_cox_models


def test_concordance_equals_all_pairs(spark):
    draw = random.Random(8)
    rows = [("m", float(draw.randrange(40)), float(draw.random() < 0.5), float(draw.randrange(30))) for _ in range(200)]
    rows += [("no pairs", 5.0, 1.0, 1.0), ("one pair", 1.0, 1.0, 2.0), ("one pair", 1.0, 0.0, 2.0)]
    found = {r.model_id: r.concordance for r in concordance(spark.createDataFrame(rows, "model_id string, time double, event double, score double")).collect()}
    right = comparable = 0
    for _, time, event, score in rows[:200]:
        for _, other_time, other_event, other in rows[:200]:
            if event and (other_time > time or (other_time == time and not other_event)):
                comparable += 1
                right += (score > other) + (score == other) / 2
    assert found == {"m": pytest.approx(right / comparable, rel=1e-12), "no pairs": None, "one pair": 0.5}


def score_test(time, event, x, beta):
    """Test of x * t beside x at ``beta``, set by set; no two events share a time."""
    score = info_xx = info_xt = info_tt = 0.0
    for t in time[event == 1]:
        at_risk = x[time >= t]
        weight = np.exp(beta * at_risk)
        mean = (weight * at_risk).sum() / weight.sum()
        variance = (weight * (at_risk - mean) ** 2).sum() / weight.sum()
        score += t * (x[time == t][0] - mean)
        info_xx, info_xt, info_tt = info_xx + variance, info_xt + t * variance, info_tt + t * t * variance
    return score**2 / (info_tt - info_xt**2 / info_xx)


@pytest.mark.parametrize("days, unit", [(1.0, 1.0), (30.4375, 1000.0)])
def test_proportionality_of_one_predictor(spark, days, unit):
    draw = np.random.default_rng(3)
    x, time, event = draw.normal(size=60), draw.permutation(60) + 1.0, (draw.random(60) < 0.7).astype(float)
    df = spark.createDataFrame([(float(t * days), float(e), float(v * unit), float(v)) for t, e, v in zip(time, event, x)], "time double, event double, x double, same double")
    specs = [ModelSpec("m", [Term("x"), Term("same")]), ModelSpec("none", [Term("x"), Term("void")])]
    frame, designs, width = build_model_frame(
        df.withColumn("void", F.lit(None).cast("double")), specs, {"time": F.col("time"), "event": F.col("event")}, False, ["time", "event"]
    )
    fits = fit_cox(frame, designs, width)
    rows = {(m, term): (statistic, df, status) for m, term, statistic, df, _, status in proportionality_tests(frame, designs, width, fits)}
    expected = score_test(time, event, x, fits["m"]["beta"][0] * unit)
    assert rows == {
        ("m", "x"): (pytest.approx(expected, rel=1e-6), 1, "ok"), ("m", "GLOBAL"): (pytest.approx(expected, rel=1e-6), 1, "ok"),
        ("none", "GLOBAL"): (None, None, "no_events"),
    }


def test_comparison_uses_the_same_rows(spark):
    draw = np.random.default_rng(6)
    rows = [(float(i % 37 + 1), float(draw.random() < 0.6), float(draw.normal()), float(draw.normal()) if i % 4 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "os_months double, os_event double, a double, b double")
    specs = [ModelSpec("base", [Term("a")]), ModelSpec("more", [Term("a"), Term("b")]), ModelSpec("twice", [Term("a"), Term("a2")])]
    found = {r.model_id: r for r in compare_cox_models(df.withColumn("a2", F.col("a") * 2), specs, "base").collect()}
    assert {r.n for r in found.values()} == {150}
    base, more, twice = (found[m] for m in ("base", "more", "twice"))
    assert (base.df, more.df, twice.df) == (1, 2, 1) and base.lr_statistic is None
    assert more.lr_statistic == pytest.approx(2 * (more.log_likelihood - base.log_likelihood)) and 0 <= more.p_value <= 1
    assert twice.lr_statistic == pytest.approx(0, abs=1e-9) and twice.lr_df == 0 and twice.p_value is None
    assert base.aic == pytest.approx(2 - 2 * base.log_likelihood) and 0 < base.concordance < 1
