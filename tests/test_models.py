"""Model fits against closed forms and published answers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortline.operators.regression import ModelSpec, Term, build_model_frame, combine_equal_rows, fit_cox, fit_logistic, tidy_rows
from cohortline.plans import models


def test_logistic_single_binary_predictor(spark):
    # x = 0: 10 events in 40; x = 1: 20 events in 40.
    rows = [(0.0, 1.0 if i < 10 else 0.0) for i in range(40)] + [(1.0, 1.0 if i < 20 else 0.0) for i in range(40)]
    df = spark.createDataFrame(rows, "x double, y double")
    frame, designs, width = build_model_frame(df, [ModelSpec("m", [Term("x")])], {"y": F.col("y")}, True, ["y"])
    res = fit_logistic(frame, designs, width)
    out = {r["term"]: r for r in tidy_rows(designs, res, ci="profile", references=False)}
    assert out["(Intercept)"]["beta"] == pytest.approx(-1.098612, abs=1e-6)
    x = out["x"]
    assert x["beta"] == pytest.approx(1.098612, abs=1e-6)
    assert x["se"] == pytest.approx(0.483046, abs=1e-6)
    assert x["p_value"] == pytest.approx(0.022945, abs=1e-6)
    assert x["ratio"] == pytest.approx(3.0)
    assert x["ci_low"] == pytest.approx(1.1861, abs=1e-4) and x["ci_high"] == pytest.approx(7.9732, abs=1e-4)


def test_logistic_constant_outcome_and_aliasing(spark):
    rows = [(float(i), float(2 * i), 1.0 if i % 3 == 0 else 0.0, 0.0) for i in range(30)]
    df = spark.createDataFrame(rows, "a double, b double, y double, z double")
    specs = [ModelSpec("alias", [Term("a"), Term("b")]), ModelSpec("flat", [Term("a")])]
    frame, designs, width = build_model_frame(
        df.withColumn("y2", F.when(F.col("a") >= 0, F.col("y"))).withColumn("yz", F.col("z")), specs[:1], {"y": F.col("y")}, True, ["y"]
    )
    res = fit_logistic(frame, designs, width, profile=False)
    rows_out = {r["term"]: r for r in tidy_rows(designs, res, references=False)}
    assert rows_out["b"]["status"] == "aliased" and rows_out["b"]["beta"] is None
    assert rows_out["a"]["status"] == "ok"
    frame2, designs2, width2 = build_model_frame(df, specs[1:], {"y": F.col("z")}, True, ["y"])
    res2 = fit_logistic(frame2, designs2, width2)
    assert all(r["status"] == "no_events" for r in tidy_rows(designs2, res2, references=False))


TREATED = "6 6 6 6+ 7 9+ 10 10+ 11+ 13 16 17+ 19+ 20+ 22 23 25+ 32+ 32+ 34+ 35+".split()
CONTROL = "1 1 2 2 3 4 4 5 5 8 8 8 8 11 11 12 12 15 17 22 23".split()


def test_cox_efron_ties(spark):
    rows = [(float(s.rstrip("+")), 0 if s.endswith("+") else 1, 0.0) for s in TREATED]
    rows += [(float(s), 1, 1.0) for s in CONTROL]
    df = spark.createDataFrame(rows, "time double, event int, x double")
    frame, designs, width = build_model_frame(
        df, [ModelSpec("c", [Term("x")])], {"time": F.col("time"), "event": F.col("event")}, False, ["time", "event"]
    )
    r = tidy_rows(designs, fit_cox(frame, designs, width))[0]
    assert r["beta"] == pytest.approx(1.572125, abs=1e-5)  # Breslow ties would give 1.509191
    assert r["se"] == pytest.approx(0.412397, abs=1e-5)
    assert r["ratio"] == pytest.approx(4.816874, abs=1e-4)


def test_cox_categorical_reference_rows(spark):
    rows = [(float(t), e, g) for t, e, g in [(1, 1, "a"), (2, 1, "b"), (3, 0, "a"), (4, 1, "c"), (5, 1, "b"), (6, 0, "c"), (7, 1, "a"), (8, 1, "b")]]
    df = spark.createDataFrame(rows, "time double, event int, g string")
    frame, designs, width = build_model_frame(
        df, [ModelSpec("m", [Term("g", True, "b")])], {"time": F.col("time"), "event": F.col("event")}, False, ["time", "event"]
    )
    out = tidy_rows(designs, fit_cox(frame, designs, width))
    refs = [r for r in out if r["is_reference"]]
    assert [(r["term"], r["level"]) for r in refs] == [("g", "b")]
    assert sorted(r["level"] for r in out if not r["is_reference"]) == ["a", "c"]


@pytest.mark.parametrize("unit", [1e-3, 1e-7, 1e6])
def test_fits_do_not_depend_on_the_unit(spark, unit):
    rows = [(20.0 + i % 17, float((i * 7) % 5 < 2 + (i % 17 > 8)), float(1 + (i * 13) % 29)) for i in range(120)]
    df = spark.createDataFrame(rows, "x double, y double, time double").withColumn("scaled", F.col("x") * unit)
    specs = [ModelSpec(c, [Term(c)]) for c in ("x", "scaled")]
    frame, designs, width = build_model_frame(df, specs, {"y": F.col("y")}, True, ["y"])
    logistic = {r["term"]: r for r in tidy_rows(designs, fit_logistic(frame, designs, width), ci="profile", references=False)}
    frame, designs, width = build_model_frame(df, specs, {"time": F.col("time"), "event": F.col("y")}, False, ["time", "event"])
    cox = {r["term"]: r for r in tidy_rows(designs, fit_cox(frame, designs, width))}
    for fits in (logistic, cox):
        assert fits["x"]["status"] == fits["scaled"]["status"] == "ok"
        assert fits["scaled"]["p_value"] == pytest.approx(fits["x"]["p_value"], rel=1e-4)
        assert fits["scaled"]["beta"] * unit == pytest.approx(fits["x"]["beta"], rel=1e-4)
    assert (logistic["scaled"]["ci_high"] is None) == (unit == 1e-7)


def profile_bound(x, y, side):
    """End of the slope's interval by bisection, the intercept fitted anew at every point; None if there is none."""

    def deviance(slope):
        a = 0.0
        for _ in range(200):
            p = 1 / (1 + np.exp(-np.clip(a + slope * x, -700, 700)))
            step = (y - p).sum() / max((p * (1 - p)).sum(), 1e-12)
            a += np.clip(step, -1, 1)
            if abs(step) < 1e-12:
                break
        eta = a + slope * x
        return 2 * (np.logaddexp(0, eta) - y * eta).sum()

    slopes = np.linspace(-20, 20, 401) / x.std()
    best = slopes[np.argmin([deviance(s) for s in slopes])]
    low, high = best - 0.1 / x.std(), best + 0.1 / x.std()
    for _ in range(80):
        third = (high - low) / 3
        low, high = (low, high - third) if deviance(low + third) < deviance(high - third) else (low + third, high)
    inner, target = low, deviance(low) + 3.841458820694124
    outer = inner + side / x.std()
    while deviance(outer) < target:
        outer = inner + 2 * (outer - inner)
        if abs(outer) * x.std() > 1e3:
            return None
    for _ in range(80):
        middle = (inner + outer) / 2
        inner, outer = (middle, outer) if deviance(middle) < target else (inner, middle)
    return inner


def test_every_profile_bound_of_skewed_predictors_is_found(spark):
    draw = np.random.default_rng(12)
    samples = []
    for _ in range(24):
        x = np.exp(draw.normal(0, 1.8, 40))
        y = (draw.random(40) < 1 / (1 + np.exp(1.5 - 0.2 * np.minimum(x, 20)))).astype(float)
        if 2 < y.sum() < 38:
            samples.append((x, y))
    rows = [[None] * len(samples) for _ in range(40 * len(samples))]
    outcome = []
    for i, (x, y) in enumerate(samples):
        for k in range(40):
            rows[i * 40 + k][i] = float(x[k])
            outcome.append(float(y[k]))
    names = [f"x{i}" for i in range(len(samples))]
    df = spark.createDataFrame([(*r, y) for r, y in zip(rows, outcome)], ", ".join([*(f"{n} double" for n in names), "y double"]))
    frame, designs, width = build_model_frame(df, [ModelSpec(n, [Term(n)]) for n in names], {"y": F.col("y")}, True, ["y"])
    fits = fit_logistic(frame, designs, width)
    tested = 0
    for name, (x, y) in zip(names, samples):
        if fits[name]["status"] == "ok":
            for side, column in ((-1, "ci_low"), (1, "ci_high")):
                wanted, found = profile_bound(x, y, side), fits[name][column][1]
                assert np.isnan(found) if wanted is None else found == pytest.approx(wanted, rel=1e-4, abs=1e-6), (name, side)
                tested += wanted is not None
    assert tested > 30


def test_models_share_one_stored_row_per_patient(spark):
    rows = [(float(i), float(i % 7) if i % 3 else None, float(i % 2), float(i % 5 == 0)) for i in range(60)]
    df = spark.createDataFrame(rows, "a double, b double, y double, z double")
    specs = [ModelSpec("a", [Term("a")]), ModelSpec("b", [Term("b")]), ModelSpec("both", [Term("a"), Term("b")], outcome="z")]
    frame, _, _ = build_model_frame(df, specs, {"y": F.col("y")}, True, ["y"])
    assert {r.model_id: (r.n, r.e) for r in frame.groupBy("model_id").agg(F.count("*").alias("n"), F.sum("y").alias("e")).collect()} == {
        "a": (60, 30.0), "b": (40, 20.0), "both": (40, 8.0)
    }
    stored = [line for line in frame._jdf.queryExecution().optimizedPlan().toString().splitlines() if "LogicalRDD" in line and "r_y" in line]
    assert len(stored) == 1


def test_equal_rows_are_fitted_as_one(spark):
    rows = [("abc"[i % 3], float(i % 5), float(i % 7 < 3), float(1 + i % 4)) for i in range(420)] * 2
    df = spark.createDataFrame(rows, "g string, x double, y double, time double")
    specs = [ModelSpec("one", [Term("g", True)]), ModelSpec("two", [Term("g", True), Term("x")])]
    for response, intercept, fit, most in (
        ({"y": F.col("y")}, True, fit_logistic, 6 + 30), ({"time": F.col("time"), "event": F.col("y")}, False, fit_cox, 24 + 120)
    ):
        frame, designs, width = build_model_frame(df, specs, response, intercept, list(response))
        combined = combine_equal_rows(frame)
        assert combined.count() == most < frame.count()
        wanted, found = (tidy_rows(designs, fit(f, designs, width), ci="profile" if intercept else "wald") for f in (frame, combined))
        assert [r["status"] for r in found] == ["ok"] * len(wanted)
        for a, b in zip(wanted, found):
            assert b == {k: pytest.approx(v, rel=1e-6, abs=1e-9) if isinstance(v, float) else v for k, v in a.items()}


def test_models_of_thirds_read_each_combination_once(spark, monkeypatch):
    draw = np.random.default_rng(5)
    pick = lambda *levels: [str(v) for v in draw.choice(levels, 600)]
    columns = {name: pick("Low", "Medium", "High") for name in models.TERTILE_SCREEN}
    columns |= {"sex": pick("Female", "Male"), "race": pick("White", "Other"), "ch_status": pick("CH", "No CH")}
    columns |= {n: draw.integers(low, high, 600).astype(float).tolist() for n, low, high in (
        ("age_at_diagnosis_num", 40, 80), ("os_months", 1, 9), ("os_event", 0, 2), ("ch", 0, 2)
    )}
    data = spark.createDataFrame(list(zip(*columns.values())), list(columns))
    monkeypatch.setattr(models, "with_tertiles", lambda features: data)
    read = []
    for name in ("fit_cox", "fit_logistic"):
        fit = getattr(models, name)
        monkeypatch.setattr(models, name, lambda frame, *rest, fit=fit: read.append(frame) or fit(frame, *rest))
    found = models.tertile_models(spark, "unread").collect()
    assert {(r.status, r.n) for r in found} == {("ok", 600)}
    for frame, model, most in zip(read, ("cox_smi", "logistic_v_s_ratio"), (8 * 2 * 3, 2 * 3)):
        rows = frame.where(F.col("model_id") == model)
        assert rows.count() <= most and rows.agg(F.sum("cases")).first()[0] == 600
