"""Result and report tables on small hand-made inputs."""

import pytest
from pyspark.sql import functions as F

from cohortline.functions.variables import labels_of, set_labels, set_levels
from cohortline.operators.regression import ModelSpec, Term
from cohortline.operators.results import adjust_for_tests, model_cells, stack_sections
from cohortline.plans.characteristics import characteristics
from cohortline.plans.describe import profile_cohorts, screened_traits
from cohortline.plans.models import fit_cox_models, forest_rows, merge_side_by_side
from cohortline.plans.reporting import side_by_side

RESULT = "model_id string, term string, level string, is_reference boolean, hazard_ratio double, ci_low double, ci_high double, p_value double, status string, level_n long, level_events long"


@pytest.fixture(scope="module")
def survival(spark):
    """Made-up patients of three groups; one group has no events."""
    rows = [(float(i % 23 + 1), int(i % 3 == 0 and i % 5 != 4), "abc"[(i * 7) % 5 % 3], float(i % 11)) for i in range(90)]
    rows += [(5.0, 0, "d", 1.0), (None, 1, "a", 1.0), (3.0, 1, None, 2.0)]
    df = spark.createDataFrame(rows, "os_months double, os_event int, grp string, x double")
    return set_levels(set_labels(df, {"grp": "Group", "x": "Number"}), {"grp": ("b", "d")})


def test_counts_of_levels_sum_to_the_model(survival):
    results = fit_cox_models(survival, [ModelSpec("m", [Term("grp", True), Term("x")])])
    used = survival.dropna(subset=["os_months", "grp"])
    wanted = {r.grp: (r.n, r.e) for r in used.groupBy("grp").agg(F.count("*").alias("n"), F.sum("os_event").alias("e")).collect()}
    rows = results.collect()
    assert {r.level: (r.level_n, r.level_events) for r in rows if r.term == "grp"} == wanted
    assert [r.level for r in rows if r.term == "grp"] == ["b", "d", "a", "c"] and rows[0].is_reference
    number = next(r for r in rows if r.term == "x")
    assert (number.level_n, number.level_events) == (number.n, number.n_event) == (91, sum(e for _, e in wanted.values()))


def test_one_label_reaches_every_display_table(spark, survival):
    df = set_labels(survival.where("x > 0").join(survival.select("grp").distinct(), "grp"), {"grp": "Cohort group"})
    assert labels_of(df) == {"grp": "Cohort group", "x": "Number"}
    cells = model_cells(fit_cox_models(df, [ModelSpec("m", [Term("grp", True)])]), "hazard_ratio", labels_of(df))
    assert {r.label for r in cells.collect()} == {"Cohort group"}
    numbers = spark.createDataFrame(
        [("x", g, 3, 0, 2.0, 1.0, 3.0, 1.0, 3.0) for g in ("No CH", "CH", "Overall")],
        "variable string, group string, n long, n_missing long, median double, p25 double, p75 double, min double, max double",
    )
    classes = spark.createDataFrame([("grp", "CH", "a", 2, 50.0), ("grp", "CH", None, 0, None)], "variable string, group string, level string, n long, pct double")
    tests = spark.createDataFrame([("x", 0.5), ("grp", None)], "variable string, p_value double")
    table = {(r.variable, r.level): r for r in characteristics(numbers, classes, tests, labels_of(df)).collect()}
    assert table["grp", "a"].label == "Cohort group" and table["grp", "a"].ch == "2 (50.0%)"
    assert (table["x", None].label, table["x", None].overall, table["x", None].p_value) == ("Number", "2.0 (1.0, 3.0)", 0.5)


@pytest.fixture(scope="module")
def results(spark):
    return spark.createDataFrame([
        ("age", "age", None, False, 1.25, 1.0, 1.5, 0.04, "ok", 40, 9),
        ("sex", "sex", "F", True, None, None, None, None, "ok", 30, 5),
        ("sex", "sex", "M", False, 2.0, 0.5, 8.0, 0.0001, "ok", 10, 4),
        ("base_sex", "age", None, False, 1.5, 1.0, 2.0, 0.2, "ok", 38, 8),
        ("base_sex", "sex", "M", False, None, None, None, None, "not_converged", 9, 3),
    ], RESULT)


def test_display_cells(results):
    cells = {(r.model_id, r.term, r.level): (r.estimate, r.n_events, r.significant) for r in model_cells(results, "hazard_ratio", {}).collect()}
    assert cells["age", "age", None] == ("1.25 (1.00-1.50; p=0.040)", "40 (9)", True)
    assert cells["sex", "sex", "F"] == ("Reference", "30 (5)", None)
    assert cells["sex", "sex", "M"] == ("2.00 (0.50-8.00; p=<0.001)", "10 (4)", True)
    assert cells["base_sex", "sex", "M"][0] == "not_converged"


def test_unadjusted_beside_adjusted(results):
    cells = model_cells(results, "hazard_ratio", {"sex": "Sex"})
    table = {(r.term, r.level): tuple(r)[1:] for r in side_by_side(cells.where("model_id in ('age', 'sex')"), cells.where("model_id = 'base_sex'")).collect()}
    assert table == {
        ("age", None): ("age", None, "40 (9)", "1.25 (1.00-1.50; p=0.040)", None, None),
        ("sex", "F"): ("Sex", "F", "30 (5)", "Reference", None, None),
        ("sex", "M"): ("Sex", "M", "10 (4)", "2.00 (0.50-8.00; p=<0.001)", "9 (3)", "not_converged"),
    }


def test_models_are_merged_by_term_and_level(results):
    merged = merge_side_by_side(results, ("age", "sex", "base_sex")).collect()
    assert {(r.term, r.level): tuple(r)[2:] for r in merged} == {
        ("age", None): (1.25, None, 1.5), ("sex", "F"): (None, None, None), ("sex", "M"): (None, 2.0, None),
    }


def test_sections_keep_their_order_and_columns(spark):
    one, two = spark.createDataFrame([(1, "x")], "a int, b string"), spark.createDataFrame([(2,)], "a int")
    assert [tuple(r) for r in stack_sections([("Later", one), ("First", two)]).collect()] == [("Later", 1, 1, "x"), ("First", 2, 2, None)]


def test_forest_rows_hold_exposures_only(spark, results):
    logistic = spark.createDataFrame(
        [("ch_bmi_mva", "ch", "bmi", t, None, True, 1.1, 0.9, 1.3, 0.3, "ok") for t in ("(Intercept)", "bmi", "race")],
        "model_id string, outcome string, exposure string, term string, level string, adjusted boolean, odds_ratio double, ci_low double, ci_high double, p_value double, status string",
    )
    found = sorted((r.approach, r.model_id, r.outcome, r.exposure, r.level, r.estimate, r.status) for r in forest_rows(logistic, results).collect())
    assert found == [("cox", "base_sex", "os", "sex", "M", None, "not_converged"), ("logistic", "ch_bmi_mva", "ch", "bmi", None, 1.1, "ok")]


def test_feasibility_has_signed_gaps_and_traits(spark):
    cohort = spark.createDataFrame([(1, 10, "F", 60.0, 3, 90), (2, 20, "M", 50.0, 5, 10)], "mrn long, tumor_id long, sex string, age_at_diagnosis_num double, days_before_treatment int, scan int")
    masked = spark.createDataFrame([(10, 1, None, 150.0, None, None), (20, 2, 70.0, 160.0, 23.0, "x")], "tumor_id long, mrn long, height double, weight double, bmi double, bmi_cat string")
    body = spark.createDataFrame([(1, None, 4, 2, None), (2, 0, None, 1, None)], "mrn long, height_gap_before_days int, height_gap_after_days int, weight_gap_before_days int, weight_gap_after_days int")
    names = ["race_cr_src_desc_1", "ethnicity_src_desc", "stage_2018_seer_at_first_contact", "stage_tnm_clin_group_2018_cd", "stage_tnm_cs_mixed_group_desc", "drug_given_as_part_of_therapy_desc"]
    tumours = spark.createDataFrame([(10, 1, *["A"] * 6), (20, 2, *["B"] * 5, None)], ", ".join(["tumor_id long", "mrn long", *(f"{n} string" for n in names)]))
    rows = screened_traits(cohort, "scan", masked, tumours, body).withColumn("cohort", F.lit("petct"))
    assert {r.mrn: (r.days_from_scan, r.days_from_height, r.days_from_weight) for r in rows.collect()} == {1: (90, -4, 2), 2: (10, 0, 1)}
    table = profile_cohorts(rows, ("petct",)).collect()
    gaps = {r.variable: (r.n, r.min, r.max) for r in table if r.section == "continuous" and r.variable.startswith("days_from")}
    assert gaps == {"days_from_scan": (2, 10, 90), "days_from_height": (2, -4, 0), "days_from_weight": (2, 1, 2)}
    drugs = {r.level: r.n for r in table if r.variable == "drug_given_as_part_of_therapy_desc"}
    assert drugs == {"A": 1, None: 1} and {r.variable for r in table} >= set(names)


def test_corrected_p_values(spark):
    values = [0.01, 0.04, 0.04, 0.2, 0.9, None, 1.0]
    rows = [("a", p) for p in values] + [("b", 0.03), ("c", None)]
    found = adjust_for_tests(spark.createDataFrame(rows, "approach string, p_value double"), "approach").collect()
    known = [p for p in values if p is not None]
    for r in found:
        if r.p_value is None:
            assert (r.q_value, r.significant, r.significant_adjusted) == (None, None, None)
        else:
            own = known if r.approach == "a" else [0.03]
            assert r.q_value == pytest.approx(min(1, *(len(own) * p / sum(o <= p for o in own) for p in own if p >= r.p_value)))
            assert r.q_value >= r.p_value and r.significant == (r.p_value < 0.05) and r.significant_adjusted == (r.q_value < 0.05)
