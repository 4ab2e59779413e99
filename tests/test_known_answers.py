"""Known answers worked out by hand or with independent arithmetic."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortline.functions.dates import elapsed_months
from cohortline.functions.measures import (
    BMI_FOUR_EDGES, BMI_FOUR_LABELS, band, bmi, bsa_du_bois, height_cm, height_m, weight_kg,
)
from cohortline.functions.text import sentence_case, slice_scan_date
from cohortline.operators.packing import FAMILY_SEPARATOR, SAMPLE_SEPARATOR, explode_packed, two_way_split
from cohortline.operators.quantiles import counted_values, quantiles_type2, quantiles_type7
from cohortline.operators.survival import kaplan_meier, log_rank, median_survival
from cohortline.plans.features import add_body_features, scale_long, tertiles
from cohortline.plans.screening import nearest_reading


def test_sentence_case_and_slice_date(spark):
    df = spark.createDataFrame([("LARGE B-CELL NOS", "1001.3.7.2019.tag"), ("x", "1001.13.7.2019"), ("", "77.2.30.2020.a.b")], "t string, s string")
    got = df.select(sentence_case(F.col("t")).alias("t"), slice_scan_date(F.col("s")).alias("d")).collect()
    assert got[0]["t"] == "Large b-cell nos" and got[0]["d"] == dt.date(2019, 3, 7)
    assert got[1]["d"] is None  # month 13
    assert got[2]["t"] == "" and got[2]["d"] is None  # 30 February


def test_elapsed_months(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(elapsed_months(F.col("a"), F.col("b"))).first()[0] == pytest.approx(12.024641, abs=1e-6)


def test_body_measures(spark):
    df = spark.createDataFrame([(176.4, 70.0)], "lb double, inch double")
    kg, m = weight_kg(F.col("lb")), height_m(F.col("inch"))
    r = df.select(kg.alias("kg"), m.alias("m"), bmi(kg, m).alias("bmi"), bsa_du_bois(height_cm(F.col("inch")), kg).alias("bsa")).first()
    assert r["kg"] == pytest.approx(80.0)
    assert r["m"] == pytest.approx(1.778004, abs=1e-6)
    assert r["bmi"] == pytest.approx(25.306072, abs=1e-6)
    assert r["bsa"] == pytest.approx(1.978701, abs=1e-6)


def test_bmi_bands_left_closed(spark):
    df = spark.createDataFrame([(18.5,), (25.0,), (30.0,), (18.49,), (None,)], "b double")
    got = [r[0] for r in df.select(band(F.col("b"), BMI_FOUR_EDGES, BMI_FOUR_LABELS)).collect()]
    assert got == ["Healthy", "Overweight", "Obese", "Underweight", None]


def test_body_composition_features(spark):
    rows = [
        ("a", "Male", 150.0, 35.0, 24.9, 40.0, 100.0, 10.0, 70.0),
        ("b", "Female", 150.0, 35.0, 25.0, 40.0, 0.0, 10.0, 70.0),
    ]
    df = spark.createDataFrame(rows, "dna_aliquot_number_1_lv_id string, sex string, muscle_cm2 double, muscle_hu double, bmi double, vat_cm2 double, sat_cm2 double, imat_cm2 double, height double")
    out = add_body_features(df.withColumn("height_m", height_m(F.col("height")))).orderBy("dna_aliquot_number_1_lv_id").collect()
    assert out[0]["smi"] == pytest.approx(47.448885, abs=1e-6)
    assert out[0]["sarcopenia"] == "Sarcopenia" and out[1]["sarcopenia"] == "≥ cutoff"
    assert out[0]["myosteatosis"] == "Myosteatosis" and out[1]["myosteatosis"] == "No myosteatosis"
    assert out[0]["v_s_ratio"] == pytest.approx(0.4) and out[0]["visceral_obesity"] == "Not viscerally obese"
    assert out[1]["v_s_ratio"] is None and out[1]["visceral_obesity"] is None
    shares = [out[0][c] for c in ("muscle_proportion", "vat_proportion", "sat_proportion", "imat_proportion")]
    assert sum(shares) == pytest.approx(1.0)


def test_explode_packed_ids(spark):
    df = spark.createDataFrame([("a; b or c",)], "x string")
    full = [r["p"] for r in explode_packed(df, "x", [SAMPLE_SEPARATOR, FAMILY_SEPARATOR], "p", "pos").orderBy("pos").collect()]
    assert full == ["a", "b", "c"]
    two = df.select(F.posexplode(two_way_split(F.col("x")))).orderBy("pos").collect()
    assert [r["col"] for r in two] == ["a", "b; c"]


def test_tertiles_and_sd_scaling(spark):
    df = spark.createDataFrame([("1", 1.0), ("2", 2.0), ("3", 3.0), ("4", 4.0), ("5", None)], "dna_aliquot_number_1_lv_id string, smi double")
    t = {r["dna_aliquot_number_1_lv_id"]: r["tertile"] for r in tertiles(df, ("smi",)).collect()}
    assert t == {"1": "Low", "2": "Low", "3": "Medium", "4": "High", "5": None}
    s = spark.createDataFrame([("a", 2.0), ("b", 4.0), ("c", 6.0)], "dna_aliquot_number_1_lv_id string, smi double")
    got = {r["dna_aliquot_number_1_lv_id"]: r["scaled"] for r in scale_long(s, ("smi",)).collect()}
    assert got == pytest.approx({"a": 1.0, "b": 2.0, "c": 3.0})


def test_quartiles_type2_and_type7(spark):
    df = spark.createDataFrame([("v", float(x)) for x in (1, 2, 3, 4)], "k string, value double")
    counted = counted_values(df, ["k"])
    sizes = spark.createDataFrame([("v", 4)], "k string, n long")
    q2 = {r["p"]: r["q"] for r in quantiles_type2(counted, sizes, ["k"], [0.25, 0.5, 0.75]).collect()}
    q7 = {r["p"]: r["q"] for r in quantiles_type7(counted, sizes, ["k"], [0.25, 0.5, 0.75]).collect()}
    assert q2 == pytest.approx({0.25: 1.5, 0.5: 2.5, 0.75: 3.5})
    assert q7 == pytest.approx({0.25: 1.75, 0.5: 2.5, 0.75: 3.25})


def _readings(spark, offsets, anchor=dt.datetime(2020, 6, 1)):
    rows = []
    for i, off in enumerate(offsets):
        rows.append((1, anchor, anchor + dt.timedelta(days=off), 70.0 + i, "in", i + 1))
    return spark.createDataFrame(rows, "mrn long, treatment_start_dt timestamp_ntz, vitals_dtm timestamp_ntz, vitals_value_height double, vitals_units_in string, row_no long")


@pytest.mark.parametrize(
    "offsets,want",
    [([-30, -5, 1], -5), ([0, 7, 8], 0), ([2, 9], 2), ([8], 8), ([-3, -3], -3)],
)
def test_nearest_before_else_after(spark, offsets, want):
    df = _readings(spark, offsets)
    r = nearest_reading(df, "mrn", "vitals_value_height", "vitals_units_in", F.col("treatment_start_dt"), "height").first()
    gap = r["height_gap_before"] if r["height_gap_before"] is not None else -r["height_gap_after"]
    assert -gap == want
    if offsets == [-3, -3]:
        assert r["row_no"] == 1


def test_nearest_with_null_anchor_takes_lowest_row(spark):
    df = _readings(spark, [5, -2, 3]).withColumn("treatment_start_dt", F.lit(None).cast("timestamp_ntz"))
    r = nearest_reading(df, "mrn", "vitals_value_height", "vitals_units_in", F.col("treatment_start_dt"), "height").first()
    assert r["row_no"] == 1 and r["height_gap_before"] is None and r["height_gap_after"] is None


# Remission times (weeks) of the 6-MP trial of Freireich et al. (1963); '+' is censored.
TREATED = "6 6 6 6+ 7 9+ 10 10+ 11+ 13 16 17+ 19+ 20+ 22 23 25+ 32+ 32+ 34+ 35+".split()
CONTROL = "1 1 2 2 3 4 4 5 5 8 8 8 8 11 11 12 12 15 17 22 23".split()


@pytest.fixture(scope="module")
def remission(spark):
    rows = [("treated", float(s.rstrip("+")), 0 if s.endswith("+") else 1, 0.0) for s in TREATED]
    rows += [("control", float(s), 1, 1.0) for s in CONTROL]
    return spark.createDataFrame(rows, "g string, time double, event int, x double")


def test_kaplan_meier(remission):
    curve = {(r["group"], r["time"]): r for r in kaplan_meier(remission, "g", "time", "event").collect()}
    want = {6: (21, 0.857143), 7: (17, 0.806723), 10: (15, 0.752941), 13: (12, 0.690196), 16: (11, 0.627451), 22: (7, 0.537815), 23: (6, 0.448179)}
    for t, (n, s) in want.items():
        r = curve[("treated", float(t))]
        assert r["n_risk"] == n and r["survival"] == pytest.approx(s, abs=1e-6)
    assert curve[("control", 23.0)]["survival"] == 0.0


def test_log_rank(remission):
    r = log_rank(remission, "g", "time", "event", "arm").first()
    assert r["statistic"] == pytest.approx(16.792941, abs=1e-5)
    assert r["df"] == 1.0 and r["p_value"] == pytest.approx(4.1688e-05, rel=1e-3)


@pytest.mark.parametrize(
    "packed,full,two",
    [
        ("a or b; c", ["a", "b", "c"], ["a", "b; c"]),
        ("a", ["a"], ["a"]),
        ("a; b; c or d", ["a", "b", "c", "d"], ["a", "b; c; d"]),
        ("a;  or b", ["a", "b"], ["a", "; b"]),
    ],
)
def test_split_rules_on_odd_packings(spark, packed, full, two):
    df = spark.createDataFrame([(packed,)], "x string")
    got_full = [r["p"] for r in explode_packed(df, "x", [SAMPLE_SEPARATOR, FAMILY_SEPARATOR], "p", "pos").orderBy("pos").collect()]
    got_two = [r["col"] for r in df.select(F.posexplode(two_way_split(F.col("x")))).orderBy("pos").collect()]
    assert got_full == full and got_two == two


def test_median_where_the_curve_is_exactly_one_half(spark):
    # 12 patients: after the sixth event at 4 the curve is one half, and the next event is at 14.
    rows = [("g", t, 1) for t in (1.0, 1.0, 2.0, 3.0, 4.0, 4.0, 14.0, 15.0, 16.0, 17.0, 18.0, 19.0)]
    curves = kaplan_meier(spark.createDataFrame(rows, "g string, time double, event int"), "g", "time", "event")
    assert median_survival(curves).first()["median_months"] == 9.0


def test_rank_sum_with_many_ties(spark):
    from cohortline.operators.hypothesis import rank_sum_tests

    rows = spark.range(4_400_000).selectExpr("'v' AS variable", "if(id % 2 = 0, 'a', 'b') AS `group`", "if(id < 10, 2.0D, 1.0D) AS value")
    assert rank_sum_tests(rows, "a", "b").first()["p_value"] == pytest.approx(1.0, abs=1e-6)


def test_repeated_headers_stay_apart():
    from cohortline.functions.text import unique_snake_case

    assert unique_snake_case(["a", "a", "a_2"]) == ["a", "a_2", "a_2_2"]


def test_outputs_of_folders_with_one_name_stay_apart():
    from cohortline.session import source_tag

    assert source_tag("/a/extracts") != source_tag("/b/extracts") == source_tag("/b/extracts/")
