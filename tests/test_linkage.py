"""Linkage steps keep what they shuffle and hold small."""

import datetime as dt
import shutil

from cohortline.plans import features, linkage
from cohortline.sources.extracts import SCHEMAS


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_readings_are_shuffled_once_per_measure(spark):
    at = lambda day, hour=0: dt.datetime(2020, 1, day, hour)
    rows = [
        (1, at(3), 60.0, "in", 150.0, "lbs", 1), (1, at(9, 8), 61.0, "in", None, None, 3), (1, at(9, 7), 62.0, "in", 151.0, "lbs", 4),
        (1, at(12), 63.0, "in", 152.0, "lbs", 2), (2, at(20), 70.0, "in", 170.0, "lbs", 6), (2, at(15), 71.0, "in", 171.0, "lbs", 7),
        (3, at(2), 80.0, "in", 180.0, "lbs", 9), (3, at(1), 81.0, "in", 181.0, "lbs", 10), (4, at(1), 90.0, "in", 190.0, "lbs", 11),
    ]
    vitals = spark.createDataFrame(
        rows, "mrn long, vitals_dtm timestamp_ntz, vitals_value_height double, vitals_units_in string, "
        "vitals_value_weight double, vitals_units_lbs string, row_no long"
    )
    slices = spark.createDataFrame([(1, dt.date(2020, 1, 10)), (2, dt.date(2020, 1, 10))], "mrn long, scan_date date")
    chosen = linkage.choose_vitals_at_scan(vitals, spark.createDataFrame([(1,), (1,), (2,), (3,)], "mrn long"), slices)
    assert _plan(chosen).count("Exchange hashpartitioning(mrn") == 2
    assert {(r.mrn, r.height, r.weight, r.height_days_before, r.weight_days_after) for r in chosen.collect()} == {
        (1, 61.0, 151.0, 1, None), (2, 71.0, 171.0, None, 5), (3, 80.0, 180.0, None, None),
    }


def test_reached_patients_are_counted_without_joins(spark):
    ids = lambda *found: spark.createDataFrame([(i,) for i in found], "mrn long")
    found = linkage.count_reached(ids(1, 2, 3), {"a": ids(1, 1, 2, 9, None), "b": ids(2, 3)})
    assert "Join" not in _plan(found)
    assert dict(map(tuple, found.collect())) == {"study": 3, "a": 2, "b": 2, "all": 1}


def test_analysis_rows_are_not_shuffled_again_for_their_profile(spark, tmp_path, monkeypatch):
    # Three invented patients: one with CH, one whose sample was never called, one without CH.
    calls = [("B1", "CH", "TET2"), ("B1", "CH", "TP53"), ("B3", "No CH", None)]
    tables = {
        "manifest": [{"mrn": i, "study_id": "Lymphoma_1", "source_sample_id": f"B{i}", "dna_aliquot_number_1_lv_id": f"L{i}"} for i in (1, 2, 3)],
        "ch_calls": [{"source_sample_id": s, "called_on": dt.datetime(2025, 1, 1), "ch_status": c, "gene": g, "row_no": n} for n, (s, c, g) in enumerate(calls)],
        "vital_status": [
            {"mrn": 1, "extract_dt": dt.datetime(2024, month, 1), "vital_status": status, "cause_of_death_1": "text"}
            for month, status in ((3, "ALIVE"), (9, "DEAD"))
        ],
    }
    for name in features.ANALYSIS_INPUTS:
        rows = [tuple(row.get(c) for c in SCHEMAS[name].names) for row in tables.get(name, [])]
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    plans, persisted = {}, features.Features._persisted

    def noted(self, name, build):
        def planned():
            table = build()
            plans[name] = _plan(table)
            return table

        return persisted(self, name, planned)

    monkeypatch.setattr(features.Features, "_persisted", noted)
    built = features.Features(spark, str(tmp_path))
    found = {(r.mrn, r.ch_status, r.n_calls, r.os_event) for r in built.analysis.collect()}
    assert found == {(1, "CH", 2, 1), (3, "No CH", None, None)}
    assert {(r.mrn, r.ch_status) for r in built.body.collect()} == {(1, "CH"), (2, None), (3, "No CH")}
    assert "hashpartitioning" not in plans["analysis_table"]
    assert "cause_of_death" not in plans["body_features"]


def test_scan_dates_are_those_of_the_latest_slices(spark):
    names = ["1.3.22.2009.L3", "1.3.21.2010.L3", "1.L3", "2.L3", "2.L3_mid", "3.1.5.2011.L3", "3.1.5.2011.L3_mid", "L3", None]
    rows = [tuple({"slice_name": s, "muscle_cm2": float(n), "row_no": n}.get(c) for c in SCHEMAS["body_comp"].names) for n, s in enumerate(names)]
    slices = spark.createDataFrame(rows, SCHEMAS["body_comp"])
    dates = {(r.mrn, r.scan_date) for r in linkage.latest_scan_dates(slices).collect()}
    assert dates == {(r.mrn, r.scan_date) for r in linkage.latest_slice(slices).collect()}
    assert dates == {(1, dt.date(2010, 3, 21)), (2, None), (3, dt.date(2011, 1, 5))}
