"""Height and weight readings in metric units, on small made-up rows."""

import datetime as dt

import pytest

from cohortline.plans.readings import metric_readings

VITALS = "mrn long, vitals_dtm timestamp_ntz, vitals_value_height double, vitals_units_in string, vitals_value_weight double, vitals_units_lbs string, row_no long"


def test_readings_follow_their_own_labels(spark):
    day = dt.datetime(2020, 1, 2)
    rows = [
        (1, day, 39.37, None, 2.205, " LBS\u00a0", 2), (1, day, 39.37, None, 2.205, " LBS\u00a0", 1), (1, day, 180.0, "\tCm", 70.0, "kg", 3),
        (2, day, 70.0, "feet", float("nan"), "lb", 4), (2, day, -1.0, "in", float("inf"), "", 5), (3, None, None, "in", 0.0, "kg", 6),
    ]
    found = {(r.row_no, r.measure): r.value for r in metric_readings(spark.createDataFrame(rows, VITALS)).collect()}
    used = {k: v for k, v in found.items() if v is not None}
    assert used == pytest.approx({(1, "height"): 1.0, (1, "weight"): 1.0, (3, "height"): 1.8, (3, "weight"): 70.0})
    assert found.keys() - used.keys() == {(4, "height"), (4, "weight"), (5, "height"), (5, "weight"), (6, "weight")}
