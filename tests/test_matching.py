"""Substring matching of patients, and approximate figures against exact ones."""

from pyspark.sql import functions as F

from cohortline.plans.audit import approx_patients_per_description, approx_quantiles
from cohortline.plans.features import approx_tertile_cuts
from cohortline.plans.linkage import substring_matches


def test_ids_inside_longer_numbers_are_matched(spark):
    readings = spark.createDataFrame([(112345678, 3), (12345678, 2), (1234567, 1), (87654321, 5), (None, 9), (123456789, 4)], "mrn long, rows long")
    ids = spark.createDataFrame([("12345678",), ("7654",)], "id string")
    assert sorted(tuple(r) for r in substring_matches(readings, ids).select("mrn", "rows").collect()) == [
        (12345678, 2), (87654321, 5), (112345678, 3), (123456789, 4)
    ]


def test_approximate_figures_are_near_the_exact_ones(spark):
    rows = spark.range(20_000).select(
        F.col("id").alias("mrn"), (F.col("id") / 100).alias("vitals_value_height"), F.when(F.col("id") < 10, 2.0 * F.col("id")).alias("vitals_value_weight"),
        F.when(F.col("id") % 2 == 0, "PET").alias("charge_service_desc"), F.col("id").cast("string").alias("dna_aliquot_number_1_lv_id"),
    )
    for row in approx_quantiles(rows).collect():
        assert row.n == (20_000 if row.measure == "height" else 10)
    [found] = approx_patients_per_description(rows.union(rows)).collect()
    assert (found.charge_service_desc, found.scans) == ("PET", 20_000) and abs(found.patients - 10_000) < 600
    [cuts] = approx_tertile_cuts(rows, ("vitals_value_height",)).collect()
    assert cuts.n == 20_000 and abs(cuts.cut_low - 66.67) < 0.2 and abs(cuts.cut_high - 133.33) < 0.2
