"""Declared schemas are enforced when extracts are read."""

import tempfile

import pytest
from pyspark.sql import functions as F

from cohortline.sources.extracts import SchemaMismatch, read_extract


def test_changed_type_fails_the_read(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="extracts-")
    good = read_extract(spark, sf0001, "scan_types")
    good.withColumn("ideal_cohort_pet_ct_only", F.col("ideal_cohort_pet_ct_only").cast("string")).write.parquet(
        f"{folder}/scan_types.parquet"
    )
    with pytest.raises(SchemaMismatch):
        read_extract(spark, folder, "scan_types")


def test_missing_column_fails_the_read(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="extracts-")
    read_extract(spark, sf0001, "scans").drop("row_no").write.parquet(f"{folder}/scans.parquet")
    with pytest.raises(SchemaMismatch):
        read_extract(spark, folder, "scans")


@pytest.mark.parametrize("deviating", [0, 2, 4])
def test_one_deviating_part_fails_the_read(spark, sf0001, deviating):
    folder = tempfile.mkdtemp(prefix="extracts-")
    good = read_extract(spark, sf0001, "scans").limit(40)
    for part in range(5):
        rows = good.drop("service_dt") if part == deviating else good
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/scans.parquet")
        if part == 1:
            assert deviating == 0 or read_extract(spark, folder, "scans").count() == 80
    with pytest.raises(SchemaMismatch):
        read_extract(spark, folder, "scans")
