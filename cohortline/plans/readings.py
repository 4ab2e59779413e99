"""Height and weight readings: in metric units, and nearest to the registry's treatment date."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.measures import BMI_FOUR_EDGES, BMI_FOUR_LABELS, IN_PER_M, LB_PER_KG, band, bmi, height_m, weight_kg
from cohortline.plans.screening import PRETREATMENT_BODY_SIZE_SQL, QUALIFYING_TUMOURS_SQL, choose_pretreatment_body_size, nearest_reading, select_qualifying_tumours
from cohortline.session import source_tag, stable_folder
from cohortline.sources.extracts import read_extract
from cohortline.sources.snapshots import write_dated_snapshot

#: Units of each measure and how many of them make a metre or a kilogram; the first is meant where a label is missing.
UNITS = {"height": {"in": IN_PER_M, "inches": IN_PER_M, "cm": 100.0}, "weight": {"lb": LB_PER_KG, "lbs": LB_PER_KG, "kg": 1.0}}

# The same results stated as SQL (DuckDB dialect, tables as views under their names).
METRIC_READINGS_SQL = r"""
WITH d AS (SELECT * EXCLUDE (row_no), min(row_no) AS row_no FROM vitals GROUP BY ALL),
r AS (
  SELECT row_no, 'height' AS measure, mrn, vitals_dtm, vitals_value_height AS raw, coalesce(vitals_units_in, '') AS label FROM d
  UNION ALL SELECT row_no, 'weight', mrn, vitals_dtm, vitals_value_weight, coalesce(vitals_units_lbs, '') FROM d),
u AS (SELECT *, lower(regexp_replace(label, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS unit FROM r WHERE raw > 0 AND isfinite(raw)),
v AS (
  SELECT *, CASE WHEN measure = 'height' AND unit IN ('', 'in', 'inches') THEN raw / 39.37 WHEN measure = 'height' AND unit = 'cm' THEN raw / 100
                 WHEN measure = 'weight' AND unit IN ('', 'lb', 'lbs') THEN raw / 2.205 WHEN measure = 'weight' AND unit = 'kg' THEN raw END AS value
  FROM u)
SELECT row_no, measure, mrn, vitals_dtm, value FROM v WHERE value IS NOT NULL
"""


def _nearest_sql(value: str) -> str:
    return f"""
  SELECT t.tumor_id, v.{value} AS value, date_diff('day', CAST(v.vitals_dtm AS DATE), CAST(t.first_treatment_dt AS DATE)) AS days
  FROM t JOIN vitals v ON v.mrn = t.mrn WHERE v.{value} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t.tumor_id ORDER BY days < 0, abs(days), v.row_no) = 1"""


REGISTRY_ANCHORED_SQL = f"""
WITH t AS ({QUALIFYING_TUMOURS_SQL}), p AS ({PRETREATMENT_BODY_SIZE_SQL}),
h AS ({_nearest_sql("vitals_value_height")}),
w AS ({_nearest_sql("vitals_value_weight")}),
b AS (
  SELECT t.tumor_id, t.mrn, h.value AS height, h.days AS height_days, w.value AS weight, w.days AS weight_days,
         CASE WHEN h.value <> 0 THEN (w.value / 2.205) / ((h.value / 39.37) * (h.value / 39.37)) END AS bmi
  FROM t LEFT JOIN h USING (tumor_id) LEFT JOIN w USING (tumor_id)),
c AS (
  SELECT b.*, CASE WHEN bmi IS NULL THEN NULL WHEN bmi < 18.5 THEN 'Underweight' WHEN bmi < 25 THEN 'Healthy'
                   WHEN bmi < 30 THEN 'Overweight' ELSE 'Obese' END AS bmi_cat
  FROM b)
SELECT c.*, p.bmi_cat AS vitals_bmi_cat, c.bmi_cat IS DISTINCT FROM p.bmi_cat AS class_changed FROM c LEFT JOIN p ON p.mrn = c.mrn
"""


def metric_readings(vitals: DataFrame) -> DataFrame:
    """All height and weight readings with ``value`` in metres or kilograms, by their own unit labels.

    Rows that repeat but for ``row_no`` count once, with the lowest. ``value``
    is null where the label names no known unit, or ``raw_value`` isn't finite
    and above zero.
    """
    columns = [c for c in vitals.columns if c != "row_no"]
    rows = vitals.groupBy(*columns).agg(F.min("row_no").alias("row_no"))
    measures = F.array(*(
        F.struct(F.lit(measure).alias("measure"), F.col(value).alias("raw_value"), F.col(unit).alias("raw_unit"))
        for measure, value, unit in (("height", "vitals_value_height", "vitals_units_in"), ("weight", "vitals_value_weight", "vitals_units_lbs"))
    ))
    rows = rows.select("row_no", "mrn", "vitals_dtm", F.inline(measures)).where(F.col("raw_value").isNotNull())
    label = F.lower(F.regexp_replace(F.coalesce("raw_unit", F.lit("")), r"(?U)^\s+|\s+$", ""))
    per_unit = F.lit(None).cast("double")
    for measure, units in UNITS.items():
        for unit, number in [("", next(iter(units.values()))), *units.items()]:
            per_unit = F.when((F.col("measure") == measure) & (label == unit), F.lit(number)).otherwise(per_unit)
    usable = (F.col("raw_value") > 0) & (F.col("raw_value") < float("inf"))
    return rows.withColumn("value", F.when(usable, F.col("raw_value") / per_unit))


def clean_body_size_readings(spark: SparkSession, base: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """Readings in metric units; those that can't be used stay in the run date's snapshot, with raw value and label."""
    folder = stable_folder(spark, source_tag(base), "body_size_readings")
    readings = metric_readings(read_extract(spark, base, "vitals")).withColumn("quarantined", F.col("value").isNull())
    kept = write_dated_snapshot(readings, folder, run_date).where(~F.col("quarantined"))
    return kept.select("row_no", "measure", "mrn", "vitals_dtm", "value")


def anchor_body_size(tumours: DataFrame, vitals: DataFrame) -> DataFrame:
    """Per tumour, height and weight nearest before its first treatment, else after, and how its BMI class compares.

    ``vitals_bmi_cat`` is the class found with the treatment start that the
    readings themselves carry.
    """
    tumours = tumours.select("tumor_id", "mrn", "first_treatment_dt")
    readings = vitals.join(tumours, "mrn")
    out = tumours.select("tumor_id", "mrn")
    for name, value, unit in (("height", "vitals_value_height", "vitals_units_in"), ("weight", "vitals_value_weight", "vitals_units_lbs")):
        nearest = nearest_reading(readings, "tumor_id", value, unit, F.col("first_treatment_dt"), name, whole_days=True)
        days = F.coalesce(f"{name}_gap_before", -F.col(f"{name}_gap_after")).alias(f"{name}_days")
        out = out.join(nearest.select("tumor_id", name, days), "tumor_id", "left")
    out = out.withColumn("bmi", bmi(weight_kg(F.col("weight")), height_m(F.col("height"))))
    out = out.withColumn("bmi_cat", band(F.col("bmi"), BMI_FOUR_EDGES, BMI_FOUR_LABELS))
    own = choose_pretreatment_body_size(vitals).select("mrn", F.col("bmi_cat").alias("vitals_bmi_cat"))
    return out.join(own, "mrn", "left").select(
        "tumor_id", "mrn", "height", "height_days", "weight", "weight_days", "bmi", "bmi_cat", "vitals_bmi_cat",
        (~F.col("bmi_cat").eqNullSafe(F.col("vitals_bmi_cat"))).alias("class_changed"),
    )


def registry_anchored_body_size(spark: SparkSession, base: str) -> DataFrame:
    """Height, weight and BMI nearest to the registry's first treatment date, for every qualifying tumour."""
    return anchor_body_size(select_qualifying_tumours(read_extract(spark, base, "registry")), read_extract(spark, base, "vitals"))
