"""Screening: from registry, biobank, vitals and imaging extracts to cohorts.

Qualifying tumours are diffuse large B-cell lymphomas of the registry. For
each such patient the job chooses the biobank collection to request, the
height and weight nearest before treatment start, and the latest PET/CT or
post-contrast CT scan on or before first treatment.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline.functions.dates import add_days, elapsed_days
from cohortline.functions.measures import (
    BMI_FOUR_EDGES,
    BMI_FOUR_LABELS,
    band,
    bmi,
    height_m,
    weight_kg,
)
from cohortline.functions.text import null_if_equal, sentence_case, string_columns
from cohortline.operators.packing import FAMILY_SEPARATOR, SAMPLE_SEPARATOR, pack_in_order
from cohortline.operators.selection import asc, first_per_key
from cohortline.session import bounded_broadcast, source_tag, stable_folder
from cohortline.sources.extracts import SCHEMAS, Extracts
from cohortline.sources.snapshots import write_dated_snapshot

# Registry values (after sentence case) that define a qualifying tumour.
QUALIFYING_SITE = "Lymphoma"
QUALIFYING_HISTOLOGY = "Malignant lymphoma large b-cell diffuse nos"
# Registry text meaning "not applicable" / "missing" after sentence case.
NOT_APPLICABLE = "Not appl"
MISSING = "Na"
# Days after first treatment that a biobank collection may still be used.
COLLECTION_GRACE_DAYS = 7

# The same results stated as SQL (DuckDB dialect, tables as views under their names).
QUALIFYING_TUMOURS_SQL = """
WITH c AS (
  SELECT DISTINCT tumor_id, mrn,
         upper(substr(primary_site_region_desc, 1, 1)) || lower(substr(primary_site_region_desc, 2)) AS primary_site_region_desc,
         upper(substr(histology_desc, 1, 1)) || lower(substr(histology_desc, 2)) AS histology_desc,
         upper(substr(surgery_radiation_seq_num, 1, 1)) || lower(substr(surgery_radiation_seq_num, 2)) AS surgery_radiation_seq_num,
         upper(substr(gender_src_desc, 1, 1)) || lower(substr(gender_src_desc, 2)) AS gender_src_desc,
         upper(substr(race_cr_src_desc_1, 1, 1)) || lower(substr(race_cr_src_desc_1, 2)) AS race_cr_src_desc_1,
         upper(substr(ethnicity_src_desc, 1, 1)) || lower(substr(ethnicity_src_desc, 2)) AS ethnicity_src_desc,
         upper(substr(stage_2018_seer_at_first_contact, 1, 1)) || lower(substr(stage_2018_seer_at_first_contact, 2)) AS stage_2018_seer_at_first_contact,
         upper(substr(stage_tnm_clin_group_2018_cd, 1, 1)) || lower(substr(stage_tnm_clin_group_2018_cd, 2)) AS stage_tnm_clin_group_2018_cd,
         upper(substr(stage_tnm_cs_mixed_group_desc, 1, 1)) || lower(substr(stage_tnm_cs_mixed_group_desc, 2)) AS stage_tnm_cs_mixed_group_desc,
         upper(substr(drug_given_as_part_of_therapy_desc, 1, 1)) || lower(substr(drug_given_as_part_of_therapy_desc, 2)) AS drug_given_as_part_of_therapy_desc,
         first_treatment_dt, age_at_diagnosis_num, survival_time_in_months
  FROM registry)
SELECT tumor_id, mrn,
       NULLIF(primary_site_region_desc, 'Na') AS primary_site_region_desc,
       NULLIF(histology_desc, 'Na') AS histology_desc,
       NULLIF(NULLIF(surgery_radiation_seq_num, 'Not appl'), 'Na') AS surgery_radiation_seq_num,
       NULLIF(gender_src_desc, 'Na') AS gender_src_desc,
       NULLIF(race_cr_src_desc_1, 'Na') AS race_cr_src_desc_1,
       NULLIF(ethnicity_src_desc, 'Na') AS ethnicity_src_desc,
       NULLIF(stage_2018_seer_at_first_contact, 'Na') AS stage_2018_seer_at_first_contact,
       NULLIF(stage_tnm_clin_group_2018_cd, 'Na') AS stage_tnm_clin_group_2018_cd,
       NULLIF(stage_tnm_cs_mixed_group_desc, 'Na') AS stage_tnm_cs_mixed_group_desc,
       NULLIF(drug_given_as_part_of_therapy_desc, 'Na') AS drug_given_as_part_of_therapy_desc,
       first_treatment_dt, age_at_diagnosis_num, survival_time_in_months
FROM c
WHERE primary_site_region_desc = 'Lymphoma'
  AND histology_desc = 'Malignant lymphoma large b-cell diffuse nos'
"""

PRETREATMENT_BODY_SIZE_SQL = """
WITH g AS (
  SELECT *, CAST(CAST(vitals_dtm AS DATE) AS TIMESTAMP) AS day_start,
    CASE WHEN CAST(CAST(vitals_dtm AS DATE) AS TIMESTAMP) <= treatment_start_dt
         THEN date_diff('microsecond', CAST(CAST(vitals_dtm AS DATE) AS TIMESTAMP), treatment_start_dt) / 86400000000.0 END AS gb,
    CASE WHEN CAST(CAST(vitals_dtm AS DATE) AS TIMESTAMP) > treatment_start_dt
         THEN date_diff('microsecond', treatment_start_dt, CAST(CAST(vitals_dtm AS DATE) AS TIMESTAMP)) / 86400000000.0 END AS ga
  FROM vitals),
h AS (
  SELECT mrn, treatment_start_dt, vitals_value_height AS height, vitals_units_in AS height_unit,
         CAST(vitals_dtm AS DATE) AS height_date, gb AS height_gap_before_days, ga AS height_gap_after_days
  FROM g WHERE vitals_value_height IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY mrn ORDER BY gb NULLS LAST, ga NULLS LAST, row_no) = 1),
w AS (
  SELECT mrn, treatment_start_dt, vitals_value_weight AS weight, vitals_units_lbs AS weight_unit,
         CAST(vitals_dtm AS DATE) AS weight_date, gb AS weight_gap_before_days, ga AS weight_gap_after_days
  FROM g WHERE vitals_value_weight IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY mrn ORDER BY gb NULLS LAST, ga NULLS LAST, row_no) = 1),
p AS (
  SELECT h.*, w.weight, w.weight_unit, w.weight_date, w.weight_gap_before_days, w.weight_gap_after_days,
         w.weight / 2.205 AS weight_kg, h.height / 39.37 AS height_m
  FROM h JOIN w ON h.mrn = w.mrn AND h.treatment_start_dt IS NOT DISTINCT FROM w.treatment_start_dt),
b AS (SELECT *, CASE WHEN height_m = 0 THEN NULL ELSE weight_kg / (height_m * height_m) END AS bmi FROM p)
SELECT *, CASE WHEN bmi IS NULL THEN NULL WHEN bmi < 18.5 THEN 'Underweight' WHEN bmi < 25 THEN 'Healthy'
               WHEN bmi < 30 THEN 'Overweight' ELSE 'Obese' END AS bmi_cat
FROM b
"""

GERMLINE_CHOICE_SQL = f"""
WITH spec AS (
  SELECT mrn, tissue_type, sample_family_id, sample_id, sample_type, specimen_collection_dt, min(row_no) AS row_no
  FROM specimens GROUP BY ALL),
q AS ({QUALIFYING_TUMOURS_SQL}),
anchor AS (SELECT mrn, min(first_treatment_dt) AS anchor_dt FROM q WHERE first_treatment_dt IS NOT NULL GROUP BY mrn),
coll AS (
  SELECT mrn, tissue_type, specimen_collection_dt, min(row_no) AS first_row
  FROM spec WHERE specimen_collection_dt IS NOT NULL GROUP BY ALL),
elig AS (
  SELECT c.*, date_diff('microsecond', c.specimen_collection_dt, a.anchor_dt) / 86400000000.0 AS days_before_treatment
  FROM coll c JOIN anchor a USING (mrn)
  WHERE c.specimen_collection_dt <= a.anchor_dt + INTERVAL 7 DAY),
chosen AS (
  SELECT * FROM elig
  QUALIFY row_number() OVER (PARTITION BY mrn ORDER BY days_before_treatment, first_row, tissue_type) = 1),
fam AS (
  SELECT s.mrn, s.tissue_type, s.specimen_collection_dt, s.sample_family_id,
         string_agg(s.sample_id, '; ' ORDER BY s.row_no) AS ids,
         CASE WHEN count(s.sample_type) = count(*) THEN string_agg(s.sample_type, '; ' ORDER BY s.row_no) END AS types
  FROM spec s JOIN chosen c
    ON s.mrn = c.mrn AND s.tissue_type = c.tissue_type AND s.specimen_collection_dt = c.specimen_collection_dt
  GROUP BY 1, 2, 3, 4),
packed AS (
  SELECT mrn, tissue_type, specimen_collection_dt,
         string_agg(ids, ' or ' ORDER BY sample_family_id) AS sample_id_germline,
         string_agg(sample_family_id, ' or ' ORDER BY sample_family_id) AS sample_family_id_germline,
         CASE WHEN count(types) = count(*) THEN string_agg(types, ' or ' ORDER BY sample_family_id) END AS sample_type_germline
  FROM fam GROUP BY 1, 2, 3)
SELECT c.mrn, c.tissue_type, c.specimen_collection_dt AS collection_dt_germline, p.sample_type_germline,
       p.sample_family_id_germline, p.sample_id_germline, c.days_before_treatment
FROM chosen c JOIN packed p USING (mrn, tissue_type, specimen_collection_dt)
"""

SCREEN_COHORT_WIDE_SQL = f"""
WITH q AS ({QUALIFYING_TUMOURS_SQL}),
g AS ({GERMLINE_CHOICE_SQL}),
b AS ({PRETREATMENT_BODY_SIZE_SQL})
SELECT q.tumor_id, q.mrn, q.first_treatment_dt, q.gender_src_desc AS sex, q.age_at_diagnosis_num,
       g.collection_dt_germline, g.sample_type_germline, g.sample_family_id_germline, g.sample_id_germline,
       g.days_before_treatment, b.height, b.weight, b.weight_kg, b.height_m, b.bmi, b.bmi_cat,
       b.height_gap_before_days, b.weight_gap_before_days
FROM q JOIN g USING (mrn) LEFT JOIN b USING (mrn)
"""

SCREEN_COHORT_SQL = f"""
SELECT * EXCLUDE (height_gap_before_days, weight_gap_before_days) FROM ({SCREEN_COHORT_WIDE_SQL})
"""

MASKED_VITALS_SQL = f"""
WITH sc AS ({SCREEN_COHORT_WIDE_SQL})
SELECT tumor_id, mrn,
       CASE WHEN height_gap_before_days IS NOT NULL THEN height END AS height,
       CASE WHEN weight_gap_before_days IS NOT NULL THEN weight END AS weight,
       CASE WHEN height_gap_before_days IS NOT NULL AND weight_gap_before_days IS NOT NULL THEN bmi END AS bmi,
       CASE WHEN height_gap_before_days IS NOT NULL AND weight_gap_before_days IS NOT NULL THEN bmi_cat END AS bmi_cat
FROM sc
"""

PETCT_COHORT_SQL = f"""
WITH sc AS ({SCREEN_COHORT_WIDE_SQL}),
pt AS (
  SELECT s.mrn, s.row_no AS scan_row_no, s.service_dt, s.charge_service_desc FROM scans s
  WHERE s.charge_service_desc IN (SELECT charge_service_desc FROM scan_types WHERE ideal_cohort_pet_ct_only = 1)),
pairs AS (
  SELECT sc.*, pt.scan_row_no, pt.service_dt AS petct_scans_date, pt.charge_service_desc AS petct_imaging_types,
         date_diff('microsecond', pt.service_dt, sc.first_treatment_dt) / 86400000000.0 AS time_petct_tx_days
  FROM sc JOIN pt USING (mrn) WHERE pt.service_dt <= sc.first_treatment_dt)
SELECT * EXCLUDE (scan_row_no, height_gap_before_days, weight_gap_before_days) FROM pairs
QUALIFY row_number() OVER (PARTITION BY mrn ORDER BY time_petct_tx_days, tumor_id, scan_row_no) = 1
"""

CONTRAST_COHORT_SQL = (
    PETCT_COHORT_SQL.replace("ideal_cohort_pet_ct_only", "ideal_cohort_c_ts_post_contrast_only").replace("petct", "contrast")
)

PETCT_SCANS_RELATIVE_SQL = f"""
WITH sc AS ({SCREEN_COHORT_WIDE_SQL}),
pt AS (
  SELECT mrn, row_no AS scan_row_no, service_dt, charge_service_desc FROM scans
  WHERE charge_service_desc IN (SELECT charge_service_desc FROM scan_types WHERE ideal_cohort_pet_ct_only = 1))
SELECT sc.tumor_id, sc.mrn, pt.scan_row_no, pt.service_dt AS petct_scans_date, pt.charge_service_desc AS petct_imaging_types,
       sc.bmi_cat,
       CASE WHEN pt.service_dt <= sc.first_treatment_dt THEN 'Scan before' ELSE 'No' END AS petct_bf_tx,
       date_diff('microsecond', pt.service_dt, sc.first_treatment_dt) / 86400000000.0 AS time_petct_tx_days
FROM sc JOIN pt USING (mrn)
"""

SCAN_COHORT_BMI_COUNTS_SQL = f"""
WITH levels AS (SELECT * FROM (VALUES ('Underweight'), ('Healthy'), ('Overweight'), ('Obese')) t(bmi_cat)),
cohorts AS (SELECT * FROM (VALUES ('petct'), ('contrast')) t(cohort)),
rows_ AS (
  SELECT 'petct' AS cohort, bmi_cat FROM ({PETCT_COHORT_SQL})
  UNION ALL SELECT 'contrast', bmi_cat FROM ({CONTRAST_COHORT_SQL}))
SELECT c.cohort, l.bmi_cat, count(r.bmi_cat) AS n
FROM cohorts c CROSS JOIN levels l LEFT JOIN rows_ r ON r.cohort = c.cohort AND r.bmi_cat = l.bmi_cat
GROUP BY 1, 2
"""

ATTRITION_SQL = f"""
WITH s1 AS (SELECT DISTINCT mrn FROM specimens),
s2 AS (SELECT DISTINCT mrn FROM ({QUALIFYING_TUMOURS_SQL})),
s3 AS (SELECT DISTINCT mrn FROM ({GERMLINE_CHOICE_SQL})),
s4 AS (SELECT DISTINCT mrn FROM ({PRETREATMENT_BODY_SIZE_SQL})),
s5 AS (SELECT DISTINCT mrn FROM ({PETCT_COHORT_SQL}))
SELECT 1 AS step, 'specimen' AS criterion, (SELECT count(*) FROM s1) AS patients
UNION ALL SELECT 2, 'qualifying tumour', (SELECT count(*) FROM s1 WHERE mrn IN (SELECT mrn FROM s2))
UNION ALL SELECT 3, 'germline sample', (SELECT count(*) FROM s1 WHERE mrn IN (SELECT mrn FROM s2) AND mrn IN (SELECT mrn FROM s3))
UNION ALL SELECT 4, 'height and weight', (SELECT count(*) FROM s1 WHERE mrn IN (SELECT mrn FROM s2) AND mrn IN (SELECT mrn FROM s3)
                                           AND mrn IN (SELECT mrn FROM s4))
UNION ALL SELECT 5, 'pet/ct before treatment', (SELECT count(*) FROM s1 WHERE mrn IN (SELECT mrn FROM s2) AND mrn IN (SELECT mrn FROM s3)
                                                 AND mrn IN (SELECT mrn FROM s4) AND mrn IN (SELECT mrn FROM s5))
"""

GAP_HISTOGRAM_SQL = f"""
WITH b AS ({PRETREATMENT_BODY_SIZE_SQL}),
g AS (
  SELECT 'height' AS measure, coalesce(height_gap_before_days, -height_gap_after_days) AS gap FROM b
  UNION ALL
  SELECT 'weight', coalesce(weight_gap_before_days, -weight_gap_after_days) FROM b)
SELECT measure, 20.0 * floor(gap / 20.0) AS bin_start, 20.0 * floor(gap / 20.0) + 20.0 AS bin_end, count(*) AS n
FROM g WHERE gap IS NOT NULL GROUP BY 1, 2
"""

REGISTRY_COLUMNS = [f.name for f in SCHEMAS["registry"].fields]


# --- qualifying tumours -----------------------------------------------------

def select_qualifying_tumours(registry: DataFrame) -> DataFrame:
    """Sentence-case registry text, keep DLBCL tumours, null the sentinels.

    Exact repeats count once; one row per ``tumor_id``.
    """
    strings = string_columns(registry)
    cased = registry.withColumns({c: sentence_case(F.col(c)) for c in strings})
    kept = cased.where(
        (F.col("primary_site_region_desc") == QUALIFYING_SITE)
        & (F.col("histology_desc") == QUALIFYING_HISTOLOGY)
    )
    cleaned = kept.withColumn(
        "surgery_radiation_seq_num", null_if_equal(F.col("surgery_radiation_seq_num"), NOT_APPLICABLE)
    ).withColumns({c: null_if_equal(F.col(c), MISSING) for c in strings})
    others = [c for c in REGISTRY_COLUMNS if c != "tumor_id"]
    # Rows equal in tumor_id are copies; keep one deterministically.
    one = first_per_key(cleaned, ["tumor_id"], [asc(F.col("mrn"))], others)
    return one.select(*REGISTRY_COLUMNS)


def treatment_anchor(tumours: DataFrame) -> DataFrame:
    """Each patient's earliest non-null first treatment date."""
    return (
        tumours.where(F.col("first_treatment_dt").isNotNull())
        .groupBy("mrn")
        .agg(F.min("first_treatment_dt").alias("anchor_dt"))
    )


# --- germline collection ----------------------------------------------------

def distinct_specimens(specimens: DataFrame) -> DataFrame:
    """Rows equal in every column but ``row_no`` count once; lowest stands."""
    cols = [c for c in specimens.columns if c != "row_no"]
    return specimens.groupBy(*cols).agg(F.min("row_no").alias("row_no"))


def choose_germline_collection(
    specimens: DataFrame, tumours: DataFrame, grace_days: int = COLLECTION_GRACE_DAYS
) -> DataFrame:
    """Per patient, the latest collection dated no later than anchor + grace.

    A collection is the specimens of one patient, tissue type and collection
    time. The choice is made on one summary row per collection; only the
    chosen collections are then packed into ``a; b or c`` id lists.
    """
    spec = distinct_specimens(specimens).where(F.col("specimen_collection_dt").isNotNull())
    ckey = ["mrn", "tissue_type", "specimen_collection_dt"]
    collections = spec.groupBy(*ckey).agg(F.min("row_no").alias("first_row_no"))
    anchors = treatment_anchor(tumours)
    eligible = collections.join(anchors, "mrn").where(
        F.col("specimen_collection_dt") <= add_days(F.col("anchor_dt"), grace_days)
    ).withColumn("days_before_treatment", elapsed_days(F.col("specimen_collection_dt"), F.col("anchor_dt")))
    chosen = first_per_key(
        eligible,
        ["mrn"],
        [asc("days_before_treatment"), asc("first_row_no"), asc("tissue_type")],
        ["tissue_type", "specimen_collection_dt", "days_before_treatment"],
    )
    members = spec.join(chosen.select(*ckey), ckey, "left_semi")
    families = pack_in_order(
        members,
        ckey + ["sample_family_id"],
        "row_no",
        {"ids": "sample_id", "types": "sample_type"},
        SAMPLE_SEPARATOR,
    )
    packed = pack_in_order(
        families,
        ckey,
        "sample_family_id",
        {
            "sample_type_germline": "types",
            "sample_family_id_germline": "sample_family_id",
            "sample_id_germline": "ids",
        },
        FAMILY_SEPARATOR,
    )
    return chosen.join(packed, ckey).select(
        "mrn",
        "tissue_type",
        F.col("specimen_collection_dt").alias("collection_dt_germline"),
        "sample_type_germline",
        "sample_family_id_germline",
        "sample_id_germline",
        "days_before_treatment",
    )


# --- nearest readings -------------------------------------------------------

def nearest_reading(
    readings: DataFrame,
    key: str,
    value: str,
    unit: str,
    anchor: Column,
    prefix: str,
    whole_days: bool = False,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Per ``key``, the non-null ``value`` nearest before ``anchor``, else after.

    The reading date is the date part of ``vitals_dtm``. Gaps are days from
    the reading date to the anchor (fractional unless ``whole_days``); ties
    and anchor-less keys go to the lowest ``row_no``.
    """
    day = F.to_date("vitals_dtm")
    if whole_days:
        a = anchor.cast(T.DateType())
        before = F.when(day <= a, F.datediff(a, day).cast(T.LongType()))
        after = F.when(day > a, F.datediff(day, a).cast(T.LongType()))
    else:
        start = day.cast(T.TimestampNTZType())
        before = F.when(start <= anchor, elapsed_days(start, anchor))
        after = F.when(start > anchor, elapsed_days(anchor, start))
    gb, ga = f"{prefix}_gap_before", f"{prefix}_gap_after"
    rows = readings.where(F.col(value).isNotNull()).select(
        key,
        F.col(value).alias(prefix),
        F.col(unit).alias(f"{prefix}_unit"),
        day.alias(f"{prefix}_date"),
        before.alias(gb),
        after.alias(ga),
        "row_no",
        *extra,
    )
    cols = [c for c in rows.columns if c != key]
    return first_per_key(rows, [key], [asc(gb), asc(ga), asc("row_no")], cols)


def choose_pretreatment_body_size(vitals: DataFrame) -> DataFrame:
    """Height and weight nearest before each reading's treatment start.

    The chosen height and weight pair only when their treatment start dates
    are equal (a null matching a null); unpaired patients give no row.
    """
    anchor = F.col("treatment_start_dt")
    h = nearest_reading(vitals, "mrn", "vitals_value_height", "vitals_units_in", anchor, "height", extra=("treatment_start_dt",))
    w = nearest_reading(vitals, "mrn", "vitals_value_weight", "vitals_units_lbs", anchor, "weight", extra=("treatment_start_dt",))
    w = w.withColumnRenamed("treatment_start_dt", "w_treatment_start_dt")
    paired = h.join(w, "mrn").where(F.col("treatment_start_dt").eqNullSafe(F.col("w_treatment_start_dt")))
    kg = weight_kg(F.col("weight"))
    m = height_m(F.col("height"))
    out = paired.select(
        "mrn",
        "treatment_start_dt",
        "height",
        "height_unit",
        "height_date",
        F.col("height_gap_before").alias("height_gap_before_days"),
        F.col("height_gap_after").alias("height_gap_after_days"),
        "weight",
        "weight_unit",
        "weight_date",
        F.col("weight_gap_before").alias("weight_gap_before_days"),
        F.col("weight_gap_after").alias("weight_gap_after_days"),
        kg.alias("weight_kg"),
        m.alias("height_m"),
        bmi(kg, m).alias("bmi"),
    )
    return out.withColumn("bmi_cat", band(F.col("bmi"), BMI_FOUR_EDGES, BMI_FOUR_LABELS))


# --- cohorts ----------------------------------------------------------------

SCREEN_COLUMNS = [
    "tumor_id", "mrn", "first_treatment_dt", "sex", "age_at_diagnosis_num",
    "collection_dt_germline", "sample_type_germline", "sample_family_id_germline",
    "sample_id_germline", "days_before_treatment", "height", "weight", "weight_kg",
    "height_m", "bmi", "bmi_cat",
]


def build_screen_cohort(tumours: DataFrame, choice: DataFrame, body: DataFrame) -> DataFrame:
    """Qualifying tumours with a chosen collection, plus pretreatment size.

    Internal gap columns are kept for masking; ``SCREEN_COLUMNS`` lists the
    published ones.
    """
    t = tumours.select("tumor_id", "mrn", "first_treatment_dt", F.col("gender_src_desc").alias("sex"), "age_at_diagnosis_num")
    c = choice.drop("tissue_type")
    b = body.select(
        "mrn", "height", "weight", "weight_kg", "height_m", "bmi", "bmi_cat",
        "height_gap_before_days", "weight_gap_before_days",
    )
    return t.join(c, "mrn").join(b, "mrn", "left")


def qualifying_scans(scans: DataFrame, scan_types: DataFrame, flag: str) -> DataFrame:
    """Scans whose description equals, exactly, one flagged for a cohort."""
    wanted = scan_types.where(F.col(flag) == 1).select("charge_service_desc").distinct()
    return scans.join(bounded_broadcast(wanted, 100_000), "charge_service_desc", "left_semi")


def latest_scan_before_treatment(screen: DataFrame, scans: DataFrame, prefix: str) -> DataFrame:
    """Per patient, the scan on or before first treatment nearest to it."""
    pairs = screen.join(
        scans.select("mrn", F.col("row_no").alias("scan_row_no"), "service_dt", "charge_service_desc"), "mrn"
    ).where(F.col("service_dt") <= F.col("first_treatment_dt"))
    pairs = pairs.withColumn(f"time_{prefix}_tx_days", elapsed_days(F.col("service_dt"), F.col("first_treatment_dt")))
    cols = [c for c in pairs.columns if c != "mrn"]
    one = first_per_key(pairs, ["mrn"], [asc(f"time_{prefix}_tx_days"), asc("tumor_id"), asc("scan_row_no")], cols)
    return one.select(
        *SCREEN_COLUMNS,
        F.col("service_dt").alias(f"{prefix}_scans_date"),
        F.col("charge_service_desc").alias(f"{prefix}_imaging_types"),
        f"time_{prefix}_tx_days",
    )


def tag_scans_relative_to_treatment(screen: DataFrame, scans: DataFrame) -> DataFrame:
    """Every (screened tumour, scan) pair of a patient, tagged before/after."""
    pairs = screen.join(scans.select("mrn", F.col("row_no").alias("scan_row_no"), "service_dt", "charge_service_desc"), "mrn")
    before = F.coalesce(F.col("service_dt") <= F.col("first_treatment_dt"), F.lit(False))
    return pairs.select(
        "tumor_id",
        "mrn",
        "scan_row_no",
        F.col("service_dt").alias("petct_scans_date"),
        F.col("charge_service_desc").alias("petct_imaging_types"),
        "bmi_cat",
        F.when(before, F.lit("Scan before")).otherwise(F.lit("No")).alias("petct_bf_tx"),
        elapsed_days(F.col("service_dt"), F.col("first_treatment_dt")).alias("time_petct_tx_days"),
    )


def mask_posttreatment_vitals(screen: DataFrame) -> DataFrame:
    """Null height / weight chosen after treatment start, and BMI with them."""
    h_ok = F.col("height_gap_before_days").isNotNull()
    w_ok = F.col("weight_gap_before_days").isNotNull()
    both = h_ok & w_ok
    return screen.select(
        "tumor_id",
        "mrn",
        F.when(h_ok, F.col("height")).alias("height"),
        F.when(w_ok, F.col("weight")).alias("weight"),
        F.when(both, F.col("bmi")).alias("bmi"),
        F.when(both, F.col("bmi_cat")).alias("bmi_cat"),
    )


def count_by_bmi_class(cohorts: dict[str, DataFrame]) -> DataFrame:
    """Rows per cohort and four-band BMI class, empty classes as zero."""
    spark = next(iter(cohorts.values())).sparkSession
    grid = spark.createDataFrame(
        [(c, lvl, i) for c in cohorts for i, lvl in enumerate(BMI_FOUR_LABELS)],
        "cohort string, bmi_cat string, _o int",
    )
    counts = None
    for name, df in cohorts.items():
        part = df.where(F.col("bmi_cat").isNotNull()).groupBy("bmi_cat").count().withColumn("cohort", F.lit(name))
        counts = part if counts is None else counts.unionByName(part)
    return (
        grid.join(counts, ["cohort", "bmi_cat"], "left")
        .select("cohort", "bmi_cat", F.coalesce(F.col("count"), F.lit(0)).cast(T.LongType()).alias("n"))
    )


ATTRITION_STEPS = (
    (1, "specimen"),
    (2, "qualifying tumour"),
    (3, "germline sample"),
    (4, "height and weight"),
    (5, "pet/ct before treatment"),
)


def attrition(step_patients: list[DataFrame]) -> DataFrame:
    """Distinct patients meeting each step and every earlier one.

    ``step_patients[i]`` holds the ``mrn`` values meeting step i + 1. One
    flag row per patient is built with a single shuffle, then counted.
    """
    flags = None
    for i, df in enumerate(step_patients):
        part = df.select("mrn").distinct().withColumn("_step", F.lit(i + 1))
        flags = part if flags is None else flags.unionByName(part)
    per_patient = flags.groupBy("mrn").agg(
        *[F.max(F.when(F.col("_step") == i + 1, 1).otherwise(0)).alias(f"s{i + 1}") for i in range(len(step_patients))]
    )
    cum = []
    for i in range(len(step_patients)):
        cond = F.lit(True)
        for j in range(i + 1):
            cond = cond & (F.col(f"s{j + 1}") == 1)
        cum.append(F.count_if(cond).alias(f"c{i + 1}"))
    totals = per_patient.agg(*cum)
    rows = ", ".join(f"{s}, '{c}', c{s}" for s, c in ATTRITION_STEPS[: len(step_patients)])
    return totals.select(
        F.expr(f"stack({len(step_patients)}, {rows}) as (step, criterion, patients)")
    ).select(F.col("step").cast(T.IntegerType()), "criterion", F.col("patients").cast(T.LongType()))


# --- entry points -------------------------------------------------------------

class Screening:
    """The screening stages over one input folder, built lazily and shared."""

    def __init__(self, spark: SparkSession, base: str):
        self.x = Extracts(spark, base)
        self.spark = spark
        self.base = base
        self._tumours = self._choice = self._body = self._screen = None

    @property
    def tumours(self) -> DataFrame:
        if self._tumours is None:
            self._tumours = select_qualifying_tumours(self.x.registry)
        return self._tumours

    @property
    def choice(self) -> DataFrame:
        if self._choice is None:
            self._choice = choose_germline_collection(self.x.specimens, self.tumours)
        return self._choice

    @property
    def body(self) -> DataFrame:
        if self._body is None:
            self._body = choose_pretreatment_body_size(self.x.vitals)
        return self._body

    @property
    def screen(self) -> DataFrame:
        if self._screen is None:
            self._screen = build_screen_cohort(self.tumours, self.choice, self.body)
        return self._screen

    def petct_scans(self) -> DataFrame:
        return qualifying_scans(self.x.scans, self.x.scan_types, "ideal_cohort_pet_ct_only")

    def contrast_scans(self) -> DataFrame:
        return qualifying_scans(self.x.scans, self.x.scan_types, "ideal_cohort_c_ts_post_contrast_only")

    def petct(self) -> DataFrame:
        return latest_scan_before_treatment(self.screen, self.petct_scans(), "petct")

    def contrast(self) -> DataFrame:
        return latest_scan_before_treatment(self.screen, self.contrast_scans(), "contrast")


def qualifying_tumours(spark: SparkSession, base: str) -> DataFrame:
    """DLBCL registry tumours with cleaned text, one row per tumour."""
    return Screening(spark, base).tumours


def germline_sample_choice(spark: SparkSession, base: str) -> DataFrame:
    """Chosen biobank collection per patient with packed sample ids."""
    return Screening(spark, base).choice


def pretreatment_body_size(spark: SparkSession, base: str) -> DataFrame:
    """Height and weight nearest before treatment start, BMI and class."""
    return Screening(spark, base).body


def _snapshot_folder(spark: SparkSession, base: str, name: str) -> str:
    return stable_folder(spark, source_tag(base), name)


def screen_cohort(spark: SparkSession, base: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """Screening cohort, written as the run date's snapshot partition."""
    s = Screening(spark, base)
    snap = write_dated_snapshot(s.screen.select(*SCREEN_COLUMNS), _snapshot_folder(spark, base, "screen_cohort"), run_date)
    return snap.drop("run_date")


def screen_petct_cohort(spark: SparkSession, base: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """Screening cohort with the latest PET/CT on or before treatment."""
    s = Screening(spark, base)
    snap = write_dated_snapshot(s.petct(), _snapshot_folder(spark, base, "screen_petct_cohort"), run_date)
    return snap.drop("run_date")


def screen_contrast_cohort(spark: SparkSession, base: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """Screening cohort with the latest post-contrast CT on or before treatment."""
    s = Screening(spark, base)
    snap = write_dated_snapshot(s.contrast(), _snapshot_folder(spark, base, "screen_contrast_cohort"), run_date)
    return snap.drop("run_date")


def scans_relative_to_treatment(spark: SparkSession, base: str) -> DataFrame:
    """Every PET/CT of a screened tumour, tagged before or after treatment."""
    s = Screening(spark, base)
    return tag_scans_relative_to_treatment(s.screen, s.petct_scans())


def masked_pretreatment_vitals(spark: SparkSession, base: str) -> DataFrame:
    """Screened tumours with post-treatment height / weight / BMI blanked."""
    return mask_posttreatment_vitals(Screening(spark, base).screen)


def scan_cohort_bmi_counts(spark: SparkSession, base: str) -> DataFrame:
    """Patients per four-band BMI class in each scan cohort, zeros included."""
    s = Screening(spark, base)
    return count_by_bmi_class({"petct": s.petct(), "contrast": s.contrast()})


def screening_attrition(spark: SparkSession, base: str) -> DataFrame:
    """Distinct patients left after each screening criterion, in order."""
    s = Screening(spark, base)
    return attrition([s.x.specimens, s.tumours, s.choice, s.body, s.petct()])
