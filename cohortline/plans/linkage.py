"""Linkage: shipped study samples to one analysis row each.

Current CH calls, the latest vital status and the latest body-composition
slice are each kept per sample or patient; height and weight are matched to
the body-composition scan date; the registry supplies the tumour. The
result, ``link_cohort``, is the analysis table that features and models use.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline.functions.dates import elapsed_months
from cohortline.functions.measures import (
    BMI_THREE_EDGES,
    BMI_THREE_LABELS,
    above_cut_by_group,
    band,
    bmi,
    bsa_du_bois,
    height_cm,
    height_m,
    weight_kg,
)
from cohortline.functions.text import leading_digits, null_if_equal, sentence_case, slice_scan_date
from cohortline.operators.packing import FAMILY_SEPARATOR, SAMPLE_SEPARATOR, explode_packed, two_way_split
from cohortline.operators.selection import asc, desc, epoch_days, epoch_micros, first_per_key
from cohortline.plans.screening import nearest_reading
from cohortline.session import bounded_broadcast, cut_lineage, source_tag, stable_folder
from cohortline.sources.commits import maintained_folder
from cohortline.sources.extracts import Extracts, extract_path
from cohortline.sources.snapshots import (
    export_dated_csv,
    read_keyed_table,
    upsert_by_key,
    write_dated_snapshot,
)

STUDY_TAG = "Lymphoma_"  # manifest study ids of this study contain it (case counts)
MISSING_TEXT = "NA"       # text meaning "no value" in gene and variant_p
# Body-surface-area cut points by sex for the "> average" class.
BSA_AVERAGE = {"Male": 1.9, "Female": 1.6}
#: Most patients whose scan dates (16 bytes each) are sent to all tasks; more are joined by a shuffle.
PATIENTS_TO_SEND = 5_000_000

# The same results stated as SQL (DuckDB dialect, tables as views under their names).
CURRENT_CALLS_SQL = """
WITH n AS (
  SELECT DISTINCT source_sample_id, called_on, ch_status,
         CASE WHEN gene = 'NA' THEN NULL ELSE gene END AS gene,
         CASE WHEN variant_p = 'NA' THEN NULL ELSE variant_p END AS variant_p, l_ch, vaf
  FROM ch_calls)
SELECT * FROM n
WHERE called_on = (SELECT max(m.called_on) FROM n m WHERE m.source_sample_id = n.source_sample_id)
"""

LATEST_VITAL_STATUS_SQL = """
SELECT mrn, extract_dt, vital_status, date_of_last_contact, cause_of_death_1, cause_of_death_2
FROM (SELECT DISTINCT * FROM vital_status)
QUALIFY row_number() OVER (PARTITION BY mrn ORDER BY extract_dt DESC) = 1
"""

LATEST_BODY_COMP_SLICE_SQL = r"""
WITH p AS (
  SELECT *,
    TRY_CAST(NULLIF(regexp_extract(slice_name, '^([0-9]+)', 1), '') AS BIGINT) AS mrn,
    CASE WHEN regexp_matches(slice_name, '^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+') THEN
      TRY_CAST(try_strptime(
        regexp_extract(slice_name, '^[0-9]+\.([0-9]+)\.([0-9]+)\.([0-9]+)', 3) || '-' ||
        regexp_extract(slice_name, '^[0-9]+\.([0-9]+)\.([0-9]+)\.([0-9]+)', 1) || '-' ||
        regexp_extract(slice_name, '^[0-9]+\.([0-9]+)\.([0-9]+)\.([0-9]+)', 2), '%Y-%m-%d') AS DATE)
    END AS scan_date
  FROM body_comp)
SELECT mrn, scan_date, slice_name, muscle_cm2, imat_cm2, vat_cm2, sat_cm2, muscle_hu, row_no
FROM p WHERE mrn IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY mrn ORDER BY scan_date DESC NULLS LAST, row_no) = 1
"""

EXPLODED_REQUESTS_SQL = """
WITH s AS (
  SELECT mrn, tumor_id, collection_dt_germline,
         list_filter(regexp_split_to_array(sample_id_germline, '; | or '), lambda x: x <> '') AS pieces
  FROM sample_requests)
SELECT mrn, tumor_id, collection_dt_germline, pieces[i] AS sample_id_requested, CAST(i AS INTEGER) AS position
FROM (SELECT *, unnest(generate_series(1, len(pieces))) AS i FROM s)
"""

TWO_WAY_SPLIT_SQL = """
WITH r AS (
  SELECT mrn, tumor_id,
    CASE WHEN strpos(sample_id_germline, ' or ') > 0
         THEN substr(sample_id_germline, 1, strpos(sample_id_germline, ' or ') - 1) || '; ' ||
              substr(sample_id_germline, strpos(sample_id_germline, ' or ') + 4)
         ELSE sample_id_germline END AS v
  FROM sample_requests),
p AS (
  SELECT mrn, tumor_id,
    CASE WHEN strpos(v, '; ') > 0 THEN substr(v, 1, strpos(v, '; ') - 1) ELSE v END AS p1,
    CASE WHEN strpos(v, '; ') > 0 THEN substr(v, strpos(v, '; ') + 2) END AS p2
  FROM r)
SELECT mrn, tumor_id, p1 AS sample_id_requested, 1 AS position FROM p WHERE p1 IS NOT NULL
UNION ALL
SELECT mrn, tumor_id, p2, 2 FROM p WHERE p2 IS NOT NULL
"""

STUDY_SAMPLES_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM manifest WHERE contains(study_id, 'Lymphoma_')),
one AS (
  SELECT * FROM m
  QUALIFY row_number() OVER (PARTITION BY dna_aliquot_number_1_lv_id ORDER BY mrn, source_sample_id, study_id) = 1),
calls AS ({CURRENT_CALLS_SQL}),
st AS (
  SELECT source_sample_id,
         CASE WHEN bool_or(ch_status = 'CH') THEN 'CH' WHEN bool_or(ch_status = 'No CH') THEN 'No CH' END AS ch_status
  FROM calls GROUP BY 1),
req AS ({EXPLODED_REQUESTS_SQL}),
r AS (
  SELECT mrn, sample_id_requested AS source_sample_id, tumor_id, collection_dt_germline FROM req
  QUALIFY row_number() OVER (PARTITION BY mrn, sample_id_requested
                             ORDER BY tumor_id NULLS LAST, collection_dt_germline NULLS LAST) = 1)
SELECT o.dna_aliquot_number_1_lv_id, o.mrn, o.study_id, o.source_sample_id, st.ch_status, r.tumor_id, r.collection_dt_germline
FROM one o LEFT JOIN st USING (source_sample_id)
LEFT JOIN r ON r.mrn = o.mrn AND r.source_sample_id = o.source_sample_id
"""

PATIENT_CH_PROFILE_SQL = f"""
WITH calls AS ({CURRENT_CALLS_SQL}),
linked AS (
  SELECT c.*, m.mrn FROM calls c JOIN (SELECT DISTINCT source_sample_id, mrn FROM manifest) m USING (source_sample_id))
SELECT mrn,
       CASE WHEN bool_or(ch_status = 'CH') THEN 'CH' WHEN bool_or(ch_status = 'No CH') THEN 'No CH' END AS ch_status,
       CASE WHEN bool_or(l_ch) THEN 'L-CH' END AS patient_l_ch,
       CASE WHEN count(gene) > 0 THEN count(*) END AS n_calls,
       count(DISTINCT gene) AS n_genes
FROM linked GROUP BY mrn
"""

VITALS_AT_SCAN_SQL = f"""
WITH ss AS ({STUDY_SAMPLES_SQL}),
pts AS (SELECT DISTINCT mrn FROM ss),
sl AS ({LATEST_BODY_COMP_SLICE_SQL}),
a AS (SELECT p.mrn, sl.scan_date FROM pts p LEFT JOIN sl USING (mrn)),
g AS (
  SELECT v.*, CAST(v.vitals_dtm AS DATE) AS d,
         CASE WHEN CAST(v.vitals_dtm AS DATE) <= a.scan_date THEN date_diff('day', a.scan_date, CAST(v.vitals_dtm AS DATE)) * -1 END AS db,
         CASE WHEN CAST(v.vitals_dtm AS DATE) > a.scan_date THEN date_diff('day', a.scan_date, CAST(v.vitals_dtm AS DATE)) END AS da
  FROM vitals v JOIN a USING (mrn)),
h AS (
  SELECT mrn, vitals_value_height AS height, vitals_units_in AS height_unit, d AS height_date,
         db AS height_days_before, da AS height_days_after
  FROM g WHERE vitals_value_height IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY mrn ORDER BY db NULLS LAST, da NULLS LAST, row_no) = 1),
w AS (
  SELECT mrn, vitals_value_weight AS weight, vitals_units_lbs AS weight_unit, d AS weight_date,
         db AS weight_days_before, da AS weight_days_after
  FROM g WHERE vitals_value_weight IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY mrn ORDER BY db NULLS LAST, da NULLS LAST, row_no) = 1)
SELECT * FROM h JOIN w USING (mrn)
"""

LINK_COHORT_SQL = f"""
WITH ss AS ({STUDY_SAMPLES_SQL}),
reg AS (
  SELECT * FROM (SELECT DISTINCT * FROM registry)
  QUALIFY row_number() OVER (PARTITION BY mrn, tumor_id ORDER BY age_at_diagnosis_num) = 1),
vs AS ({LATEST_VITAL_STATUS_SQL}),
sl AS ({LATEST_BODY_COMP_SLICE_SQL}),
vas AS ({VITALS_AT_SCAN_SQL}),
j AS (
  SELECT ss.dna_aliquot_number_1_lv_id, ss.mrn, ss.source_sample_id, ss.ch_status, ss.tumor_id,
         upper(substr(reg.gender_src_desc, 1, 1)) || lower(substr(reg.gender_src_desc, 2)) AS sex,
         CASE WHEN upper(substr(reg.race_cr_src_desc_1, 1, 1)) || lower(substr(reg.race_cr_src_desc_1, 2)) = 'White' THEN 'White'
              WHEN reg.race_cr_src_desc_1 IS NOT NULL THEN 'Other' END AS race,
         reg.ethnicity_src_desc, reg.age_at_diagnosis_num, reg.first_treatment_dt, sl.scan_date,
         sl.muscle_cm2, sl.imat_cm2, sl.vat_cm2, sl.sat_cm2, sl.muscle_hu, vas.height, vas.weight,
         vas.weight / 2.205 AS weight_kg, vas.height / 39.37 AS height_m, vas.height * 2.54 AS height_cm,
         vs.vital_status, vs.date_of_last_contact
  FROM ss
  LEFT JOIN reg ON reg.mrn = ss.mrn AND reg.tumor_id = ss.tumor_id
  LEFT JOIN vs ON vs.mrn = ss.mrn
  LEFT JOIN sl ON sl.mrn = ss.mrn
  LEFT JOIN vas ON vas.mrn = ss.mrn),
k AS (
  SELECT *, CASE WHEN height_m = 0 THEN NULL ELSE weight_kg / (height_m * height_m) END AS bmi,
         0.007184 * pow(height_cm, 0.725) * pow(weight_kg, 0.425) AS bsa
  FROM j)
SELECT dna_aliquot_number_1_lv_id, mrn, source_sample_id, ch_status, tumor_id, sex, race, ethnicity_src_desc,
       age_at_diagnosis_num, first_treatment_dt, scan_date, muscle_cm2, imat_cm2, vat_cm2, sat_cm2, muscle_hu,
       height, weight, weight_kg, height_m, height_cm, bmi,
       CASE WHEN bmi IS NULL THEN NULL WHEN bmi < 25 THEN '<25' WHEN bmi < 30 THEN '≥25 - <30' ELSE '≥30' END AS bmi_cat,
       bsa,
       CASE WHEN bsa IS NULL OR sex NOT IN ('Male', 'Female') OR sex IS NULL THEN NULL
            WHEN (sex = 'Male' AND bsa > 1.9) OR (sex = 'Female' AND bsa > 1.6) THEN '> average'
            ELSE '≤ average' END AS bsa_cat,
       date_diff('microsecond', first_treatment_dt, date_of_last_contact) / 86400000000.0 / 30.4375 AS os_months,
       CASE vital_status WHEN 'ALIVE' THEN 0 WHEN 'DEAD' THEN 1 END AS os_event
FROM k
"""

LINKAGE_COVERAGE_SQL = f"""
WITH ss AS ({STUDY_SAMPLES_SQL}),
pts AS (SELECT DISTINCT mrn FROM ss),
reg AS (SELECT DISTINCT ss.mrn FROM ss JOIN (SELECT DISTINCT mrn, tumor_id FROM registry) r
        ON r.mrn = ss.mrn AND r.tumor_id = ss.tumor_id),
vs AS (SELECT DISTINCT mrn FROM ({LATEST_VITAL_STATUS_SQL})),
bc AS (SELECT DISTINCT mrn FROM ({LATEST_BODY_COMP_SLICE_SQL})),
vt AS (SELECT DISTINCT mrn FROM ({VITALS_AT_SCAN_SQL})),
f AS (
  SELECT p.mrn, reg.mrn IS NOT NULL AS a, vs.mrn IS NOT NULL AS b, bc.mrn IS NOT NULL AS c, vt.mrn IS NOT NULL AS d
  FROM pts p LEFT JOIN reg USING (mrn) LEFT JOIN vs USING (mrn) LEFT JOIN bc USING (mrn) LEFT JOIN vt USING (mrn))
SELECT 'study' AS source, count(*) AS patients FROM f
UNION ALL SELECT 'registry', count(*) FILTER (WHERE a) FROM f
UNION ALL SELECT 'vital_status', count(*) FILTER (WHERE b) FROM f
UNION ALL SELECT 'body_comp', count(*) FILTER (WHERE c) FROM f
UNION ALL SELECT 'vitals', count(*) FILTER (WHERE d) FROM f
UNION ALL SELECT 'all', count(*) FILTER (WHERE a AND b AND c AND d) FROM f
"""

ANALYSIS_SNAPSHOT_SQL = f"""
SELECT dna_aliquot_number_1_lv_id, mrn, ch_status, bmi, os_months, os_event, current_date AS run_date
FROM ({LINK_COHORT_SQL})
"""

CALL_COLUMNS = ["source_sample_id", "called_on", "ch_status", "gene", "variant_p", "l_ch", "vaf"]
VITAL_STATUS_COLUMNS = ["mrn", "extract_dt", "vital_status", "date_of_last_contact", "cause_of_death_1", "cause_of_death_2"]
LINKED_STATUS_COLUMNS = VITAL_STATUS_COLUMNS[:4]


# --- current calls ----------------------------------------------------------

def normalise_calls(ch_calls: DataFrame) -> DataFrame:
    """Calls without ``row_no``, with the text 'NA' in gene / variant as null."""
    return ch_calls.select(
        "source_sample_id",
        "called_on",
        "ch_status",
        null_if_equal(F.col("gene"), MISSING_TEXT).alias("gene"),
        null_if_equal(F.col("variant_p"), MISSING_TEXT).alias("variant_p"),
        "l_ch",
        "vaf",
    )


def keep_latest_batch(calls: DataFrame) -> DataFrame:
    """Distinct calls of each sample's latest ``called_on`` only."""
    d = calls.distinct()
    latest = d.groupBy("source_sample_id").agg(F.max("called_on").alias("called_on"))
    return d.join(latest, ["source_sample_id", "called_on"], "left_semi")


def apply_call_batch(batch: DataFrame, table_path: str) -> None:
    """Upsert a batch of calls into the current-calls table, per sample.

    A later batch replaces a sample's rows; an earlier or repeated one changes
    nothing, so batches may be applied in any order or more than once.
    """
    upsert_by_key(normalise_calls(batch), table_path, ["source_sample_id"], keep_latest_batch)


def current_calls(ch_calls: DataFrame) -> DataFrame:
    """The current calls computed directly (no table), for use in plans."""
    return keep_latest_batch(normalise_calls(ch_calls))


# --- latest vital status ----------------------------------------------------

def keep_latest_extract(status: DataFrame) -> DataFrame:
    """Per patient, the row of the most recent extract."""
    cols = [c for c in status.columns if c != "mrn"]
    return first_per_key(status.distinct(), ["mrn"], [desc(epoch_micros(F.col("extract_dt")))], cols)


def apply_status_extract(extract: DataFrame, table_path: str) -> None:
    """Upsert a vital-status extract into the patient status table by mrn."""
    upsert_by_key(extract, table_path, ["mrn"], keep_latest_extract)


# --- body composition -------------------------------------------------------

def dated_slices(body_comp: DataFrame) -> DataFrame:
    """Slices with the mrn and scan date that their names hold; without those that name no patient."""
    return body_comp.withColumns(
        {"mrn": leading_digits(F.col("slice_name")), "scan_date": slice_scan_date(F.col("slice_name"))}
    ).where(F.col("mrn").isNotNull())


def latest_slice(body_comp: DataFrame) -> DataFrame:
    """Parse mrn and scan date from slice names; keep each patient's latest."""
    cols = ["scan_date", "slice_name", "muscle_cm2", "imat_cm2", "vat_cm2", "sat_cm2", "muscle_hu", "row_no"]
    return first_per_key(dated_slices(body_comp), ["mrn"], [desc(epoch_days(F.col("scan_date"))), asc("row_no")], cols)


def latest_scan_dates(body_comp: DataFrame) -> DataFrame:
    """The scan date of each patient's latest slice, found without shuffling the slices' measures."""
    return dated_slices(body_comp).groupBy("mrn").agg(F.max("scan_date").alias("scan_date"))


# --- requests and samples ---------------------------------------------------

def explode_requests(requests: DataFrame) -> DataFrame:
    """One row per requested sample id, split at every '; ' and ' or '."""
    out = explode_packed(
        requests, "sample_id_germline", [SAMPLE_SEPARATOR, FAMILY_SEPARATOR], "sample_id_requested", "position"
    )
    return out.select("mrn", "tumor_id", "collection_dt_germline", "sample_id_requested", "position")


def split_requests_two_way(requests: DataFrame) -> DataFrame:
    """The original two-way split: a third id stays glued to the second."""
    out = requests.select(
        "mrn", "tumor_id", F.posexplode(two_way_split(F.col("sample_id_germline"))).alias("_pos", "sample_id_requested")
    )
    return out.where(F.col("sample_id_requested").isNotNull()).select(
        "mrn", "tumor_id", "sample_id_requested", (F.col("_pos") + 1).cast(T.IntegerType()).alias("position")
    )


def sample_status(calls: DataFrame) -> DataFrame:
    """'CH' if any current call of the sample says so, else 'No CH' if any."""
    return calls.groupBy("source_sample_id").agg(
        F.when(F.max((F.col("ch_status") == "CH").cast("int")) == 1, F.lit("CH"))
        .when(F.max((F.col("ch_status") == "No CH").cast("int")) == 1, F.lit("No CH"))
        .alias("ch_status")
    )


def select_study_samples(manifest: DataFrame, calls: DataFrame, requests: DataFrame) -> DataFrame:
    """Lymphoma-study shipped samples with CH status and the request answered."""
    shipped = manifest.distinct().where(F.col("study_id").contains(STUDY_TAG))
    one = first_per_key(
        shipped, ["dna_aliquot_number_1_lv_id"], [asc("mrn"), asc("source_sample_id"), asc("study_id")],
        ["mrn", "study_id", "source_sample_id"],
    )
    exploded = explode_requests(requests).select(
        "mrn", F.col("sample_id_requested").alias("source_sample_id"), "tumor_id", "collection_dt_germline"
    )
    wanted = one.select("mrn", "source_sample_id").distinct()
    matched = exploded.join(wanted, ["mrn", "source_sample_id"], "left_semi")
    request = first_per_key(
        matched, ["mrn", "source_sample_id"], [asc("tumor_id"), asc(epoch_micros(F.col("collection_dt_germline")))],
        ["tumor_id", "collection_dt_germline"],
    )
    status = sample_status(calls.join(wanted.select("source_sample_id").distinct(), "source_sample_id", "left_semi"))
    return (
        one.join(status, "source_sample_id", "left")
        .join(request, ["mrn", "source_sample_id"], "left")
        .select("dna_aliquot_number_1_lv_id", "mrn", "study_id", "source_sample_id", "ch_status", "tumor_id", "collection_dt_germline")
    )


# --- vitals at scan -----------------------------------------------------------

def choose_vitals_at_scan(vitals: DataFrame, patients: DataFrame, slices: DataFrame) -> DataFrame:
    """Height and weight nearest before the scan date, else after; whole days.

    The scan dates go to the readings, not the readings to the dates: each
    task then keeps one reading per patient, and only those are shuffled.
    """
    pts = patients.select("mrn").distinct()
    anchors = cut_lineage(pts.join(slices.select("mrn", "scan_date"), "mrn", "left"))
    readings = vitals.join(bounded_broadcast(anchors, PATIENTS_TO_SEND), "mrn")
    out = None
    for value, unit, prefix in (
        ("vitals_value_height", "vitals_units_in", "height"),
        ("vitals_value_weight", "vitals_units_lbs", "weight"),
    ):
        chosen = nearest_reading(readings, "mrn", value, unit, F.col("scan_date"), prefix, whole_days=True)
        chosen = chosen.select(
            "mrn", prefix, f"{prefix}_unit", f"{prefix}_date",
            F.col(f"{prefix}_gap_before").alias(f"{prefix}_days_before"),
            F.col(f"{prefix}_gap_after").alias(f"{prefix}_days_after"),
        )
        out = chosen if out is None else out.join(chosen, "mrn")
    return out


def _substring_of(text, n: int):
    return lambda i: F.substring(text, i, F.lit(n))


def substring_matches(vitals_mrn_counts: DataFrame, ids: DataFrame) -> DataFrame:
    """Vitals mrn values whose decimal text contains any id as a substring.

    Each distinct vitals mrn is exploded into its substrings of the lengths
    the ids have, which turns "contains any" into an equi semi join.
    """
    lengths = sorted({r[0] for r in ids.select(F.length("id").alias("n")).distinct().collect()})
    text = F.col("mrn").cast("string")
    subs = F.flatten(
        F.array(
            *[
                F.transform(
                    F.sequence(F.lit(1), F.greatest(F.length(text) - F.lit(n - 1), F.lit(1))),
                    _substring_of(text, n),
                )
                for n in lengths
            ]
        )
    ) if lengths else F.array().cast("array<string>")
    cand = vitals_mrn_counts.select("mrn", "rows", F.explode(subs).alias("id"))
    return cand.join(ids, "id", "left_semi").select("mrn", "rows").distinct()


# --- the analysis table -------------------------------------------------------

LINK_COLUMNS = [
    "dna_aliquot_number_1_lv_id", "mrn", "source_sample_id", "ch_status", "tumor_id", "sex", "race",
    "ethnicity_src_desc", "age_at_diagnosis_num", "first_treatment_dt", "scan_date", "muscle_cm2",
    "imat_cm2", "vat_cm2", "sat_cm2", "muscle_hu", "height", "weight", "weight_kg", "height_m",
    "height_cm", "bmi", "bmi_cat", "bsa", "bsa_cat", "os_months", "os_event",
]


def link(samples: DataFrame, registry: DataFrame, status: DataFrame, slices: DataFrame, at_scan: DataFrame) -> DataFrame:
    """Join the per-sample and per-patient tables and derive the measures."""
    reg = first_per_key(
        registry.distinct(), ["mrn", "tumor_id"], [asc("age_at_diagnosis_num")],
        ["gender_src_desc", "race_cr_src_desc_1", "ethnicity_src_desc", "age_at_diagnosis_num", "first_treatment_dt"],
    )
    j = (
        samples.join(reg, ["mrn", "tumor_id"], "left")
        .join(status.select("mrn", "vital_status", "date_of_last_contact"), "mrn", "left")
        .join(slices.select("mrn", "scan_date", "muscle_cm2", "imat_cm2", "vat_cm2", "sat_cm2", "muscle_hu"), "mrn", "left")
        .join(at_scan.select("mrn", "height", "weight"), "mrn", "left")
    )
    sex = sentence_case(F.col("gender_src_desc"))
    race_sc = sentence_case(F.col("race_cr_src_desc_1"))
    kg = weight_kg(F.col("weight"))
    m = height_m(F.col("height"))
    cm = height_cm(F.col("height"))
    derived = j.withColumns(
        {
            "sex": sex,
            "race": F.when(race_sc == "White", F.lit("White")).when(race_sc.isNotNull(), F.lit("Other")),
            "weight_kg": kg,
            "height_m": m,
            "height_cm": cm,
        }
    ).withColumns(
        {
            "bmi": bmi(F.col("weight_kg"), F.col("height_m")),
            "bsa": bsa_du_bois(F.col("height_cm"), F.col("weight_kg")),
            "os_months": elapsed_months(F.col("first_treatment_dt"), F.col("date_of_last_contact")),
            "os_event": F.when(F.col("vital_status") == "ALIVE", F.lit(0))
            .when(F.col("vital_status") == "DEAD", F.lit(1))
            .cast(T.IntegerType()),
        }
    ).withColumns(
        {
            "bmi_cat": band(F.col("bmi"), BMI_THREE_EDGES, BMI_THREE_LABELS),
            "bsa_cat": above_cut_by_group(F.col("bsa"), F.col("sex"), BSA_AVERAGE, "> average", "≤ average"),
        }
    )
    return derived.select(*LINK_COLUMNS)


class Linkage:
    """The linkage stages over one input folder, built lazily and shared."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self.x = Extracts(spark, base)
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    @property
    def calls(self) -> DataFrame:
        return self._get("calls", lambda: current_calls(self.x.ch_calls))

    @property
    def status(self) -> DataFrame:
        """Latest status and contact per patient, without the long texts on causes of death."""
        return self._get("status", lambda: keep_latest_extract(self.x.vital_status.select(*LINKED_STATUS_COLUMNS)))

    @property
    def slices(self) -> DataFrame:
        return self._get("slices", lambda: latest_slice(self.x.body_comp))

    @property
    def samples(self) -> DataFrame:
        return self._get("samples", lambda: select_study_samples(self.x.manifest, self.calls, self.x.sample_requests))

    @property
    def at_scan(self) -> DataFrame:
        return self._get("at_scan", lambda: choose_vitals_at_scan(self.x.vitals, self.samples, latest_scan_dates(self.x.body_comp)))

    @property
    def cohort(self) -> DataFrame:
        return self._get(
            "cohort", lambda: link(self.samples, self.x.registry, self.status, self.slices, self.at_scan)
        )


def latest_ch_calls(spark: SparkSession, base: str) -> DataFrame:
    """Current calls, kept up to date in a table from call to call."""
    table = maintained_folder(spark, extract_path(base, "ch_calls"), "current_calls")
    apply_call_batch(Extracts(spark, base).ch_calls, table)
    return read_keyed_table(spark, table).select(*CALL_COLUMNS)


def latest_vital_status(spark: SparkSession, base: str) -> DataFrame:
    """Latest vital status per patient, kept up to date in a table from call to call."""
    table = maintained_folder(spark, extract_path(base, "vital_status"), "patient_status")
    apply_status_extract(Extracts(spark, base).vital_status, table)
    return read_keyed_table(spark, table).select(*VITAL_STATUS_COLUMNS)


def latest_body_comp_slice(spark: SparkSession, base: str) -> DataFrame:
    """Each patient's latest body-composition slice, with parsed scan date."""
    return Linkage(spark, base).slices.select(
        "mrn", "scan_date", "slice_name", "muscle_cm2", "imat_cm2", "vat_cm2", "sat_cm2", "muscle_hu", "row_no"
    )


def explode_requested_samples(spark: SparkSession, base: str) -> DataFrame:
    """One row per requested sample id of each sample request."""
    return explode_requests(Extracts(spark, base).sample_requests)


def requested_samples_two_way_split(spark: SparkSession, base: str) -> DataFrame:
    """Request ids split the original two-way."""
    return split_requests_two_way(Extracts(spark, base).sample_requests)


def study_samples(spark: SparkSession, base: str) -> DataFrame:
    """Shipped lymphoma-study samples with CH status and request."""
    return Linkage(spark, base).samples


def vitals_at_scan(spark: SparkSession, base: str) -> DataFrame:
    """Height and weight nearest the body-composition scan per study patient."""
    return Linkage(spark, base).at_scan


def link_cohort(spark: SparkSession, base: str) -> DataFrame:
    """The analysis table: one row per shipped study sample."""
    return Linkage(spark, base).cohort


def count_reached(patients: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Number of patients, of those each source has a row for, and of those all sources have.

    One grouping by patient tells which sources reach it; no source is joined with the patients.
    """
    flags = patients.select("mrn", F.lit("study").alias("_src"))
    for name, df in sources.items():
        flags = flags.unionByName(df.where(F.col("mrn").isNotNull()).select("mrn", F.lit(name).alias("_src")))
    per = flags.groupBy("mrn").agg(*[F.max((F.col("_src") == s).cast("int")).alias(s) for s in ["study", *sources]])
    all_sources = F.lit(True)
    for s in sources:
        all_sources = all_sources & (F.col(s) == 1)
    totals = per.where(F.col("study") == 1).agg(
        F.count("*").alias("study"),
        *[F.count_if(F.col(s) == 1).alias(s) for s in sources],
        F.count_if(all_sources).alias("all"),
    )
    names = ["study", *sources, "all"]
    rows = ", ".join(f"'{n}', `{n}`" for n in names)
    return totals.select(F.expr(f"stack({len(names)}, {rows}) as (source, patients)")).select(
        "source", F.col("patients").cast(T.LongType())
    )


def linkage_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Study patients reached by each source of the linkage."""
    lk = Linkage(spark, base)
    reg = lk.samples.join(lk.x.registry.select("mrn", "tumor_id").distinct(), ["mrn", "tumor_id"], "left_semi")
    sources = {"registry": reg, "vital_status": lk.status, "body_comp": lk.slices, "vitals": lk.at_scan}
    return count_reached(lk.samples.select("mrn").distinct(), sources)


def vitals_substring_match(spark: SparkSession, base: str) -> DataFrame:
    """Vitals rows kept by exact versus substring patient matching."""
    lk = Linkage(spark, base)
    ids = lk.samples.select(F.col("mrn").cast("string").alias("id")).distinct()
    per_mrn = lk.x.vitals.groupBy("mrn").agg(F.count("*").alias("rows"))
    exact = per_mrn.join(ids.select(F.col("id").cast(T.LongType()).alias("mrn")), "mrn", "left_semi")
    subs = substring_matches(per_mrn, ids)
    def summary(df, mode):
        return df.agg(F.lit(mode).alias("mode"), F.coalesce(F.sum("rows"), F.lit(0)).cast(T.LongType()).alias("rows"),
                      F.count("mrn").cast(T.LongType()).alias("patients"))
    return summary(exact, "exact").unionByName(summary(subs, "substring"))


def analysis_snapshot(spark: SparkSession, base: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """Write the analysis table as a dated snapshot and a dated CSV export."""
    folder = stable_folder(spark, source_tag(base), "analysis")
    cohort = Linkage(spark, base).cohort
    snap = write_dated_snapshot(cohort, f"{folder}/snapshot", run_date)
    export_dated_csv(snap.drop("run_date"), f"{folder}/export", "analysis_table", run_date)
    return snap.select("dna_aliquot_number_1_lv_id", "mrn", "ch_status", "bmi", "os_months", "os_event", "run_date")
