"""Features: body composition, scaled and banded features, CH profiles.

The analysis table (``build_features``) joins each linked row to its
patient's current CH profile and adds body-composition features and their
per-SD scaled versions. SDs are taken over all linked rows before that join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline.functions.measures import BMI_THREE_LABELS, below_cut_by_group
from cohortline.functions.variables import set_labels, set_levels
from cohortline.operators.ordered import global_row_number
from cohortline.plans.linkage import CURRENT_CALLS_SQL, LINK_COHORT_SQL, PATIENT_CH_PROFILE_SQL, Linkage
from cohortline.session import bounded_broadcast, inputs_fingerprint, path_exists, source_tag, stable_folder
from cohortline.sources.extracts import extract_path
from cohortline.sources.snapshots import write_dated_snapshot

ID = "dna_aliquot_number_1_lv_id"
AREAS = ("muscle_cm2", "imat_cm2", "vat_cm2", "sat_cm2")
# Sarcopenia cut points of the muscle index (cm²/m²) by sex.
SMI_CUTS = {"Female": 38.5, "Male": 52.4}
# Myosteatosis cut points of muscle density (HU) below and from BMI 25.
HU_CUT_LEAN, HU_CUT_HEAVY, HU_BMI_EDGE = 41.0, 33.0, 25.0
VISCERAL_RATIO_CUT = 0.4

TERTILE_FEATURES = (
    "smi", "vat_cm2_index", "sat_cm2_index", "imat_cm2_index", "tat_cm2_index", "muscle_hu",
    "vat_cm2", "sat_cm2", "imat_cm2", "tat_cm2", "v_s_ratio", "muscle_proportion",
    "vat_proportion", "sat_proportion", "imat_proportion",
)
SD_FEATURES = (
    "muscle_hu", "muscle_cm2", "vat_cm2", "sat_cm2", "imat_cm2", "tat_cm2", "smi",
    "vat_cm2_index", "sat_cm2_index", "imat_cm2_index", "tat_cm2_index", "muscle_proportion",
    "vat_proportion", "sat_proportion", "imat_proportion",
)
# Scaled features carried into the analysis table.
MODEL_SD_FEATURES = (
    "muscle_hu", "tat_cm2_index", "smi", "vat_cm2_index", "sat_cm2_index", "imat_cm2_index",
    "muscle_proportion", "vat_proportion", "sat_proportion", "imat_proportion",
)
TERTILE_LABELS = ("Low", "Medium", "High")
PROFILE = "_profile"

#: Names that display tables give to variables; others keep their own.
LABELS = {
    "age_at_diagnosis_num": "Patient age",
    "sex": "Sex",
    "race": "Race",
    "ethnicity_src_desc": "Ethnicity",
    "ch_status": "CH status",
    "bmi": "BMI (kg/m², continuous)",
    "bmi_cat": "BMI (kg/m², categorical)",
    "os_event": "Deaths",
    "smi": "SMI",
    "sarcopenia": "Sarcopenia",
    "v_s_ratio": "V/S ratio",
    "visceral_obesity": "Visceral obesity",
    "smi_sd": "SMI",
    "vat_cm2_index_sd": "VAT (index)",
    "sat_cm2_index_sd": "SAT (index)",
    "imat_cm2_index_sd": "IMAT (index)",
    "tat_cm2_index_sd": "TAT (index)",
    "muscle_proportion_sd": "Muscle proportion",
    "vat_proportion_sd": "VAT proportion",
    "sat_proportion_sd": "SAT proportion",
    "imat_proportion_sd": "IMAT proportion",
}
#: Levels of the text variables, the baseline first.
LEVELS = {
    "sex": ("Female",),
    "race": ("White",),
    "ch_status": ("No CH",),
    "bmi_cat": BMI_THREE_LABELS,
    "sarcopenia": ("≥ cutoff",),
    "myosteatosis": ("No myosteatosis",),
    "visceral_obesity": ("Not viscerally obese",),
}

# Extracts the analysis table is built from.
ANALYSIS_INPUTS = ("manifest", "ch_calls", "sample_requests", "registry", "vital_status", "body_comp", "vitals")

# The same results stated as SQL (DuckDB dialect, tables as views under their names).
BODY_FEATURES_SQL = f"""
WITH lc AS ({LINK_COHORT_SQL}),
x AS (
  SELECT *, CASE WHEN height_m * height_m = 0 THEN NULL ELSE muscle_cm2 / (height_m * height_m) END AS smi,
         CASE WHEN height_m * height_m = 0 THEN NULL ELSE imat_cm2 / (height_m * height_m) END AS imat_cm2_index,
         CASE WHEN height_m * height_m = 0 THEN NULL ELSE vat_cm2 / (height_m * height_m) END AS vat_cm2_index,
         CASE WHEN height_m * height_m = 0 THEN NULL ELSE sat_cm2 / (height_m * height_m) END AS sat_cm2_index,
         muscle_cm2 + vat_cm2 + sat_cm2 + imat_cm2 AS total
  FROM lc),
y AS (
  SELECT *, CASE WHEN sat_cm2 = 0 THEN NULL ELSE vat_cm2 / sat_cm2 END AS v_s_ratio FROM x)
SELECT dna_aliquot_number_1_lv_id, mrn, smi, imat_cm2_index, vat_cm2_index, sat_cm2_index,
  CASE WHEN smi IS NULL OR sex IS NULL OR sex NOT IN ('Female', 'Male') THEN NULL
       WHEN (sex = 'Female' AND smi < 38.5) OR (sex = 'Male' AND smi < 52.4) THEN 'Sarcopenia' ELSE '≥ cutoff' END AS sarcopenia,
  CASE WHEN muscle_hu IS NULL OR bmi IS NULL THEN NULL
       WHEN (muscle_hu < 41 AND bmi < 25) OR (muscle_hu < 33 AND bmi >= 25) THEN 'Myosteatosis' ELSE 'No myosteatosis' END AS myosteatosis,
  vat_cm2 + sat_cm2 + imat_cm2 AS tat_cm2,
  vat_cm2_index + sat_cm2_index + imat_cm2_index AS tat_cm2_index,
  v_s_ratio,
  CASE WHEN v_s_ratio IS NULL THEN NULL WHEN v_s_ratio > 0.4 THEN 'Viscerally obese' ELSE 'Not viscerally obese' END AS visceral_obesity,
  CASE WHEN total = 0 THEN NULL ELSE muscle_cm2 / total END AS muscle_proportion,
  CASE WHEN total = 0 THEN NULL ELSE vat_cm2 / total END AS vat_proportion,
  CASE WHEN total = 0 THEN NULL ELSE sat_cm2 / total END AS sat_proportion,
  CASE WHEN total = 0 THEN NULL ELSE imat_cm2 / total END AS imat_proportion
FROM y
"""

COHORT_PATIENTS_SQL = f"""
SELECT DISTINCT lc.mrn, pcp.n_calls FROM ({LINK_COHORT_SQL}) lc JOIN ({PATIENT_CH_PROFILE_SQL}) pcp USING (mrn)
"""

MUTATIONS_PER_PATIENT_SQL = f"""
SELECT n_calls, count(*) AS patients FROM ({COHORT_PATIENTS_SQL}) GROUP BY n_calls
"""

GENE_PREVALENCE_SQL = f"""
WITH pts AS ({COHORT_PATIENTS_SQL}),
calls AS ({CURRENT_CALLS_SQL}),
linked AS (
  SELECT DISTINCT m.mrn, c.gene FROM calls c JOIN (SELECT DISTINCT source_sample_id, mrn FROM manifest) m USING (source_sample_id)
  WHERE c.gene IS NOT NULL AND m.mrn IN (SELECT mrn FROM pts))
SELECT gene, count(*) AS carriers, (SELECT count(*) FROM pts) AS patients,
       100.0 * count(*) / (SELECT count(*) FROM pts) AS pct
FROM linked GROUP BY gene
"""

WHITE_SUBGROUP_SQL = f"""
SELECT lc.dna_aliquot_number_1_lv_id, lc.mrn, pcp.ch_status, lc.sex, lc.age_at_diagnosis_num, lc.bmi, lc.bmi_cat,
       lc.os_months, lc.os_event
FROM ({LINK_COHORT_SQL}) lc JOIN ({PATIENT_CH_PROFILE_SQL}) pcp USING (mrn)
WHERE lc.race = 'White'
"""

WIDE_FEATURES_SQL = f"""
SELECT lc.*, bf.* EXCLUDE (dna_aliquot_number_1_lv_id, mrn)
FROM ({LINK_COHORT_SQL}) lc JOIN ({BODY_FEATURES_SQL}) bf USING (dna_aliquot_number_1_lv_id)
"""

ANALYSIS_SQL = f"""
SELECT w.* EXCLUDE (ch_status), p.ch_status, p.patient_l_ch, p.n_calls
FROM ({WIDE_FEATURES_SQL}) w JOIN ({PATIENT_CH_PROFILE_SQL}) p USING (mrn)
"""


BUILD_FEATURES_SQL = f"""
WITH w AS ({WIDE_FEATURES_SQL}),
sd AS (SELECT {", ".join(f"stddev_samp({c}) AS sd_{c}" for c in MODEL_SD_FEATURES)} FROM w),
a AS (SELECT w.*, sd.* FROM w CROSS JOIN sd),
p AS ({PATIENT_CH_PROFILE_SQL})
SELECT a.dna_aliquot_number_1_lv_id, a.mrn, p.ch_status, p.patient_l_ch, p.n_calls, a.sex, a.race, a.ethnicity_src_desc,
       a.age_at_diagnosis_num, a.bmi, a.bmi_cat, a.os_months, a.os_event, a.smi, a.sarcopenia, a.myosteatosis,
       a.v_s_ratio, a.visceral_obesity,
       {", ".join(f"CASE WHEN sd_{c} IS NULL OR sd_{c} = 0 THEN NULL ELSE {c} / sd_{c} END AS {c}_sd" for c in MODEL_SD_FEATURES)}
FROM a JOIN p USING (mrn)
"""


def _long_sql(names: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT dna_aliquot_number_1_lv_id, '{n}' AS feature, CAST({n} AS DOUBLE) AS value FROM w" for n in names
    )


TERTILES_SQL = f"""
WITH w AS ({WIDE_FEATURES_SQL}),
l AS ({_long_sql(TERTILE_FEATURES)}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY feature ORDER BY value, dna_aliquot_number_1_lv_id) AS k,
         count(*) OVER (PARTITION BY feature) AS n
  FROM l WHERE value IS NOT NULL),
t AS (
  SELECT *, n // 3 AS q, n - 3 * (n // 3) AS rem FROM r)
SELECT dna_aliquot_number_1_lv_id, feature, value,
  CASE WHEN (CASE WHEN k <= rem * (q + 1) THEN CAST(ceil(k / (q + 1)) AS BIGINT)
                  ELSE rem + CAST(ceil((k - rem * (q + 1)) / q) AS BIGINT) END) = 1 THEN 'Low'
       WHEN (CASE WHEN k <= rem * (q + 1) THEN CAST(ceil(k / (q + 1)) AS BIGINT)
                  ELSE rem + CAST(ceil((k - rem * (q + 1)) / q) AS BIGINT) END) = 2 THEN 'Medium'
       ELSE 'High' END AS tertile
FROM t
UNION ALL
SELECT dna_aliquot_number_1_lv_id, feature, value, NULL FROM l WHERE value IS NULL
"""

SD_SCALING_SQL = f"""
WITH w AS ({WIDE_FEATURES_SQL}),
l AS ({_long_sql(SD_FEATURES)}),
s AS (SELECT feature, stddev_samp(value) AS sd FROM l GROUP BY feature)
SELECT l.dna_aliquot_number_1_lv_id, l.feature, l.value, s.sd,
       CASE WHEN s.sd IS NULL OR s.sd = 0 THEN NULL ELSE l.value / s.sd END AS scaled
FROM l JOIN s USING (feature)
"""

COHORT_CALLS_SQL = f"""
SELECT DISTINCT m.mrn, c.gene, c.variant_p
FROM ({CURRENT_CALLS_SQL}) c JOIN (SELECT DISTINCT source_sample_id, mrn FROM manifest) m USING (source_sample_id)
WHERE c.gene IS NOT NULL
"""

GENE_MATRIX_SQL = f"""
WITH pts AS (SELECT DISTINCT mrn FROM ({ANALYSIS_SQL})),
pairs AS (SELECT DISTINCT mrn, gene FROM ({COHORT_CALLS_SQL}) WHERE mrn IN (SELECT mrn FROM pts)),
levels AS (SELECT DISTINCT gene FROM pairs)
SELECT p.mrn, l.gene, CASE WHEN x.mrn IS NULL THEN 0 ELSE 1 END AS present
FROM pts p CROSS JOIN levels l LEFT JOIN pairs x ON x.mrn = p.mrn AND x.gene = l.gene
"""

VARIANT_MATRIX_SQL = f"""
WITH pts AS (SELECT DISTINCT mrn FROM ({ANALYSIS_SQL})),
pairs AS (
  SELECT DISTINCT mrn, gene || '_' || coalesce(variant_p, 'NA') AS mutation_variant
  FROM ({COHORT_CALLS_SQL}) WHERE mrn IN (SELECT mrn FROM pts)),
levels AS (SELECT DISTINCT mutation_variant FROM pairs)
SELECT p.mrn, l.mutation_variant, CASE WHEN x.mrn IS NULL THEN 0 ELSE 1 END AS present
FROM pts p CROSS JOIN levels l LEFT JOIN pairs x ON x.mrn = p.mrn AND x.mutation_variant = l.mutation_variant
"""

CARRIER_LISTING_SQL = f"""
WITH a AS ({ANALYSIS_SQL}),
calls AS (
  SELECT m.mrn, c.gene, c.variant_p
  FROM ({CURRENT_CALLS_SQL}) c JOIN (SELECT DISTINCT source_sample_id, mrn FROM manifest) m USING (source_sample_id)
  WHERE c.gene IS NOT NULL)
SELECT a.mrn, calls.gene, calls.variant_p, a.os_event, a.os_months, a.sex, a.race, a.ethnicity_src_desc,
       a.myosteatosis, a.sarcopenia, a.bmi
FROM a JOIN calls USING (mrn)
WHERE a.patient_l_ch = 'L-CH'
"""

BODY_FEATURE_COLUMNS = [
    ID, "mrn", "smi", "imat_cm2_index", "vat_cm2_index", "sat_cm2_index", "sarcopenia",
    "myosteatosis", "tat_cm2", "tat_cm2_index", "v_s_ratio", "visceral_obesity",
    "muscle_proportion", "vat_proportion", "sat_proportion", "imat_proportion",
]
ANALYSIS_COLUMNS = [
    ID, "mrn", "ch_status", "patient_l_ch", "n_calls", "sex", "race", "ethnicity_src_desc",
    "age_at_diagnosis_num", "bmi", "bmi_cat", "os_months", "os_event", "smi", "sarcopenia",
    "myosteatosis", "v_s_ratio", "visceral_obesity", *[f"{f}_sd" for f in MODEL_SD_FEATURES],
]


def add_body_features(cohort: DataFrame) -> DataFrame:
    """Height-indexed areas, sarcopenia, myosteatosis, fat totals, shares."""
    m2 = F.col("height_m") * F.col("height_m")
    idx = {
        "smi": F.try_divide(F.col("muscle_cm2"), m2),
        "imat_cm2_index": F.try_divide(F.col("imat_cm2"), m2),
        "vat_cm2_index": F.try_divide(F.col("vat_cm2"), m2),
        "sat_cm2_index": F.try_divide(F.col("sat_cm2"), m2),
    }
    total = F.col("muscle_cm2") + F.col("vat_cm2") + F.col("sat_cm2") + F.col("imat_cm2")
    hu, b = F.col("muscle_hu"), F.col("bmi")
    out = cohort.withColumns(idx).withColumns(
        {
            "sarcopenia": below_cut_by_group(F.col("smi"), F.col("sex"), SMI_CUTS, "Sarcopenia", "≥ cutoff"),
            "myosteatosis": F.when(hu.isNull() | b.isNull(), F.lit(None).cast(T.StringType()))
            .when(((hu < HU_CUT_LEAN) & (b < HU_BMI_EDGE)) | ((hu < HU_CUT_HEAVY) & (b >= HU_BMI_EDGE)), F.lit("Myosteatosis"))
            .otherwise(F.lit("No myosteatosis")),
            "tat_cm2": F.col("vat_cm2") + F.col("sat_cm2") + F.col("imat_cm2"),
            "tat_cm2_index": F.col("vat_cm2_index") + F.col("sat_cm2_index") + F.col("imat_cm2_index"),
            "v_s_ratio": F.try_divide(F.col("vat_cm2"), F.col("sat_cm2")),
            "muscle_proportion": F.try_divide(F.col("muscle_cm2"), total),
            "vat_proportion": F.try_divide(F.col("vat_cm2"), total),
            "sat_proportion": F.try_divide(F.col("sat_cm2"), total),
            "imat_proportion": F.try_divide(F.col("imat_cm2"), total),
        }
    )
    return out.withColumn(
        "visceral_obesity",
        F.when(F.col("v_s_ratio").isNull(), F.lit(None).cast(T.StringType()))
        .when(F.col("v_s_ratio") > VISCERAL_RATIO_CUT, F.lit("Viscerally obese"))
        .otherwise(F.lit("Not viscerally obese")),
    )


def feature_sds(features: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """One row: the sample SD of each feature over its non-null values."""
    return features.agg(*[F.stddev_samp(c).alias(f"_sd_{c}") for c in names])


def scaled(value: Column, sd: Column) -> Column:
    """value / sd, not centred; null for a null or zero SD."""
    return F.when(sd.isNotNull() & (sd != 0), value / sd)


def add_scaled_features(features: DataFrame, names: tuple[str, ...]) -> DataFrame:
    sds = feature_sds(features, names)
    # One row of SDs: broadcasting it has a fixed, proven size.
    j = features.crossJoin(F.broadcast(sds))
    return j.withColumns({f"{c}_sd": scaled(F.col(c), F.col(f"_sd_{c}")) for c in names}).drop(
        *[f"_sd_{c}" for c in names]
    )


def long_features(features: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """(id, feature, value) rows, nulls kept."""
    return features.select(ID, *[F.col(c).cast(T.DoubleType()).alias(c) for c in names]).unpivot(
        ID, list(names), "feature", "value"
    )


def scale_long(features: DataFrame, names: tuple[str, ...] = SD_FEATURES) -> DataFrame:
    sds = feature_sds(features, names)
    stacked = ", ".join(f"'{c}', `_sd_{c}`" for c in names)
    sd_rows = sds.select(F.expr(f"stack({len(names)}, {stacked}) as (feature, sd)"))
    longf = long_features(features, names)
    return longf.join(F.broadcast(sd_rows), "feature").select(
        ID, "feature", "value", "sd", scaled(F.col("value"), F.col("sd")).alias("scaled")
    )


def tertiles(features: DataFrame, names: tuple[str, ...] = TERTILE_FEATURES) -> DataFrame:
    """Equal-count thirds per feature, ranked by (value, id) over all rows.

    Ranks come from the range-partitioned running count, so no feature's
    values are gathered into one task.
    """
    longf = long_features(features, names)
    present = longf.where(F.col("value").isNotNull())
    ranked = global_row_number(present, ["feature"], ["value", ID], "k")
    counts = present.groupBy("feature").agg(F.count("*").alias("n"))
    q = F.floor(F.col("n") / 3)
    r = F.col("n") - q * 3
    k = F.col("k")
    big = r * (q + 1)
    tile = F.when(k <= big, F.ceil(k / (q + 1))).otherwise(r + F.ceil((k - big) / q))
    labelled = ranked.join(F.broadcast(counts), "feature").withColumn(
        "tertile", F.element_at(F.array(*[F.lit(x) for x in TERTILE_LABELS]), tile.cast("int"))
    )
    nulls = longf.where(F.col("value").isNull()).withColumn("tertile", F.lit(None).cast(T.StringType()))
    return labelled.select(ID, "feature", "value", "tertile").unionByName(nulls.select(ID, "feature", "value", "tertile"))


def approx_tertile_cuts(features: DataFrame, names: tuple[str, ...] = TERTILE_FEATURES, accuracy: int = 10_000) -> DataFrame:
    """Approximate 1/3 and 2/3 cut points per feature with exact counts.

    ``percentile_approx`` keeps a bounded sketch per feature, so the work is
    one map-side-combined aggregation whatever the row count; the rank error
    is at most n / accuracy.
    """
    longf = long_features(features, names)
    return longf.groupBy("feature").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", [1.0 / 3.0, 2.0 / 3.0], accuracy).alias("_cuts"),
    ).select("feature", "n", F.col("_cuts")[0].alias("cut_low"), F.col("_cuts")[1].alias("cut_high"))


# --- CH profile ---------------------------------------------------------------

def linked_calls(calls: DataFrame, manifest: DataFrame) -> DataFrame:
    """Current calls of shipped samples, each attached to its manifest mrn."""
    shipped = manifest.select("source_sample_id", "mrn").distinct()
    return calls.join(shipped, "source_sample_id")


def ch_profile(linked: DataFrame) -> DataFrame:
    """Per patient: overall CH status, lymphoid CH flag, call and gene counts."""
    any_ch = F.max((F.col("ch_status") == "CH").cast("int")) == 1
    any_no = F.max((F.col("ch_status") == "No CH").cast("int")) == 1
    return linked.groupBy("mrn").agg(
        F.when(any_ch, F.lit("CH")).when(any_no, F.lit("No CH")).alias("ch_status"),
        F.when(F.max(F.col("l_ch").cast("int")) == 1, F.lit("L-CH")).alias("patient_l_ch"),
        F.when(F.count("gene") > 0, F.count("*")).cast(T.LongType()).alias("n_calls"),
        F.countDistinct("gene").cast(T.LongType()).alias("n_genes"),
    )


def attach_profile(rows: DataFrame, profile: DataFrame) -> DataFrame:
    """All rows, each with its patient's profile as a struct; null where there is none.

    Rows that were just joined by mrn lie by mrn already, so only the profiles are shuffled.
    """
    packed = profile.select("mrn", F.struct(*[c for c in profile.columns if c != "mrn"]).alias(PROFILE))
    return rows.join(packed, "mrn", "left")


def unpack_profile(rows: DataFrame) -> DataFrame:
    """The rows whose patient has a profile, with its columns in place of their own of the same name."""
    names = rows.schema[PROFILE].dataType.names
    return rows.where(F.col(PROFILE).isNotNull()).select(
        *[c for c in rows.columns if c != PROFILE and c not in names], f"{PROFILE}.*"
    )


class Features:
    """Feature stages over one input folder, built lazily and shared."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self.link = Linkage(spark, base)
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def _persisted(self, name: str, build) -> DataFrame:
        """A stage output written once per (inputs, code) version and reused
        while neither changes; reading it back also cuts the lineage."""
        inputs = [extract_path(self.base, n) for n in ANALYSIS_INPUTS]
        key = inputs_fingerprint(self.spark, inputs)
        path = stable_folder(self.spark, source_tag(self.base), name, key)
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            build().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @property
    def profiled(self) -> DataFrame:
        """Linked rows with all body-composition features, and their patient's CH profile in one column."""
        return self._get(
            "profiled",
            lambda: self._persisted("body_features", lambda: attach_profile(add_body_features(self.link.cohort), self.profile)),
        )

    @property
    def body(self) -> DataFrame:
        """Linked rows with all body-composition features (wide)."""
        return self.profiled.drop(PROFILE)

    @property
    def linked(self) -> DataFrame:
        return self._get("linked", lambda: linked_calls(self.link.calls, self.link.x.manifest))

    @property
    def profile(self) -> DataFrame:
        return self._get("profile", lambda: ch_profile(self.linked))

    @property
    def analysis(self) -> DataFrame:
        """The analysis table with every feature kept (a superset of the
        published ``build_features`` columns)."""

        def build():
            # The analysis table is a persisted stage output: descriptive and
            # model jobs read it several times, and its lineage spans the
            # whole linkage.
            wide = add_scaled_features(self.profiled, MODEL_SD_FEATURES)
            table = self._persisted("analysis_table", lambda: unpack_profile(wide))
            return set_levels(set_labels(table, LABELS), LEVELS)

        return self._get("analysis", build)

    def cohort_patients(self) -> DataFrame:
        return self.analysis.select("mrn").distinct()

    def cohort_calls(self) -> DataFrame:
        """Linked calls with a gene, of analysis-cohort patients."""
        return self.linked.where(F.col("gene").isNotNull()).join(self.cohort_patients(), "mrn", "left_semi")


def presence_matrix(patients: DataFrame, pairs: DataFrame, level: str) -> DataFrame:
    """Zero-filled patient-by-level presence in long form.

    The zero-filled matrix is, by definition, every patient paired with every
    level found. Each patient carries the few levels it has, so the matrix is
    written where it is made and never shuffled; the level list is broadcast
    only after its size is checked.
    """
    levels = pairs.select(level).distinct()
    held = pairs.groupBy("mrn").agg(F.collect_set(level).alias("_held"))
    # Patients are few bytes but many cells: a given number of partitions keeps them spread.
    parts = int(patients.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = patients.join(held, "mrn", "left").repartition(parts)
    present = F.coalesce(F.array_contains("_held", F.col(level)), F.lit(False))
    return rows.crossJoin(bounded_broadcast(levels, 200_000)).select("mrn", level, present.cast(T.IntegerType()).alias("present"))


def body_composition_features(spark: SparkSession, base: str) -> DataFrame:
    """Body-composition features for each linked analysis row."""
    return Features(spark, base).body.select(*BODY_FEATURE_COLUMNS)


def feature_sd_scaling(spark: SparkSession, base: str) -> DataFrame:
    """Fifteen features per one sample SD, not centred, in long form."""
    return scale_long(Features(spark, base).body)


def feature_tertiles(spark: SparkSession, base: str) -> DataFrame:
    """Fifteen features cut into equal-count thirds, in long form."""
    return tertiles(Features(spark, base).body)


def approx_feature_tertile_cuts(spark: SparkSession, base: str) -> DataFrame:
    """Approximate tertile cut points of the fifteen features."""
    return approx_tertile_cuts(Features(spark, base).body)


def patient_ch_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per-patient summary of current CH calls."""
    return Features(spark, base).profile


def build_features(spark: SparkSession, base: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """The analysis table, written as a dated snapshot and read back."""
    table = Features(spark, base).analysis.select(*ANALYSIS_COLUMNS)
    snap = write_dated_snapshot(table, stable_folder(spark, source_tag(base), "analysis_features"), run_date)
    return snap.drop("run_date")


def gene_indicator_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Patient-by-gene presence of current CH mutations, zero-filled."""
    f = Features(spark, base)
    return presence_matrix(f.cohort_patients(), f.cohort_calls(), "gene")


def variant_indicator_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Patient-by-variant presence of current CH mutations, zero-filled."""
    f = Features(spark, base)
    calls = f.cohort_calls().withColumn(
        "mutation_variant", F.concat(F.col("gene"), F.lit("_"), F.coalesce(F.col("variant_p"), F.lit("NA")))
    )
    return presence_matrix(f.cohort_patients(), calls, "mutation_variant")


def gene_prevalence(spark: SparkSession, base: str) -> DataFrame:
    """Carriers and percentage of cohort patients per mutated gene."""
    f = Features(spark, base)
    total = f.cohort_patients().agg(F.count("*").alias("patients"))
    carriers = f.cohort_calls().select("mrn", "gene").distinct().groupBy("gene").agg(F.count("*").alias("carriers"))
    return carriers.crossJoin(F.broadcast(total)).select(
        "gene", "carriers", "patients", (F.lit(100.0) * F.col("carriers") / F.col("patients")).alias("pct")
    )


def mutations_per_patient_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Number of cohort patients per number of current CH calls."""
    f = Features(spark, base)
    per = f.analysis.select("mrn", "n_calls").distinct()
    return per.groupBy("n_calls").agg(F.count("*").alias("patients"))


def carrier_listing(spark: SparkSession, base: str) -> DataFrame:
    """Lymphoid-CH patients with each current variant and their traits."""
    f = Features(spark, base)
    carriers = f.analysis.where(F.col("patient_l_ch") == "L-CH")
    calls = f.linked.where(F.col("gene").isNotNull()).select("mrn", "gene", "variant_p")
    return carriers.join(calls, "mrn").select(
        "mrn", "gene", "variant_p", "os_event", "os_months", "sex", "race", "ethnicity_src_desc",
        "myosteatosis", "sarcopenia", "bmi",
    )


def white_subgroup_cohort(spark: SparkSession, base: str) -> DataFrame:
    """The analysis table cut to White patients, for sensitivity analyses."""
    return Features(spark, base).analysis.where(F.col("race") == "White").select(
        ID, "mrn", "ch_status", "sex", "age_at_diagnosis_num", "bmi", "bmi_cat", "os_months", "os_event"
    )
