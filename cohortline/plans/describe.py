"""Descriptive jobs: variable kinds, group summaries, tests, box statistics,
histograms and the screening feasibility profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline.operators.hypothesis import contingency_tests, rank_sum_tests
from cohortline.operators.summary import (
    box_stats,
    categorical_summary,
    continuous_summary,
    fixed_width_histogram,
    to_long,
)
from cohortline.plans.features import ANALYSIS_SQL, Features
from cohortline.plans.screening import Screening
from cohortline.session import cut_lineage

GROUPS = ("No CH", "CH")
OVERALL = "Overall"
CONTINUOUS = ("age_at_diagnosis_num", "bmi", "smi", "muscle_hu", "v_s_ratio", "os_months")
CATEGORICAL = ("sex", "race", "ethnicity_src_desc", "bmi_cat", "sarcopenia", "myosteatosis", "visceral_obesity", "os_event")
KIND_VARIABLES = (
    "age_at_diagnosis_num", "sex", "race", "ethnicity_src_desc", "bmi", "bmi_cat", "sarcopenia",
    "myosteatosis", "visceral_obesity", "os_event", "os_months", "smi", "muscle_hu", "v_s_ratio", "n_calls",
)
BOX_FEATURES = ("smi", "muscle_hu", "vat_cm2_index", "sat_cm2_index", "imat_cm2_index")
CATEGORICAL_LIMIT = 10

# The same results stated as SQL (DuckDB dialect, tables as views under their names).
BOX_STATS_SQL = f"""
WITH a AS ({ANALYSIS_SQL}),
l AS (
  {" UNION ALL ".join(f"SELECT '{f}' AS feature, ch_status AS grp, CAST({f} AS DOUBLE) AS value FROM a" for f in BOX_FEATURES)}),
v AS (SELECT * FROM l WHERE value IS NOT NULL AND grp IN ('No CH', 'CH')),
q AS (
  SELECT feature, grp, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM v GROUP BY 1, 2),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.feature, f.grp AS "group", f.n, f.q1, f.median, f.q3,
       min(v.value) FILTER (WHERE v.value >= f.lo) AS whisker_low,
       max(v.value) FILTER (WHERE v.value <= f.hi) AS whisker_high,
       count(*) FILTER (WHERE v.value < f.lo OR v.value > f.hi) AS n_outliers
FROM f JOIN v USING (feature, grp)
GROUP BY f.feature, f.grp, f.n, f.q1, f.median, f.q3
"""

def _kinds_sql() -> str:
    text = {"sex", "race", "ethnicity_src_desc", "bmi_cat", "sarcopenia", "myosteatosis", "visceral_obesity"}
    parts = []
    for v in KIND_VARIABLES:
        if v in text:
            kind = (f"CASE WHEN count(DISTINCT lower({v})) = 2 AND count(*) FILTER (WHERE {v} IS NOT NULL AND lower({v}) NOT IN ('yes', 'no')) = 0 "
                    f"THEN 'dichotomous' ELSE 'categorical' END")
        else:
            kind = (f"CASE WHEN count(DISTINCT {v}) = 2 AND min({v}) = 0 AND max({v}) = 1 THEN 'dichotomous' "
                    f"WHEN count(DISTINCT {v}) < 10 THEN 'categorical' ELSE 'continuous' END")
        parts.append(f"SELECT '{v}' AS variable, count(DISTINCT {v}) AS n_distinct, {kind} AS kind FROM a")
    return f"WITH a AS ({ANALYSIS_SQL}) " + " UNION ALL ".join(parts)


KINDS_SQL = _kinds_sql()

# Test choice and statistic per variable (tail probabilities are not expressible in DuckDB SQL).
GROUP_TESTS_SQL = f"""
WITH a AS (SELECT * FROM ({ANALYSIS_SQL}) WHERE ch_status IN ('No CH', 'CH')),
cont AS (
  {" UNION ALL ".join(f"SELECT '{v}' AS variable, ch_status AS grp, CAST({v} AS DOUBLE) AS value FROM a WHERE {v} IS NOT NULL" for v in CONTINUOUS)}),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY variable ORDER BY value)
            + (count(*) OVER (PARTITION BY variable, value) - 1) / 2.0 AS midrank
  FROM cont),
rs AS (
  SELECT variable, 'rank_sum' AS method,
         CASE WHEN count(*) FILTER (WHERE grp = 'No CH') = 0 OR count(*) FILTER (WHERE grp = 'CH') = 0 THEN NULL
              ELSE sum(midrank) FILTER (WHERE grp = 'No CH')
                   - count(*) FILTER (WHERE grp = 'No CH') * (count(*) FILTER (WHERE grp = 'No CH') + 1) / 2.0 END AS statistic,
         CAST(NULL AS DOUBLE) AS df
  FROM ranked GROUP BY variable),
cat AS (
  {" UNION ALL ".join(f"SELECT '{v}' AS variable, ch_status AS grp, CAST({v} AS VARCHAR) AS level FROM a WHERE {v} IS NOT NULL" for v in CATEGORICAL)}),
cells AS (
  SELECT variable, level, count(*) FILTER (WHERE grp = 'No CH') AS o1, count(*) FILTER (WHERE grp = 'CH') AS o2
  FROM cat GROUP BY 1, 2),
marg AS (
  SELECT *, sum(o1) OVER (PARTITION BY variable) AS c1, sum(o2) OVER (PARTITION BY variable) AS c2,
         count(*) OVER (PARTITION BY variable) AS levels
  FROM cells),
ex AS (SELECT *, (o1 + o2) * c1 / (c1 + c2) AS e1, (o1 + o2) * c2 / (c1 + c2) AS e2 FROM marg),
ct AS (
  SELECT variable,
         CASE WHEN min(least(e1, e2)) >= 5 THEN 'chi_square' ELSE 'fisher' END AS method,
         CASE WHEN min(least(e1, e2)) >= 5 AND max(levels) >= 2 AND max(c1) > 0 AND max(c2) > 0
              THEN sum((o1 - e1) * (o1 - e1) / e1 + (o2 - e2) * (o2 - e2) / e2) END AS statistic,
         CASE WHEN min(least(e1, e2)) >= 5 AND max(levels) >= 2 AND max(c1) > 0 AND max(c2) > 0
              THEN CAST(max(levels) - 1 AS DOUBLE) END AS df
  FROM ex GROUP BY variable)
SELECT * FROM rs UNION ALL SELECT * FROM ct
"""

CATEGORICAL_SUMMARY_SQL = f"""
WITH a AS (SELECT * FROM ({ANALYSIS_SQL}) WHERE ch_status IS NOT NULL),
g AS (SELECT *, ch_status AS grp FROM a UNION ALL SELECT *, 'Overall' FROM a),
l AS (
  {" UNION ALL ".join(f"SELECT '{v}' AS variable, grp, CAST({v} AS VARCHAR) AS level FROM g" for v in CATEGORICAL)}),
groups AS (SELECT * FROM (VALUES ('No CH'), ('CH'), ('Overall')) t(grp)),
vars AS (SELECT * FROM (VALUES {", ".join(f"('{v}')" for v in CATEGORICAL)}) t(variable)),
levels AS (SELECT DISTINCT variable, level FROM l WHERE level IS NOT NULL),
cnt AS (SELECT variable, grp, level, count(*) AS n FROM l GROUP BY ALL),
den AS (SELECT variable, grp, count(level) AS d FROM l GROUP BY ALL)
SELECT lv.variable, gr.grp AS "group", lv.level, coalesce(c.n, 0) AS n,
       CASE WHEN d.d > 0 THEN 100.0 * coalesce(c.n, 0) / d.d END AS pct
FROM levels lv CROSS JOIN groups gr
LEFT JOIN cnt c ON c.variable = lv.variable AND c.grp = gr.grp AND c.level = lv.level
LEFT JOIN den d ON d.variable = lv.variable AND d.grp = gr.grp
UNION ALL
SELECT v.variable, gr.grp, NULL, coalesce(c.n, 0), NULL
FROM vars v CROSS JOIN groups gr
LEFT JOIN cnt c ON c.variable = v.variable AND c.grp = gr.grp AND c.level IS NULL
"""

CONTINUOUS_SUMMARY_SQL = f"""
WITH a AS (SELECT * FROM ({ANALYSIS_SQL}) WHERE ch_status IS NOT NULL),
g AS (SELECT *, ch_status AS grp FROM a UNION ALL SELECT *, 'Overall' FROM a),
l AS (
  {" UNION ALL ".join(f"SELECT '{v}' AS variable, grp, CAST({v} AS DOUBLE) AS value FROM g" for v in CONTINUOUS)}),
r AS (
  SELECT variable, grp, value, row_number() OVER (PARTITION BY variable, grp ORDER BY value) AS k,
         count(*) OVER (PARTITION BY variable, grp) AS n
  FROM l WHERE value IS NOT NULL),
pos AS (
  SELECT variable, grp, n, p,
         CASE WHEN (n * num) % den = 0 THEN n * num // den ELSE n * num // den + 1 END AS lo,
         CASE WHEN (n * num) % den = 0 THEN least(n * num // den + 1, n) ELSE n * num // den + 1 END AS hi
  FROM (SELECT DISTINCT variable, grp, n FROM r)
  CROSS JOIN (VALUES (0.25, 1, 4), (0.5, 1, 2), (0.75, 3, 4)) t(p, num, den)),
qv AS (
  SELECT pos.variable, pos.grp, pos.p,
         (max(r.value) FILTER (WHERE r.k = pos.lo) + max(r.value) FILTER (WHERE r.k = pos.hi)) / 2 AS q
  FROM pos JOIN r ON r.variable = pos.variable AND r.grp = pos.grp AND r.k IN (pos.lo, pos.hi)
  GROUP BY 1, 2, 3),
grid AS (
  SELECT * FROM (VALUES {", ".join(f"('{v}')" for v in CONTINUOUS)}) v(variable)
  CROSS JOIN (VALUES ('No CH'), ('CH'), ('Overall')) g(grp)),
base AS (
  SELECT variable, grp, count(value) AS n, count(*) FILTER (WHERE value IS NULL) AS n_missing, min(value) AS min,
         max(value) AS max, stddev_samp(value) AS sd
  FROM l GROUP BY 1, 2)
SELECT grid.variable, grid.grp AS "group", coalesce(b.n, 0) AS n, coalesce(b.n_missing, 0) AS n_missing,
       (SELECT q FROM qv WHERE qv.variable = grid.variable AND qv.grp = grid.grp AND p = 0.5) AS median,
       (SELECT q FROM qv WHERE qv.variable = grid.variable AND qv.grp = grid.grp AND p = 0.25) AS p25,
       (SELECT q FROM qv WHERE qv.variable = grid.variable AND qv.grp = grid.grp AND p = 0.75) AS p75,
       b.min, b.max, b.sd
FROM grid LEFT JOIN base b ON b.variable = grid.variable AND b.grp = grid.grp
"""  # fewer distinct values than this makes a number categorical


def infer_kinds(df: DataFrame, variables: tuple[str, ...]) -> DataFrame:
    """Dichotomous, categorical or continuous per variable, in one job.

    Dichotomous: non-null values exactly 0 and 1, or booleans, or the texts
    yes / no in any case. Categorical: text, or fewer than 10 distinct values.
    A variable without values is categorical.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for v in variables:
        c = F.col(v)
        aggs.append(F.countDistinct(c).alias(f"{v}__nd"))
        if isinstance(types[v], T.StringType):
            low = F.lower(c)
            aggs.append(F.countDistinct(low).alias(f"{v}__ndl"))
            aggs.append(F.count_if(c.isNotNull() & ~low.isin("yes", "no")).alias(f"{v}__other"))
        elif not isinstance(types[v], T.BooleanType):
            aggs.append(F.min(c).cast("double").alias(f"{v}__min"))
            aggs.append(F.max(c).cast("double").alias(f"{v}__max"))
    one = df.agg(*aggs)
    parts = []
    for v in variables:
        nd = F.col(f"{v}__nd").cast(T.LongType())
        t = types[v]
        if isinstance(t, T.BooleanType):
            kind = F.when(nd == 0, F.lit("categorical")).otherwise(F.lit("dichotomous"))
        elif isinstance(t, T.StringType):
            kind = (
                F.when((F.col(f"{v}__ndl") == 2) & (F.col(f"{v}__other") == 0), F.lit("dichotomous"))
                .otherwise(F.lit("categorical"))
            )
        else:
            kind = (
                F.when((nd == 2) & (F.col(f"{v}__min") == 0) & (F.col(f"{v}__max") == 1), F.lit("dichotomous"))
                .when(nd < CATEGORICAL_LIMIT, F.lit("categorical"))
                .otherwise(F.lit("continuous"))
            )
        parts.append(one.select(F.lit(v).alias("variable"), nd.alias("n_distinct"), kind.alias("kind")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _analysis(spark: SparkSession, base: str) -> DataFrame:
    return Features(spark, base).analysis


def infer_variable_kinds(spark: SparkSession, base: str) -> DataFrame:
    """Kind of each analysis variable for the summary tables."""
    return infer_kinds(_analysis(spark, base), KIND_VARIABLES)


def summarize_continuous_by_ch(spark: SparkSession, base: str) -> DataFrame:
    """Continuous variables by CH status and overall."""
    return continuous_summary(_analysis(spark, base), CONTINUOUS, "ch_status", GROUPS, OVERALL)


def summarize_categorical_by_ch(spark: SparkSession, base: str) -> DataFrame:
    """Categorical variables by CH status and overall."""
    df = _analysis(spark, base).withColumn("os_event", F.col("os_event").cast(T.StringType()))
    return categorical_summary(df, CATEGORICAL, "ch_status", GROUPS, OVERALL)


def compare_groups(df: DataFrame) -> DataFrame:
    cont = to_long(df.where(F.col("ch_status").isNotNull()), CONTINUOUS, "ch_status")
    cat = to_long(
        df.where(F.col("ch_status").isNotNull()).withColumn("os_event", F.col("os_event").cast(T.StringType())),
        CATEGORICAL, "ch_status", as_text=True,
    )
    tests = rank_sum_tests(cont, GROUPS[0], GROUPS[1]).unionByName(contingency_tests(cat, GROUPS[0], GROUPS[1]))
    # A variable without any value has no test, but keeps its row.
    wanted = [*((v, "rank_sum") for v in CONTINUOUS), *((v, "chi_square") for v in CATEGORICAL)]
    wanted = df.sparkSession.createDataFrame(wanted, "variable string, usual string")
    return wanted.join(tests, "variable", "left").select(
        "variable", F.coalesce("method", "usual").alias("method"), *(c for c in tests.columns if c not in ("variable", "method"))
    )


def compare_groups_by_ch(spark: SparkSession, base: str) -> DataFrame:
    """One test per analysis variable between No CH and CH."""
    return compare_groups(_analysis(spark, base))


def box_stats_by_ch(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot statistics of body-composition measures by CH status."""
    df = _analysis(spark, base).where(F.col("ch_status").isin(*GROUPS))
    longf = to_long(df, BOX_FEATURES, "ch_status").withColumnRenamed("variable", "feature")
    return box_stats(longf, ["feature", "group"])


def signed_gaps(body: DataFrame) -> DataFrame:
    """(measure, value) rows: days before treatment, negative when after."""
    parts = []
    for m in ("height", "weight"):
        g = F.coalesce(F.col(f"{m}_gap_before_days"), -F.col(f"{m}_gap_after_days"))
        parts.append(body.select(F.lit(m).alias("measure"), g.alias("value")))
    return parts[0].unionByName(parts[1])


def gap_histograms(spark: SparkSession, base: str, width: float = 20.0) -> DataFrame:
    """Histogram of days between treatment start and chosen readings."""
    body = Screening(spark, base).body
    return fixed_width_histogram(signed_gaps(body), ["measure"], width)


FEASIBILITY_CONTINUOUS = (
    "age_at_diagnosis_num", "height", "weight", "bmi", "days_before_treatment", "days_from_scan", "days_from_height", "days_from_weight",
)
FEASIBILITY_CATEGORICAL = (
    "sex", "race_cr_src_desc_1", "ethnicity_src_desc", "bmi_cat", "stage_2018_seer_at_first_contact", "stage_tnm_clin_group_2018_cd",
    "stage_tnm_cs_mixed_group_desc", "drug_given_as_part_of_therapy_desc",
)


def screened_traits(cohort: DataFrame, scan_gap: str, masked: DataFrame, tumours: DataFrame, body: DataFrame) -> DataFrame:
    """Traits of a scan cohort's patients, and the days from each measurement to first treatment.

    Height and weight may have been taken after treatment began: their values
    are masked then, and their days are negative.
    """
    gaps = body.select("mrn", *[F.coalesce(f"{m}_gap_before_days", -F.col(f"{m}_gap_after_days")).alias(f"days_from_{m}") for m in ("height", "weight")])
    traits = tumours.select("tumor_id", "mrn", *[c for c in FEASIBILITY_CATEGORICAL if c in tumours.columns])
    own = cohort.select("mrn", "tumor_id", "sex", "age_at_diagnosis_num", "days_before_treatment", F.col(scan_gap).alias("days_from_scan"))
    return own.join(masked, ["tumor_id", "mrn"]).join(traits, ["tumor_id", "mrn"]).join(gaps, "mrn", "left")


def feasibility_profile(spark: SparkSession, base: str) -> DataFrame:
    """Traits and measurement gaps per scan cohort with post-treatment vitals masked.

    Rows: ``section`` 'continuous' (n, n_missing, median, quartiles, range,
    SD) or 'categorical' (n and percent per level), per cohort
    ('petct', 'contrast') and variable. Gaps are days from the scan, height
    and weight to first treatment, negative where they came after it.
    """
    s = Screening(spark, base)
    cohorts = {"petct": (s.petct(), "time_petct_tx_days"), "contrast": (s.contrast(), "time_contrast_tx_days")}
    parts = [
        screened_traits(cohort, gap, _masked(s), s.tumours, s.body).withColumn("cohort", F.lit(name)) for name, (cohort, gap) in cohorts.items()
    ]
    both = cut_lineage(parts[0].unionByName(parts[1]))
    return profile_cohorts(both, tuple(cohorts))


def profile_cohorts(rows: DataFrame, cohorts: tuple[str, ...]) -> DataFrame:
    cont = continuous_summary(rows, FEASIBILITY_CONTINUOUS, "cohort", cohorts, None).select(
        F.lit("continuous").alias("section"), F.col("group").alias("cohort"), "variable",
        F.lit(None).cast(T.StringType()).alias("level"), "n", "n_missing", F.lit(None).cast(T.DoubleType()).alias("pct"),
        "median", "p25", "p75", "min", "max", "sd",
    )
    cat = categorical_summary(rows, FEASIBILITY_CATEGORICAL, "cohort", cohorts, None).select(
        F.lit("categorical").alias("section"), F.col("group").alias("cohort"), "variable", "level", "n",
        F.lit(None).cast(T.LongType()).alias("n_missing"), "pct",
        *[F.lit(None).cast(T.DoubleType()).alias(c) for c in ("median", "p25", "p75", "min", "max", "sd")],
    )
    return cont.unionByName(cat)


def _masked(s: Screening) -> DataFrame:
    from cohortline.plans.screening import mask_posttreatment_vitals

    return mask_posttreatment_vitals(s.screen)
