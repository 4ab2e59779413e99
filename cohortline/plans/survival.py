"""Overall-survival curves, log-rank tests, landmarks and medians."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.operators.survival import cumulative_incidence, kaplan_meier, log_rank, median_survival, survival_at
from cohortline.plans.features import Features
from cohortline.plans.features import ANALYSIS_SQL
from cohortline.plans.linkage import keep_latest_extract
from cohortline.sources.extracts import Extracts

GROUPINGS = ("bmi_cat", "ch_status")

# The same results stated as SQL (DuckDB dialect, tables as views under their names).
def _km_rows_sql(grouping: str) -> str:
    return f"""
SELECT CAST({grouping} AS VARCHAR) AS grp, os_months AS time, os_event FROM ({ANALYSIS_SQL})
WHERE os_months IS NOT NULL AND os_event IS NOT NULL AND {grouping} IS NOT NULL
"""


def _km_sql(grouping: str) -> str:
    return f"""
WITH r AS ({_km_rows_sql(grouping)}),
pt AS (
  SELECT grp, time, count(*) AS n_at, count(*) FILTER (WHERE os_event = 1) AS n_event,
         count(*) FILTER (WHERE os_event = 0) AS n_censor
  FROM r GROUP BY 1, 2),
rk AS (SELECT *, sum(n_at) OVER (PARTITION BY grp ORDER BY time DESC) AS n_risk FROM pt),
s AS (
  SELECT *,
    CASE WHEN max(CASE WHEN n_event > 0 AND n_event >= n_risk THEN 1 ELSE 0 END) OVER (PARTITION BY grp ORDER BY time) > 0
         THEN 0.0
         ELSE exp(sum(CASE WHEN n_event > 0 AND n_event < n_risk THEN ln(1 - n_event / n_risk) ELSE 0 END)
                  OVER (PARTITION BY grp ORDER BY time)) END AS survival
  FROM rk)
SELECT grp AS "group", time, n_risk, n_event, n_censor, survival FROM s
"""


KAPLAN_MEIER_BY_CH_STATUS_SQL = _km_sql("ch_status")
KAPLAN_MEIER_BY_BMI_CLASS_SQL = _km_sql("bmi_cat")

LANDMARKS_SQL = " UNION ALL ".join(
    f"""
SELECT '{g}' AS grouping, grp AS "group", m AS landmark,
       coalesce((SELECT survival FROM ({_km_sql(g)}) c WHERE c."group" = gg.grp AND c.time <= m
                 ORDER BY c.time DESC LIMIT 1), 1.0) AS survival,
       (SELECT count(*) FROM ({_km_rows_sql(g)}) r WHERE r.grp = gg.grp AND r.time >= m) AS n_risk
FROM (SELECT DISTINCT grp FROM ({_km_rows_sql(g)})) gg CROSS JOIN (VALUES (12), (24), (60)) t(m)
"""
    for g in GROUPINGS
)

def _log_rank_sql(g: str, levels: tuple[str, ...]) -> str:
    k = len(levels)
    m = ", ".join(f"count(*) FILTER (WHERE grp = '{lv}') AS m{i}, count(*) FILTER (WHERE grp = '{lv}' AND os_event = 1) AS d{i}"
                  for i, lv in enumerate(levels))
    n = ", ".join(f"sum(m{i}) OVER (ORDER BY time DESC) AS n{i}" for i in range(k))
    d = " + ".join(f"d{i}" for i in range(k))
    tot = " + ".join(f"n{i}" for i in range(k))
    f = "CASE WHEN n > 1 THEN d * (n - d) / (n - 1) ELSE 0 END"
    u = ", ".join(f"sum(d{i} - n{i} * d / n) AS u{i}" for i in range(k - 1))
    v = ", ".join(
        f"sum({f} * (n{i} / n) * ({1.0 if i == j else 0.0} - n{j} / n)) AS v{i}{j}" for i in range(k - 1) for j in range(k - 1)
    )
    if k == 2:
        stat = "u0 * u0 / v00"
    else:
        stat = "(v11 * u0 * u0 - 2 * v01 * u0 * u1 + v00 * u1 * u1) / (v00 * v11 - v01 * v01)"
    return f"""
SELECT * FROM (
WITH r AS ({_km_rows_sql(g)}),
t AS (SELECT time, {m} FROM r GROUP BY time),
k AS (SELECT *, {n} FROM t),
e AS (SELECT *, {d} AS d, {tot} AS n FROM k WHERE {d} > 0),
s AS (SELECT {u}, {v} FROM e)
SELECT '{g}' AS grouping, CAST({k} AS BIGINT) AS groups, {stat} AS statistic, CAST({k - 1} AS BIGINT) AS df FROM s)
"""


# Statistic and degrees of freedom (the tail probability is not expressible in DuckDB SQL).
LOG_RANK_SQL = _log_rank_sql("bmi_cat", ("<25", "≥25 - <30", "≥30")) + " UNION ALL " + _log_rank_sql("ch_status", ("CH", "No CH"))

MEDIANS_SQL = " UNION ALL ".join(
    f"""
SELECT * FROM (
WITH c AS ({_km_sql(g)}),
r AS ({_km_rows_sql(g)}),
sz AS (SELECT grp, count(*) AS n, count(*) FILTER (WHERE os_event = 1) AS n_event FROM r GROUP BY grp),
fst AS (
  SELECT "group" AS grp, time, survival FROM c WHERE n_event > 0 AND survival <= 0.5
  QUALIFY row_number() OVER (PARTITION BY "group" ORDER BY time) = 1),
nxt AS (
  SELECT f.grp, min(c.time) AS t2 FROM fst f JOIN c ON c."group" = f.grp AND c.time > f.time AND c.n_event > 0
  GROUP BY f.grp)
SELECT '{g}' AS grouping, sz.grp AS "group", sz.n, sz.n_event,
       CASE WHEN abs(fst.survival - 0.5) < 1e-12 AND nxt.t2 IS NOT NULL THEN (fst.time + nxt.t2) / 2 ELSE fst.time END
         AS median_months
FROM sz LEFT JOIN fst USING (grp) LEFT JOIN nxt USING (grp))
"""
    for g in GROUPINGS
)
LANDMARKS = [12, 24, 60]


def survival_rows(analysis: DataFrame, grouping: str) -> DataFrame:
    """Analysis rows with non-null time, event and group (as ``group``)."""
    return analysis.where(
        F.col("os_months").isNotNull() & F.col("os_event").isNotNull() & F.col(grouping).isNotNull()
    ).select(F.col(grouping).cast("string").alias("group"), "os_months", "os_event")


def _curve(spark: SparkSession, base: str, grouping: str) -> DataFrame:
    rows = survival_rows(Features(spark, base).analysis, grouping)
    return kaplan_meier(rows, "group", "os_months", "os_event")


def kaplan_meier_by_bmi_class(spark: SparkSession, base: str) -> DataFrame:
    """Kaplan-Meier overall-survival curves by three-band BMI class."""
    return _curve(spark, base, "bmi_cat")


def kaplan_meier_by_ch_status(spark: SparkSession, base: str) -> DataFrame:
    """Kaplan-Meier overall-survival curves by CH status."""
    return _curve(spark, base, "ch_status")


def log_rank_tests(spark: SparkSession, base: str) -> DataFrame:
    """Log-rank tests across BMI classes and across CH status."""
    a = Features(spark, base).analysis
    parts = [log_rank(survival_rows(a, g), "group", "os_months", "os_event", g) for g in GROUPINGS]
    return parts[0].unionByName(parts[1])


def survival_at_landmarks(spark: SparkSession, base: str) -> DataFrame:
    """Survival and numbers at risk at 12, 24 and 60 months per group."""
    a = Features(spark, base).analysis
    parts = []
    for g in GROUPINGS:
        rows = survival_rows(a, g)
        curve = kaplan_meier(rows, "group", "os_months", "os_event")
        parts.append(survival_at(curve, rows, LANDMARKS, "os_months").withColumn("grouping", F.lit(g)))
    out = parts[0].unionByName(parts[1])
    return out.select("grouping", "group", "landmark", "survival", "n_risk")


def median_survival_by_group(spark: SparkSession, base: str) -> DataFrame:
    """Median overall survival in months per BMI class and CH status."""
    a = Features(spark, base).analysis
    parts = []
    for g in GROUPINGS:
        rows = survival_rows(a, g)
        curve = kaplan_meier(rows, "group", "os_months", "os_event")
        sizes = rows.groupBy("group").agg(F.count("*").alias("n"), F.count_if(F.col("os_event") == 1).alias("n_event"))
        parts.append(
            sizes.join(median_survival(curve), "group", "left").withColumn("grouping", F.lit(g))
        )
    out = parts[0].unionByName(parts[1])
    return out.select("grouping", "group", "n", "n_event", "median_months")


def cause_of_death(recorded: Column) -> Column:
    """The recorded cause in upper case without surrounding white space; UNKNOWN where none is given."""
    cause = F.upper(F.regexp_replace(recorded, r"^\s+|\s+$", ""))
    return F.when(cause.isin("", "NA") | cause.isNull(), "UNKNOWN").otherwise(cause)


def death_cause_incidence(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative incidence of each cause of death by CH status, the other causes competing."""
    rows = Features(spark, base).analysis.where(
        F.col("os_months").isNotNull() & F.col("os_event").isNotNull() & F.col("ch_status").isNotNull()
    ).select("mrn", "ch_status", "os_months", "os_event")
    status = keep_latest_extract(Extracts(spark, base).vital_status).select("mrn", cause_of_death(F.col("cause_of_death_1")).alias("cause"))
    rows = rows.join(status, "mrn", "left").fillna("UNKNOWN", "cause")
    return cumulative_incidence(rows, "ch_status", "os_months", "os_event", "cause")
