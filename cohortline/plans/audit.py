"""Audits of the raw extracts: nulls and sentinels, unit labels, key
uniqueness, per-patient skew, approximate distributions, and ingest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline.functions.text import is_sentinel, leading_digits, null_if_equal, string_columns
from cohortline.session import source_tag, stable_folder
from cohortline.sources.extracts import EXTRACT_NAMES, Extracts, ingest_extracts as _ingest

QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
APPROX_ACCURACY = 10_000      # percentile_approx: rank error at most n / 10,000
DISTINCT_RELATIVE_SD = 0.01   # approx_count_distinct: relative standard deviation
BODY_COMP_ROW_CAP = 105       # rows of the body-composition sheet the study reads

# The same results stated as SQL (DuckDB dialect, tables as views under their names).
UNIT_AUDIT_SQL = """
SELECT 'height' AS measure, vitals_units_in AS unit, count(*) AS readings,
       min(vitals_value_height) AS min_value, max(vitals_value_height) AS max_value
FROM vitals WHERE vitals_value_height IS NOT NULL GROUP BY vitals_units_in
UNION ALL
SELECT 'weight', vitals_units_lbs, count(*), min(vitals_value_weight), max(vitals_value_weight)
FROM vitals WHERE vitals_value_weight IS NOT NULL GROUP BY vitals_units_lbs
"""

TOP_PATIENTS_BY_READINGS_SQL = """
WITH c AS (SELECT mrn, count(*) AS readings FROM vitals GROUP BY mrn),
r AS (SELECT row_number() OVER (ORDER BY readings DESC, mrn ASC) AS rank, mrn, readings FROM c)
SELECT CAST(rank AS INTEGER) AS rank, mrn, readings,
       readings / (SELECT count(*) FROM vitals) AS share
FROM r WHERE rank <= 10
"""

KEY_CHECK_SQL = """
WITH keyed AS (
  SELECT 'registry' AS table_name, 'mrn, tumor_id' AS key_columns,
         CASE WHEN mrn IS NOT NULL AND tumor_id IS NOT NULL THEN CAST(mrn AS VARCHAR) || '|' || CAST(tumor_id AS VARCHAR) END AS k
  FROM registry
  UNION ALL SELECT 'vital_status', 'mrn', CAST(mrn AS VARCHAR) FROM vital_status
  UNION ALL SELECT 'body_comp', 'mrn',
         CAST(TRY_CAST(NULLIF(regexp_extract(slice_name, '^([0-9]+)', 1), '') AS BIGINT) AS VARCHAR) FROM body_comp
  UNION ALL SELECT 'manifest', 'dna_aliquot_number_1_lv_id', dna_aliquot_number_1_lv_id FROM manifest
  UNION ALL SELECT 'scan_types', 'charge_service_desc', charge_service_desc FROM scan_types
),
per_key AS (SELECT table_name, k, count(*) AS c FROM keyed WHERE k IS NOT NULL GROUP BY table_name, k),
stats AS (SELECT table_name, count(*) AS keys, count(*) FILTER (WHERE c > 1) AS repeated_keys, sum(c) AS keyed_rows
          FROM per_key GROUP BY table_name),
totals AS (SELECT table_name, key_columns, count(*) AS rows FROM keyed GROUP BY table_name, key_columns)
SELECT t.table_name, t.key_columns, t.rows, coalesce(s.keys, 0) AS keys,
       coalesce(s.repeated_keys, 0) AS repeated_keys, coalesce(s.keyed_rows, 0) - coalesce(s.keys, 0) AS extra_rows
FROM totals t LEFT JOIN stats s USING (table_name)
"""

def _sentinel_profile_sql() -> str:
    from cohortline.sources.extracts import SCHEMAS

    parts = []
    for name in EXTRACT_NAMES:
        for f in SCHEMAS[name].fields:
            if isinstance(f.dataType, T.StringType):
                c = f.name
                parts.append(
                    f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                    f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
                    f"count(*) FILTER (WHERE upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) IN ('NA', 'NOT APPL', 'UNKNOWN')) AS sentinels "
                    f"FROM {name}"
                )
    return " UNION ALL ".join(parts)


SENTINEL_PROFILE_SQL = _sentinel_profile_sql()

INGEST_COUNTS_SQL = """
SELECT 'registry' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE mrn IS NULL) AS rows_rejected FROM registry
UNION ALL SELECT 'vital_status', count(*), count(*) FILTER (WHERE mrn IS NULL) FROM vital_status
UNION ALL SELECT 'vitals', count(*), count(*) FILTER (WHERE mrn IS NULL) FROM vitals
UNION ALL SELECT 'specimens', count(*), count(*) FILTER (WHERE mrn IS NULL) FROM specimens
UNION ALL SELECT 'scans', count(*), count(*) FILTER (WHERE mrn IS NULL) FROM scans
UNION ALL SELECT 'scan_types', count(*), count(*) FILTER (WHERE charge_service_desc IS NULL) FROM scan_types
UNION ALL SELECT 'sample_requests', count(*), count(*) FILTER (WHERE mrn IS NULL) FROM sample_requests
UNION ALL SELECT 'manifest', count(*), count(*) FILTER (WHERE mrn IS NULL) FROM manifest
UNION ALL SELECT 'ch_calls', count(*), count(*) FILTER (WHERE source_sample_id IS NULL) FROM ch_calls
UNION ALL SELECT 'body_comp', count(*), count(*) FILTER (WHERE slice_name IS NULL OR NOT regexp_matches(slice_name, '^[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+')
    OR try_strptime(regexp_extract(slice_name, '^[0-9]+\\.([0-9]+)\\.([0-9]+)\\.([0-9]+)', 3) || '-' ||
                    regexp_extract(slice_name, '^[0-9]+\\.([0-9]+)\\.([0-9]+)\\.([0-9]+)', 1) || '-' ||
                    regexp_extract(slice_name, '^[0-9]+\\.([0-9]+)\\.([0-9]+)\\.([0-9]+)', 2), '%Y-%m-%d') IS NULL) FROM body_comp
"""

INGEST_REPORT_SQL = f"SELECT table_name, rows_read, rows_rejected, rows_read - rows_rejected AS rows_kept FROM ({INGEST_COUNTS_SQL})"

CAPPED_BODY_COMP_READ_SQL = """
SELECT CASE WHEN slice_name = 'NA' THEN NULL ELSE slice_name END AS slice_name,
       muscle_cm2, imat_cm2, vat_cm2, sat_cm2, muscle_hu, row_no
FROM body_comp ORDER BY row_no LIMIT 105
"""


def sentinel_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls and sentinel tokens per string column of every table.

    One aggregation per table computes all its columns at once.
    """
    parts = []
    for name, df in tables.items():
        cols = string_columns(df)
        if not cols:
            continue
        agg = df.agg(
            F.count("*").alias("rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(cols)],
            *[F.count_if(is_sentinel(F.col(c))).alias(f"s_{i}") for i, c in enumerate(cols)],
        )
        stacked = ", ".join(f"'{c}', `n_{i}`, `s_{i}`" for i, c in enumerate(cols))
        parts.append(
            agg.select(
                F.lit(name).alias("table_name"), "rows",
                F.expr(f"stack({len(cols)}, {stacked}) as (column_name, nulls, sentinels)"),
            )
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "column_name", F.col("rows").cast("long"), F.col("nulls").cast("long"), F.col("sentinels").cast("long"))


def null_sentinel_profile(spark: SparkSession, base: str) -> DataFrame:
    """Nulls and null-meaning tokens in every text column of every extract."""
    x = Extracts(spark, base)
    return sentinel_profile({n: x[n] for n in EXTRACT_NAMES})


def unit_audit(vitals: DataFrame) -> DataFrame:
    """Readings and value range per measure and unit label as written."""
    parts = []
    for measure, value, unit in (("height", "vitals_value_height", "vitals_units_in"), ("weight", "vitals_value_weight", "vitals_units_lbs")):
        parts.append(
            vitals.where(F.col(value).isNotNull())
            .groupBy(F.col(unit).alias("unit"))
            .agg(F.count("*").alias("readings"), F.min(value).alias("min_value"), F.max(value).alias("max_value"))
            .withColumn("measure", F.lit(measure))
        )
    return parts[0].unionByName(parts[1]).select("measure", "unit", "readings", "min_value", "max_value")


def vitals_unit_audit(spark: SparkSession, base: str) -> DataFrame:
    """Unit labels of height and weight readings with value ranges."""
    return unit_audit(Extracts(spark, base).vitals)


def key_check(df: DataFrame, name: str, keys: list[str], key_exprs: dict[str, F.Column] | None = None) -> DataFrame:
    """Rows, distinct non-null keys, repeated keys and extra rows of a table."""
    if key_exprs:
        df = df.withColumns(key_exprs)
    nonnull = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    per_key = df.where(nonnull).groupBy(*keys).agg(F.count("*").alias("c"))
    stats = per_key.agg(
        F.count("*").alias("keys"), F.count_if(F.col("c") > 1).alias("repeated_keys"), F.sum("c").alias("keyed_rows")
    )
    total = df.agg(F.count("*").alias("rows"))
    return total.crossJoin(stats).select(
        F.lit(name).alias("table_name"), F.lit(", ".join(keys)).alias("key_columns"),
        F.col("rows").cast("long"), F.col("keys").cast("long"), F.col("repeated_keys").cast("long"),
        (F.coalesce(F.col("keyed_rows"), F.lit(0)) - F.col("keys")).cast("long").alias("extra_rows"),
    )


def one_side_key_check(spark: SparkSession, base: str) -> DataFrame:
    """Repeated keys on the lookup side of each linkage join."""
    x = Extracts(spark, base)
    checks = [
        key_check(x.registry, "registry", ["mrn", "tumor_id"]),
        key_check(x.vital_status, "vital_status", ["mrn"]),
        key_check(x.body_comp, "body_comp", ["mrn"], {"mrn": leading_digits(F.col("slice_name"))}),
        key_check(x.manifest, "manifest", ["dna_aliquot_number_1_lv_id"]),
        key_check(x.scan_types, "scan_types", ["charge_service_desc"]),
    ]
    return reduce(DataFrame.unionByName, checks)


def top_by_count(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The k keys with most rows (ties to the smaller key) and their share.

    Counts are combined map-side; the ranking window runs over one row per
    key after the aggregation, and only its first k rows are kept.
    """
    counts = df.groupBy(key).agg(F.count("*").alias("readings"))
    total = df.agg(F.count("*").alias("_all"))
    w = Window.orderBy(F.col("readings").desc(), F.col(key).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.crossJoin(F.broadcast(total)).select(
        F.col("rank").cast(T.IntegerType()), key, "readings", (F.col("readings") / F.col("_all")).alias("share")
    )


def top_patients_by_readings(spark: SparkSession, base: str) -> DataFrame:
    """The ten patients with the most vitals readings, and their share."""
    return top_by_count(Extracts(spark, base).vitals, "mrn", 10)


def approx_quantiles(vitals: DataFrame) -> DataFrame:
    """Approximate quantiles of all heights and weights, exact counts."""
    parts = []
    for measure, value in (("height", "vitals_value_height"), ("weight", "vitals_value_weight")):
        parts.append(
            vitals.agg(
                F.count(value).alias("n"),
                F.percentile_approx(value, QUANTILE_PROBS, APPROX_ACCURACY).alias("_q"),
            ).select(
                F.lit(measure).alias("measure"), "n",
                F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in QUANTILE_PROBS]).alias("p"), F.col("_q").alias("value"))).alias("_z"),
            )
        )
    out = parts[0].unionByName(parts[1])
    return out.select("measure", F.col("_z.p").alias("p"), "n", F.col("_z.value").alias("value"))


def approx_vitals_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles of height and weight readings."""
    return approx_quantiles(Extracts(spark, base).vitals)


def approx_patients_per_description(scans: DataFrame) -> DataFrame:
    """Exact scan counts and approximate distinct patients per description."""
    return (
        scans.where(F.col("charge_service_desc").isNotNull())
        .groupBy("charge_service_desc")
        .agg(F.count("*").alias("scans"), F.approx_count_distinct("mrn", DISTINCT_RELATIVE_SD).alias("patients"))
        .select("charge_service_desc", F.col("scans").cast("long"), F.col("patients").cast("long"))
    )


def approx_patients_per_scan_description(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct patients per scan description."""
    return approx_patients_per_description(Extracts(spark, base).scans)


def first_rows(df: DataFrame, order: str, n: int) -> DataFrame:
    """The n rows lowest in ``order`` (a top-n that the planner runs as a
    per-task top-n followed by a final merge of at most n rows per task)."""
    return df.orderBy(F.col(order).asc()).limit(n)


def capped_body_comp_read(spark: SparkSession, base: str, n_max: int = BODY_COMP_ROW_CAP) -> DataFrame:
    """The first n_max body-composition rows in file order; 'NA' names null."""
    capped = first_rows(Extracts(spark, base).body_comp, "row_no", n_max)
    return capped.withColumn("slice_name", null_if_equal(F.col("slice_name"), "NA"))


def ingest_extracts(spark: SparkSession, base: str) -> DataFrame:
    """Land the ten extracts as typed snapshots; quarantine invalid rows."""
    return _ingest(spark, base, stable_folder(spark, source_tag(base), "landed"))
