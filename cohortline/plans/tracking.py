"""The way of every sample through biobank, request, shipment and CH calling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.plans.linkage import EXPLODED_REQUESTS_SQL, explode_requests
from cohortline.sources.extracts import read_extract

STEPS = ("in_biobank", "requested", "shipped", "called")

# The same result stated as SQL (DuckDB dialect, tables as views under their names).
SAMPLE_TRACKING_SQL = f"""
WITH s AS (
  SELECT sample_id, 1 AS step, mrn, NULL AS called_on FROM specimens
  UNION ALL SELECT sample_id_requested, 2, mrn, NULL FROM ({EXPLODED_REQUESTS_SQL})
  UNION ALL SELECT source_sample_id, 3, mrn, NULL FROM manifest
  UNION ALL SELECT source_sample_id, 4, NULL, called_on FROM ch_calls)
SELECT sample_id, bool_or(step = 1) AS in_biobank, bool_or(step = 2) AS requested, bool_or(step = 3) AS shipped, bool_or(step = 4) AS called,
       count(DISTINCT mrn) AS patients, CASE WHEN count(DISTINCT mrn) = 1 THEN min(mrn) END AS mrn, max(called_on) AS last_called_on
FROM s WHERE sample_id IS NOT NULL GROUP BY sample_id
"""


def track_samples(specimens: DataFrame, requests: DataFrame, manifest: DataFrame, ch_calls: DataFrame) -> DataFrame:
    """One row per sample id found anywhere: the steps it reached, its patients and its latest calling.

    Ids are compared as they are written. ``mrn`` is null where the sources
    give an id no patient, or several.
    """
    never = F.lit(None).cast("timestamp_ntz")
    sources = (
        specimens.select("sample_id", "mrn", never.alias("called_on")),
        explode_requests(requests).select(F.col("sample_id_requested").alias("sample_id"), "mrn", never.alias("called_on")),
        manifest.select(F.col("source_sample_id").alias("sample_id"), "mrn", never.alias("called_on")),
        ch_calls.select(F.col("source_sample_id").alias("sample_id"), F.lit(None).cast("long").alias("mrn"), "called_on"),
    )
    found = reduce(DataFrame.unionByName, (df.withColumn("step", F.lit(step)) for step, df in zip(STEPS, sources)))
    # One row per id and patient first, so that an id with many rows is small before patients are counted.
    reached = [F.bool_or(F.col("step") == step).alias(step) for step in STEPS]
    per_patient = found.where(F.col("sample_id").isNotNull()).groupBy("sample_id", "mrn").agg(*reached, F.max("called_on").alias("called_on"))
    return per_patient.groupBy("sample_id").agg(
        *(F.bool_or(step).alias(step) for step in STEPS), F.count("mrn").alias("patients"),
        F.when(F.count("mrn") == 1, F.min("mrn")).alias("mrn"), F.max("called_on").alias("last_called_on"),
    )


def sample_tracking(spark: SparkSession, base: str) -> DataFrame:
    """Where every sample of the study got to, to find those lost or filed under different patients."""
    return track_samples(*(read_extract(spark, base, name) for name in ("specimens", "sample_requests", "manifest", "ch_calls")))
