"""What a repeated mutation call changes: each recalled sample's last two batches compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.plans.linkage import normalise_calls
from cohortline.sources.extracts import Extracts

SAMPLE = "source_sample_id"

# The same result stated as SQL (DuckDB dialect, tables as views under their names).
CALL_CHANGES_SQL = """
WITH c AS (
  SELECT source_sample_id, called_on, ch_status, nullif(gene, 'NA') AS gene, nullif(variant_p, 'NA') AS variant_p
  FROM ch_calls WHERE source_sample_id IS NOT NULL AND called_on IS NOT NULL),
b AS (
  SELECT source_sample_id, called_on,
         CASE WHEN bool_or(ch_status = 'CH') THEN 'CH' WHEN bool_or(ch_status = 'No CH') THEN 'No CH' END AS status,
         row_number() OVER (PARTITION BY source_sample_id ORDER BY called_on DESC) AS age
  FROM c GROUP BY 1, 2),
p AS (
  SELECT n.source_sample_id, o.called_on AS previous_called_on, n.called_on, o.status AS previous_status, n.status AS ch_status
  FROM b n JOIN b o ON n.source_sample_id = o.source_sample_id AND n.age = 1 AND o.age = 2),
v AS (
  SELECT p.source_sample_id, bool_or(c.called_on = p.previous_called_on) AS old, bool_or(c.called_on = p.called_on) AS new
  FROM p JOIN c ON c.source_sample_id = p.source_sample_id AND c.called_on IN (p.previous_called_on, p.called_on)
  WHERE c.gene IS NOT NULL GROUP BY p.source_sample_id, c.gene, c.variant_p)
SELECT p.*, p.previous_status IS DISTINCT FROM p.ch_status AS status_changed,
       (SELECT count(*) FROM v WHERE v.source_sample_id = p.source_sample_id AND old AND new) AS variants_kept,
       (SELECT count(*) FROM v WHERE v.source_sample_id = p.source_sample_id AND old AND NOT new) AS variants_lost,
       (SELECT count(*) FROM v WHERE v.source_sample_id = p.source_sample_id AND new AND NOT old) AS variants_gained
FROM p
"""


def _status() -> Column:
    """The batch's status: CH if any row says so, else No CH if any does."""
    says = [F.count_if(F.col("ch_status") == s) > 0 for s in ("CH", "No CH")]
    return F.when(says[0], "CH").when(says[1], "No CH")


def call_changes(ch_calls: DataFrame) -> DataFrame:
    """Each recalled sample's status and variants before and after its latest batch.

    Only samples called on at least two dates have a row. Rows are reduced to
    one per batch, and to one per batch and variant, before any join.
    """
    calls = normalise_calls(ch_calls).where(F.col(SAMPLE).isNotNull() & F.col("called_on").isNotNull())
    batches = calls.groupBy(SAMPLE, "called_on").agg(_status().alias("ch_status"))
    latest = batches.groupBy(SAMPLE).agg(F.max(F.struct("called_on", "ch_status")).alias("new"))
    before = batches.join(latest, SAMPLE).where(F.col("called_on") < F.col("new.called_on"))
    pairs = before.groupBy(SAMPLE).agg(F.max(F.struct("called_on", "ch_status")).alias("old"), F.first("new").alias("new"))

    variants = calls.where(F.col("gene").isNotNull()).select(SAMPLE, "called_on", "gene", "variant_p").distinct()
    sides = variants.join(pairs, SAMPLE).groupBy(SAMPLE, "gene", "variant_p").agg(
        F.bool_or(F.col("called_on") == F.col("old.called_on")).alias("in_old"),
        F.bool_or(F.col("called_on") == F.col("new.called_on")).alias("in_new"),
    )
    counts = sides.groupBy(SAMPLE).agg(
        F.count_if(F.col("in_old") & F.col("in_new")).alias("variants_kept"),
        F.count_if(F.col("in_old") & ~F.col("in_new")).alias("variants_lost"),
        F.count_if(~F.col("in_old") & F.col("in_new")).alias("variants_gained"),
    )
    return pairs.join(counts, SAMPLE, "left").select(
        SAMPLE, F.col("old.called_on").alias("previous_called_on"), F.col("new.called_on").alias("called_on"),
        F.col("old.ch_status").alias("previous_status"), F.col("new.ch_status").alias("ch_status"),
        (~F.col("old.ch_status").eqNullSafe(F.col("new.ch_status"))).alias("status_changed"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("variants_kept", "variants_lost", "variants_gained")),
    )


def ch_call_changes(spark: SparkSession, base: str) -> DataFrame:
    """What replacing each recalled sample's calls by the latest batch changes."""
    return call_changes(Extracts(spark, base).ch_calls)
