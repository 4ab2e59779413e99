"""Streaming jobs over extracts that arrive as files.

Each job reads its extract with ``readStream`` and writes through
``foreachBatch`` into a keyed table on shared storage (``upsert_by_key``).
Every merge is idempotent and insensitive to order, so Spark's at-least-once
replay of a batch after a failure, a restart from the checkpoint, or
batches arriving in any order all end in the same table. The daily counts,
which are not idempotent, are kept exactly once in Spark's state store; the
sink only ever replaces a day's counts with larger ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline.functions.measures import BMI_FOUR_EDGES, BMI_FOUR_LABELS, band, bmi, height_m, weight_kg
from cohortline.functions.dates import elapsed_days
from cohortline.operators.selection import _sort_fields, asc
from cohortline.plans.linkage import CALL_COLUMNS, CURRENT_CALLS_SQL, apply_call_batch
from cohortline.plans.screening import PRETREATMENT_BODY_SIZE_SQL
from cohortline.sources.commits import maintained_folder
from cohortline.sources.extracts import SCHEMAS, extract_path
from cohortline.sources.snapshots import BUCKET, read_keyed_table, upsert_by_key

VITALS_COLUMNS = [f.name for f in SCHEMAS["vitals"].fields]

# Final tables of the streaming jobs stated as batch SQL (DuckDB dialect).
DEDUP_READINGS_SQL = """
SELECT mrn, treatment_start_dt, vitals_dtm, vitals_value_height, vitals_units_in, vitals_value_weight,
       vitals_units_lbs, min(row_no) AS row_no
FROM vitals GROUP BY ALL
"""

DAILY_COUNTS_SQL = """
SELECT CAST(vitals_dtm AS DATE) AS reading_date, count(*) AS readings, count(vitals_value_height) AS heights,
       count(vitals_value_weight) AS weights
FROM vitals GROUP BY 1
"""


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files under ``path`` (a folder, or one file)."""
    if not os.path.isdir(path) and not path.endswith("/"):
        # A single file is watched through a one-file glob (the file source
        # needs a folder or a glob as its base).
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, sink, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, then stop (restartable)."""
    q = (
        stream.writeStream.foreachBatch(sink)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


# --- vitals readings without repeats -------------------------------------------

READING_KEY = [c for c in VITALS_COLUMNS if c != "row_no"]


def keep_lowest_row(df: DataFrame) -> DataFrame:
    """One row per distinct reading (all columns but row_no); lowest stands."""
    return df.groupBy(*READING_KEY, BUCKET).agg(F.min("row_no").alias("row_no"))


def dedup_vitals_sink(table: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        # Combine repeats inside the batch before touching the table.
        upsert_by_key(batch.groupBy(*READING_KEY).agg(F.min("row_no").alias("row_no")), table, READING_KEY, keep_lowest_row)

    return sink


def run_vitals_dedup(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    stream = read_stream(spark, source, SCHEMAS["vitals"], max_files_per_trigger)
    run_until_caught_up(stream, dedup_vitals_sink(table), checkpoint)


# --- daily counts ----------------------------------------------------------------

COUNT_COLUMNS = ["readings", "heights", "weights"]


def keep_largest_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("reading_date", BUCKET).agg(*[F.max(c).alias(c) for c in COUNT_COLUMNS])


def run_daily_counts(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    stream = read_stream(spark, source, SCHEMAS["vitals"], max_files_per_trigger)
    counts = stream.groupBy(F.to_date("vitals_dtm").alias("reading_date")).agg(
        F.count("*").alias("readings"),
        F.count("vitals_value_height").alias("heights"),
        F.count("vitals_value_weight").alias("weights"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch, table, ["reading_date"], keep_largest_counts)

    run_until_caught_up(counts, sink, checkpoint, output_mode="update")


# --- pretreatment body size --------------------------------------------------------

def _choice(value: str, unit: str) -> F.Column:
    """Sortable struct of one reading: nearest before treatment, else after,
    then lowest row_no; min() over these structs is the choice."""
    day = F.to_date("vitals_dtm")
    start = day.cast(T.TimestampNTZType())
    anchor = F.col("treatment_start_dt")
    before = F.when(start <= anchor, elapsed_days(start, anchor))
    after = F.when(start > anchor, elapsed_days(anchor, start))
    order = _sort_fields([asc(before), asc(after), asc(F.col("row_no"))])
    payload = F.struct(
        F.col(value).alias("value"), F.col(unit).alias("unit"), day.alias("date"),
        before.alias("gap_before"), after.alias("gap_after"), anchor.alias("treatment_start_dt"),
    ).alias("_row")
    return F.when(F.col(value).isNotNull(), F.struct(*order, payload))


def choices_per_patient(df: DataFrame) -> DataFrame:
    return df.groupBy("mrn").agg(
        F.min(_choice("vitals_value_height", "vitals_units_in")).alias("h"),
        F.min(_choice("vitals_value_weight", "vitals_units_lbs")).alias("w"),
    )


def keep_best_choices(df: DataFrame) -> DataFrame:
    return df.groupBy("mrn", BUCKET).agg(F.min("h").alias("h"), F.min("w").alias("w"))


def run_pretreatment_body_size(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    stream = read_stream(spark, source, SCHEMAS["vitals"], max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(choices_per_patient(batch), table, ["mrn"], keep_best_choices)

    run_until_caught_up(stream, sink, checkpoint)


def present_body_size(choices: DataFrame) -> DataFrame:
    """Pair the chosen height and weight and derive BMI and its class."""
    h, w = F.col("h._row"), F.col("w._row")
    paired = choices.where(F.col("h").isNotNull() & F.col("w").isNotNull()).where(
        h["treatment_start_dt"].eqNullSafe(w["treatment_start_dt"])
    )
    kg = weight_kg(w["value"])
    m = height_m(h["value"])
    out = paired.select(
        "mrn", h["treatment_start_dt"].alias("treatment_start_dt"), h["value"].alias("height"),
        w["value"].alias("weight"), bmi(kg, m).alias("bmi"),
    )
    return out.withColumn("bmi_cat", band(F.col("bmi"), BMI_FOUR_EDGES, BMI_FOUR_LABELS))


# --- current calls -------------------------------------------------------------------

def run_current_calls(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    stream = read_stream(spark, source, SCHEMAS["ch_calls"], max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        apply_call_batch(batch, table)

    run_until_caught_up(stream, sink, checkpoint)


PRETREATMENT_STREAM_SQL = f"""
SELECT mrn, treatment_start_dt, height, weight, bmi, bmi_cat FROM ({PRETREATMENT_BODY_SIZE_SQL})
"""
CURRENT_CALLS_STREAM_SQL = CURRENT_CALLS_SQL


# --- entry points ----------------------------------------------------------------------

def _run(spark: SparkSession, base: str, extract: str, runner, purpose: str) -> str:
    """Run a job on the files that have come since its last call; a stopped call is resumed."""
    folder = maintained_folder(spark, extract_path(base, extract), f"stream_{purpose}")
    runner(spark, extract_path(base, extract), f"{folder}/table", f"{folder}/checkpoint")
    return f"{folder}/table"


def stream_vitals_dedup_sink(spark: SparkSession, base: str) -> DataFrame:
    """Vitals readings streamed into a table without repeats."""
    table = _run(spark, base, "vitals", run_vitals_dedup, "vitals_readings")
    return read_keyed_table(spark, table).select(*VITALS_COLUMNS)


def stream_daily_vitals_counts(spark: SparkSession, base: str) -> DataFrame:
    """Daily counts of readings, heights and weights from the vitals stream."""
    table = _run(spark, base, "vitals", run_daily_counts, "daily_vitals_counts")
    return read_keyed_table(spark, table).select("reading_date", *COUNT_COLUMNS)


def stream_pretreatment_body_size(spark: SparkSession, base: str) -> DataFrame:
    """Per-patient pretreatment height, weight and BMI kept current."""
    table = _run(spark, base, "vitals", run_pretreatment_body_size, "pretreatment_body_size")
    return present_body_size(read_keyed_table(spark, table))


def stream_current_ch_calls(spark: SparkSession, base: str) -> DataFrame:
    """Current CH calls kept up to date as calling batches arrive."""
    table = _run(spark, base, "ch_calls", run_current_calls, "current_calls")
    return read_keyed_table(spark, table).select(*CALL_COLUMNS)
