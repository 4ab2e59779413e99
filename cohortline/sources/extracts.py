"""The ten hospital extracts, their declared schemas and the ingest job.

Every extract is read with its declared schema. A file whose column names or
types differ from the declaration fails the read instead of being coerced, so
a changed upstream export is caught at the door rather than deep in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline.session import input_files

S, L, D, TS, I, B = (
    T.StringType(),
    T.LongType(),
    T.DoubleType(),
    T.TimestampNTZType(),
    T.IntegerType(),
    T.BooleanType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "registry": _schema(
        ("tumor_id", L), ("mrn", L), ("primary_site_region_desc", S),
        ("histology_desc", S), ("surgery_radiation_seq_num", S),
        ("gender_src_desc", S), ("race_cr_src_desc_1", S),
        ("ethnicity_src_desc", S), ("stage_2018_seer_at_first_contact", S),
        ("stage_tnm_clin_group_2018_cd", S), ("stage_tnm_cs_mixed_group_desc", S),
        ("drug_given_as_part_of_therapy_desc", S), ("first_treatment_dt", TS),
        ("age_at_diagnosis_num", D), ("survival_time_in_months", D),
    ),
    "vital_status": _schema(
        ("mrn", L), ("extract_dt", TS), ("vital_status", S),
        ("date_of_last_contact", TS), ("cause_of_death_1", S), ("cause_of_death_2", S),
    ),
    "vitals": _schema(
        ("mrn", L), ("treatment_start_dt", TS), ("vitals_dtm", TS),
        ("vitals_value_height", D), ("vitals_units_in", S),
        ("vitals_value_weight", D), ("vitals_units_lbs", S), ("row_no", L),
    ),
    "specimens": _schema(
        ("mrn", L), ("tissue_type", S), ("sample_family_id", S), ("sample_id", S),
        ("sample_type", S), ("specimen_collection_dt", TS), ("row_no", L),
    ),
    "scans": _schema(
        ("mrn", L), ("charge_service_desc", S), ("service_dt", TS), ("row_no", L),
    ),
    "scan_types": _schema(
        ("charge_service_desc", S), ("ideal_cohort_c_ts_post_contrast_only", I),
        ("ideal_cohort_pet_ct_only", I),
    ),
    "sample_requests": _schema(
        ("mrn", L), ("tumor_id", L), ("collection_dt_germline", TS),
        ("sample_type_germline", S), ("sample_family_id_germline", S),
        ("sample_id_germline", S),
    ),
    "manifest": _schema(
        ("mrn", L), ("study_id", S), ("source_sample_id", S),
        ("dna_aliquot_number_1_lv_id", S),
    ),
    "ch_calls": _schema(
        ("source_sample_id", S), ("called_on", TS), ("ch_status", S), ("gene", S),
        ("variant_p", S), ("l_ch", B), ("vaf", D), ("row_no", L),
    ),
    "body_comp": _schema(
        ("slice_name", S), ("muscle_cm2", D), ("imat_cm2", D), ("vat_cm2", D),
        ("sat_cm2", D), ("muscle_hu", D), ("row_no", L),
    ),
}

# Column whose null makes a row unusable, per extract.
REQUIRED_KEY: dict[str, str] = {
    "registry": "mrn",
    "vital_status": "mrn",
    "vitals": "mrn",
    "specimens": "mrn",
    "scans": "mrn",
    "sample_requests": "mrn",
    "manifest": "mrn",
    "ch_calls": "source_sample_id",
    "scan_types": "charge_service_desc",
    "body_comp": "slice_name",
}

EXTRACT_NAMES = tuple(SCHEMAS)


class SchemaMismatch(ValueError):
    """A file's columns or types differ from the declared schema."""


def extract_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    got = [(f.name, f.dataType) for f in found.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if [n for n, _ in got] != [n for n, _ in want]:
        raise SchemaMismatch(
            f"{where}: columns {[n for n, _ in got]} differ from the declared "
            f"{[n for n, _ in want]}"
        )
    bad = [(n, g.simpleString(), w.simpleString()) for (n, g), (_, w) in zip(got, want) if g != w]
    if bad:
        raise SchemaMismatch(f"{where}: types differ from the declaration: {bad}")


def layouts(spark: SparkSession, files: list[str]) -> list[str]:
    """One file of each distinct list of column names and types among ``files``.

    Tasks read nothing but the files' footers. A file on storage that only
    Spark can open is returned itself.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for file in batch["file"].to_pylist():
                local = "/" + file.removeprefix("file:").lstrip("/") if file.startswith("file:") else None
                try:
                    system, path = (None, local) if local else FileSystem.from_uri(file)
                except pa.ArrowInvalid:
                    found.append(file)
                    continue
                found.append(str([(f.name, str(f.type)) for f in pq.read_schema(path, filesystem=system)]))
            yield pa.RecordBatch.from_pydict({"layout": found, "file": batch["file"]})

    parts = min(len(files), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(f,) for f in files], "file string").repartition(parts)
    return [r[0] for r in rows.mapInArrow(read, "layout string, file string").groupBy("layout").agg(F.min("file")).select("min(file)").collect()]


def read_extract(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one extract under its declared schema, failing on any mismatch in any of its files.

    Only the file footers are inspected for the check, by tasks where there
    are several; the scan itself keeps column pruning and filter pushdown.
    """
    declared = SCHEMAS[name]
    path = extract_path(base, name)
    parts = [f for f in input_files(spark, path) if f.rsplit("/", 1)[1][0] not in "_."]
    for file in layouts(spark, parts) if len(parts) > 1 else [path]:
        check_schema(spark.read.parquet(file).schema, declared, file)
    return spark.read.schema(declared).parquet(path)


class Extracts:
    """Lazy access to the extracts of one input folder, read once each."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_extract(self.spark, self.base, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)


def rejection_rule(name: str) -> Column:
    """True for rows that fail validation and go to quarantine."""
    from cohortline.functions.text import slice_scan_date

    rule = F.col(REQUIRED_KEY[name]).isNull()
    if name == "body_comp":
        rule = rule | slice_scan_date(F.col("slice_name")).isNull()
    return rule


def ingest_extracts(spark: SparkSession, base: str, out_root: str) -> DataFrame:
    """Land the ten extracts as typed snapshots, quarantining invalid rows.

    Kept rows go unchanged to ``{out_root}/tables/{name}``; rejected rows go
    unchanged, with a ``table_name`` column, to ``{out_root}/quarantine/{name}``.
    Outputs are overwritten as a whole, so rerunning on the same input gives
    the same outputs and counts and never appends. Returns one row of counts
    per table.
    """
    counts = []
    for name in EXTRACT_NAMES:
        df = read_extract(spark, base, name).withColumn("_rejected", rejection_rule(name))
        df.where(~F.col("_rejected")).drop("_rejected").write.mode("overwrite").parquet(f"{out_root}/tables/{name}")
        (
            df.where(F.col("_rejected"))
            .drop("_rejected")
            .withColumn("table_name", F.lit(name))
            .write.mode("overwrite")
            .parquet(f"{out_root}/quarantine/{name}")
        )
        counts.append(
            df.agg(
                F.count("*").alias("rows_read"),
                F.count_if(F.col("_rejected")).alias("rows_rejected"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    report = reduce(DataFrame.unionByName, counts).select(
        "table_name",
        "rows_read",
        "rows_rejected",
        (F.col("rows_read") - F.col("rows_rejected")).alias("rows_kept"),
    )
    report.write.mode("overwrite").parquet(f"{out_root}/report")
    return spark.read.parquet(f"{out_root}/report")
