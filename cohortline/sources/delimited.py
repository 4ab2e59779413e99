"""Comma-separated files read under a declared schema, with a quarantine for unfit records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline.session import cut_lineage
from cohortline.sources.extracts import SchemaMismatch

MISSING_TEXT = "NA"
_BROKEN = "_broken"


def read_delimited(spark: SparkSession, folder: str, declared: T.StructType, quarantine: str) -> DataFrame:
    """The folder's records under the declared names and types; unfit ones go to ``quarantine``.

    Every file starts with a header row, whose names may stand in any order; a
    file whose names differ from the declared ones fails the read. Empty text
    and ``NA`` become null, all other text stays as it is, line breaks
    included. A record with a value that doesn't fit its type, or with too few
    or too many fields, is written to ``quarantine`` as JSON with its file's
    path. Repeated records stay repeated.
    """
    names = declared.names
    fields = [f"f{i}" for i in range(len(names))]
    raw = (
        spark.read.schema(", ".join(f"{f} string" for f in [*fields, _BROKEN]))
        .options(header=False, multiLine=True, quote='"', escape='"', mode="PERMISSIVE", columnNameOfCorruptRecord=_BROKEN)
        .csv(folder)
        .select(F.col("_metadata.file_path").alias("file"), F.array(*fields).alias("fields"), _BROKEN)
    )
    raw = cut_lineage(raw)
    is_header = F.col(_BROKEN).isNull() & (F.array_sort("fields") == F.array(*(F.lit(n) for n in sorted(names))))
    headers = raw.groupBy("file").agg(F.first(F.when(is_header, F.col("fields")), ignorenulls=True).alias("header"))
    odd = headers.where(F.col("header").isNull()).select("file").head(3)
    if odd:
        raise SchemaMismatch(f"header differs from the declared {names} in {[r.file for r in odd]}")

    records = raw.join(headers, "file").where(~F.col("fields").eqNullSafe(F.col("header")))
    text = {n: F.try_element_at("fields", F.array_position("header", n).cast("int")) for n in names}
    present = {n: F.when(~t.isin("", MISSING_TEXT), t) for n, t in text.items()}
    typed = {f.name: present[f.name].try_cast(f.dataType) for f in declared.fields}
    unfit = F.col(_BROKEN).isNotNull()
    for n in names:
        unfit = unfit | (present[n].isNotNull() & typed[n].isNull())
    records.where(unfit).select(
        "file", F.coalesce(_BROKEN, F.to_json(F.map_from_arrays("header", "fields"))).alias("record")
    ).write.mode("append").parquet(quarantine)
    return records.where(~unfit).select(*(typed[n].alias(n) for n in names))
