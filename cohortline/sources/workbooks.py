"""Reading spreadsheet workbooks (.xlsx) as a distributed job.

The folder is listed by Spark's ``binaryFile`` source; each workbook is
parsed in a Python task (``zipfile`` and ``xml.etree``, no spreadsheet
library) row by row into long (file, row, column, text) cells. Headers become unique
snake-case names. ``typed_table`` pivots the cells of one layout into a table
with a declared schema, keeping ``source_file`` and ``sheet_row_no``.
"""

from __future__ import annotations

import datetime as _dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline.functions.text import unique_snake_case

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}
CELL_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("sheet_row_no", T.LongType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
EXCEL_EPOCH = _dt.datetime(1899, 12, 30)
#: Cells that a task holds at a time, whatever the size of a sheet.
CELLS_AT_ONCE = 50_000


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_path(z: zipfile.ZipFile, sheet: str | None) -> tuple[str, str]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = wb.findall("m:sheets/m:sheet", _NS)
    if not sheets:
        raise ValueError("workbook has no sheets")
    chosen = sheets[0] if sheet is None else next((s for s in sheets if s.get("name") == sheet), None)
    if chosen is None:
        raise ValueError(f"no sheet named {sheet!r}")
    rid = chosen.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS) if r.get("Id") == rid)
    target = target.lstrip("/")
    return chosen.get("name"), target if target.startswith("xl/") else f"xl/{target}"


def _elements(z: zipfile.ZipFile, path: str, tag: str) -> Iterator[ET.Element]:
    """The elements of one tag in file order, each dropped once it was used."""
    tag = f"{{{_NS['m']}}}{tag}"
    above: list[ET.Element] = []
    with z.open(path) as file:
        for event, element in ET.iterparse(file, events=("start", "end")):
            if event == "start":
                above.append(element)
                continue
            above.pop()
            if element.tag == tag:
                yield element
                if above:
                    above[-1].remove(element)


def _text(element: ET.Element) -> str:
    return "".join(t.text or "" for t in element.iter(f"{{{_NS['m']}}}t"))


def sheet_rows(z: zipfile.ZipFile, path: str, na: str | None = None) -> Iterator[list[str | None]]:
    """The rows of a sheet as texts, read one at a time."""
    shared = [_text(si) for si in _elements(z, "xl/sharedStrings.xml", "si")] if "xl/sharedStrings.xml" in z.namelist() else []
    for row in _elements(z, path, "row"):
        vals: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            t = c.get("t")
            v = c.find("m:v", _NS)
            if t == "s" and v is not None:
                text = shared[int(v.text)]
            elif t == "inlineStr":
                text = _text(c)
            elif t == "b" and v is not None:
                text = "TRUE" if v.text == "1" else "FALSE"
            else:
                text = v.text if v is not None else None
            if na is not None and text == na:
                text = None
            vals[_col_index(c.get("r"))] = text
        yield [vals.get(i) for i in range(max(vals) + 1 if vals else 0)]


def sheet_cells(content: bytes, sheet: str | None = None, na: str | None = None, max_rows: int | None = None) -> Iterator[tuple[str, int, str, str | None]]:
    """(sheet name, data row number, header, text) of each cell of a workbook's sheet."""
    z = zipfile.ZipFile(io.BytesIO(content))
    name, path = _sheet_path(z, sheet)
    rows = sheet_rows(z, path, na)
    headers = unique_snake_case([h or f"column_{i + 1}" for i, h in enumerate(next(rows, []))])
    for i, row in enumerate(islice(rows, max_rows), start=1):
        for j, h in enumerate(headers):
            yield name, i, h, row[j] if j < len(row) else None


def workbook_cells(
    spark: SparkSession, folder: str, sheet: str | None = None, na: str | None = None, max_rows: int | None = None
) -> DataFrame:
    """Long cells of every ``*.xlsx`` under ``folder``: one workbook per task.

    ``na`` is a token read as null; ``max_rows`` caps the data rows read per
    sheet (in sheet order), as a row limit on a sheet does.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true").load(folder)

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                found = sheet_cells(bytes(content), sheet, na, max_rows)
                while part := [(path, *cell) for cell in islice(found, CELLS_AT_ONCE)]:
                    yield pd.DataFrame(part, columns=[f.name for f in CELL_SCHEMA.fields])

    return files.select("path", "content").repartition(F.col("path")).mapInPandas(cells, CELL_SCHEMA)


def _typed(c: F.Column, t: T.DataType) -> F.Column:
    if isinstance(t, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        # Excel stores dates as day counts from 1899-12-30.
        serial = c.try_cast(T.DoubleType())
        micros = (serial * F.lit(86_400_000_000.0)).cast(T.LongType())
        ts = F.timestamp_add("MICROSECOND", micros, F.lit(EXCEL_EPOCH).cast(T.TimestampNTZType()))
        ts = F.coalesce(ts, F.try_to_timestamp(c).cast(T.TimestampNTZType()))
        return ts.cast(t)
    if isinstance(t, T.BooleanType):
        return F.upper(c).isin("TRUE", "1")
    if isinstance(t, T.StringType):
        return c
    return c.try_cast(t)


def typed_table(cells: DataFrame, schema: T.StructType) -> DataFrame:
    """Pivot long cells into ``schema`` (columns by snake-case name), with
    ``source_file`` and ``sheet_row_no`` (data rows numbered from 1 in sheet
    order). Unlisted headers are ignored."""
    names = [f.name for f in schema.fields]
    wide = (
        cells.where(F.col("column_name").isin(*names))
        .groupBy("source_file", "sheet_row_no")
        .pivot("column_name", names)
        .agg(F.first("value"))
    )
    return wide.select("source_file", "sheet_row_no", *[_typed(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def read_workbooks(
    spark: SparkSession, folder: str, schema: T.StructType, sheet: str | None = None, na: str | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Typed table from every workbook in ``folder`` (named or first sheet)."""
    return typed_table(workbook_cells(spark, folder, sheet, na, max_rows), schema)
