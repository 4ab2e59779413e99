"""Workbooks are read row by row: typed, in sheet order and in little memory."""

import io
import tracemalloc
import zipfile

from pyspark.sql import types as T

from cohortline.sources.workbooks import read_workbooks, sheet_cells

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows):
    """A workbook made up for the test: names as shared strings, amounts as numbers."""
    lines = "".join(f'<row><c r="A{i}" t="s"><v>{i % 2 + 2}</v></c><c r="C{i}"><v>{i}.5</v></c></row>' for i in range(rows))
    head = '<row><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>Note</t></is></c><c r="C1" t="s"><v>1</v></c></row>'
    shared = "".join(f"<si><r><t>{x[:3]}</t></r><r><t>{x[3:]}</t></r></si>" for x in ("First Name", "Amount", "even", "odd"))
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets><sheet name="One" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="a" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}">{shared}</sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{head}{lines}</sheetData></worksheet>',
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return out.getvalue()


def test_long_sheet_needs_little_memory():
    content = workbook(20_000)
    tracemalloc.start()
    try:
        cells = sum(1 for _ in sheet_cells(content))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert cells == 60_000
    assert peak < 2_000_000


def test_rows_are_typed_and_numbered(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(workbook(3))
    schema = T.StructType().add("first_name", "string").add("note", "string").add("amount", "double")
    rows = read_workbooks(spark, str(tmp_path), schema, max_rows=2).sort("sheet_row_no").collect()
    assert [tuple(r)[1:] for r in rows] == [(1, "even", None, 0.5), (2, "odd", None, 1.5)]
