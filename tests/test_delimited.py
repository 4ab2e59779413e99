"""Comma-separated input; all names and values are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import types as T

from cohortline.sources.delimited import read_delimited
from cohortline.sources.extracts import SchemaMismatch

DECLARED = T.StructType([
    T.StructField("mrn", T.LongType()), T.StructField("taken", T.TimestampNTZType()), T.StructField("note", T.StringType()),
])


def write(folder, **files):
    folder.mkdir()
    for name, text in files.items():
        (folder / f"{name}.csv").write_text(text, encoding="utf-8", newline="")
    return str(folder)


def test_values_by_header_name_and_quarantine(spark, tmp_path):
    folder = write(
        tmp_path / "in",
        a='mrn,taken,note\n1,2020-01-02 03:04:05.000006," é, ""x""\r\nnext "\n1,NA,\none,NA,text\n',
        b="note,mrn,taken\nna,2,NA\nlate,3,soon\nshort,4\n",
    )
    got = read_delimited(spark, folder, DECLARED, str(tmp_path / "bad"))
    assert got.schema == DECLARED
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, dt.datetime(2020, 1, 2, 3, 4, 5, 6), ' é, "x"\r\nnext '), (1, None, None), (2, None, "na")], key=str
    )
    bad = [r.record for r in spark.read.parquet(str(tmp_path / "bad")).collect()]
    assert len(bad) == 3 and "short,4" in [b.strip() for b in bad]
    assert {"mrn": "3", "taken": "soon", "note": "late"} in [json.loads(b) for b in bad if b.startswith("{")]


@pytest.mark.parametrize("header", ["mrn,taken", "mrn,taken,note,more", "mrn,taken,remark"])
def test_other_header_fails_whichever_file_has_it(spark, tmp_path, header):
    folder = write(tmp_path / "in", a="mrn,taken,note\n1,NA,x\n", b=f"{header}\n1,NA,x\n", c="mrn,taken,note\n1,NA,x\n")
    with pytest.raises(SchemaMismatch, match="b.csv"):
        read_delimited(spark, folder, DECLARED, str(tmp_path / "bad"))
