"""Numbered small records in a shared folder, each of which is there wholly or not at all."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from cohortline.session import input_files, source_tag, stable_folder


def _folder(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_record(spark: SparkSession, path: str) -> tuple[int, dict | None]:
    """Highest number in the folder, and the latest complete record.

    A record whose writer was stopped is cut short and doesn't count, but keeps its number.
    """
    folder, fs = _folder(spark, path)
    if not fs.exists(folder):
        return 0, None
    numbers = sorted((int(s.getPath().getName()) for s in fs.listStatus(folder) if s.getPath().getName().isdigit()), reverse=True)
    for number in numbers:
        stream = fs.open(_folder(spark, f"{path}/{number:012d}")[0])
        try:
            text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        if text.endswith("\n"):
            return numbers[0], json.loads(text)
    return (numbers[0] if numbers else 0), None


def add_record(spark: SparkSession, path: str, number: int, record: dict) -> None:
    """Write record ``number``; fails if another writer was first."""
    target, fs = _folder(spark, f"{path}/{number:012d}")
    stream = fs.create(target, False)
    stream.write(bytearray(f"{json.dumps(record)}\n".encode()))
    stream.close()


def maintained_folder(spark: SparkSession, source: str, purpose: str) -> str:
    """Folder where the output of ``source`` is kept up to date from call to call.

    New files in the source go on with what is there. Where a file that was
    read before has changed or gone, what was made of it can't be kept, and a
    new folder is begun.
    """
    root = stable_folder(spark, source_tag(source), purpose)
    files = input_files(spark, source)
    number, last = latest_record(spark, f"{root}/inputs")
    kept = last is not None and all(files.get(name) == state for name, state in last["files"].items())
    name = last["folder"] if kept else uuid.uuid4().hex
    if not kept or files != last["files"]:
        add_record(spark, f"{root}/inputs", number + 1, {"folder": name, "files": files})
    return f"{root}/{name}"
