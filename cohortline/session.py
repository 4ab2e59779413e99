"""Session-level helpers: the shared work folder and checked broadcasts."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs.

    The cluster names it in ``spark.checkpoint.dir``; that setting is read
    from the session. Only a local session without the setting gets a fresh
    folder of its own (as tests do); a cluster session without it is an error,
    because a machine-local folder does not survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for it"
            )
        root = tempfile.mkdtemp(prefix="cohortline-")
        spark.sparkContext.setCheckpointDir(root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/cohortline/{purpose}/{uuid.uuid4().hex}"


def stable_folder(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the work root, for outputs that reruns replace."""
    cleaned = [p.strip("/").replace("/", "_") for p in parts if p]
    return "/".join([work_root(spark), "cohortline", *cleaned])


def source_tag(path: str) -> str:
    """Name that keeps the outputs of one input folder apart from all others': its last part and a hash of the whole path."""
    whole = path.rstrip("/") if "://" in path else os.path.abspath(path)
    return f"{os.path.basename(whole) or 'input'}-{hashlib.sha256(whole.encode()).hexdigest()[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared work folder."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows``.

    Larger inputs are returned unchanged, so the join falls back to a shuffle
    join (or to AQE's own runtime choice).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def input_files(spark: SparkSession, path: str) -> dict[str, str]:
    """All files at or below ``path``, with their size and time of change."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, listed = {}, fs.listFiles(p, True)
    while listed.hasNext():
        status = listed.next()
        found[status.getPath().toString()] = f"{status.getLen()}|{status.getModificationTime()}"
    return found


def inputs_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of the inputs' sizes and modification times and of this library's
    code: a stage output keyed by it is reused only while both are unchanged."""
    h = hashlib.sha256(_code_digest().encode())
    for path in sorted(paths):
        for name, state in sorted(input_files(spark, path).items()):
            h.update(f"{name}|{state}".encode())
    return h.hexdigest()[:24]


_CODE_DIGEST: list[str] = []


def _code_digest() -> str:
    if not _CODE_DIGEST:
        import pathlib

        root = pathlib.Path(__file__).resolve().parent
        h = hashlib.sha256()
        for f in sorted(root.rglob("*.py")):
            h.update(f.relative_to(root).as_posix().encode())
            h.update(f.read_bytes())
        _CODE_DIGEST.append(h.hexdigest())
    return _CODE_DIGEST[0]
