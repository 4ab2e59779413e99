"""Web archives: WARC files with a two-level capture index.

Records are gzip members of about equally large files. The index has one line
per capture, sorted by its URL with the host reversed (``com,example)/path``),
in compressed blocks; a directory with each block's first key is enough to
find the one block where a URL can stand, and in it the bytes to read.

The files are written by tasks into a folder of their own. Only those that a
finished task has reported belong to the archive, so a task that is run again
leaves at most an unused file.
"""

from __future__ import annotations

import bisect
import gzip
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.session import cut_lineage, new_run_folder

#: Smallest payload, in bytes, that a revisit record may stand for.
REVISIT_FROM = 100
_FILE_BYTES = 64 * 2**20
_BLOCK_CAPTURES = 2000
#: Bytes of records that one task reads back, about.
_READ_BYTES = 8 * 2**20
_LEVEL = 3


@dataclass
class Archive:
    """The folder of an archive and its directory: first key, file, offset and length of each index block, and its captures and their bytes."""

    folder: str
    directory: DataFrame


def url_key(url: Column) -> Column:
    """Sort key of a URL: reversed host, then port, path and query, in lower case; a null URL's key is empty."""
    bare = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://(?:[^/@]*@)?(?:www\d*\.)?|#.*$", "")
    host = F.regexp_extract(bare, r"^[^/:?]*", 0)
    rest = F.substr(bare, F.length(host) + 1)
    return F.when(bare == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.when(rest == "", "/").otherwise(rest)))


class _Writer:
    """Appends gzip members to new files of a folder and tells where they stand."""

    def __init__(self, folder: str, suffix: str) -> None:
        self.fs, self.folder = pyarrow.fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder}")
        self.fs.create_dir(self.folder, recursive=True)
        self.suffix, self.file, self.at = suffix, None, 0

    def append(self, data: bytes) -> tuple[str, int, int]:
        if self.file is None or self.at >= _FILE_BYTES:
            self.close()
            self.name, self.at = f"{uuid.uuid4().hex}{self.suffix}", 0
            self.file = self.fs.open_output_stream(f"{self.folder}/{self.name}", compression=None)
        member = gzip.compress(data, _LEVEL, mtime=0)
        self.file.write(member)
        self.at += len(member)
        return self.name, self.at - len(member), len(member)

    def close(self) -> None:
        if self.file is not None:
            self.file.close()
            self.file = None


def _reader(folder: str) -> Callable[[str, int, int], bytes]:
    """A function from file, offset and length to the member that stands there."""
    fs, root = pyarrow.fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder}")
    files: dict[str, pa.NativeFile] = {}

    def read(name: str, offset: int, length: int) -> bytes:
        if name not in files:
            for old in files.values():
                old.close()
            files.clear()
            files[name] = fs.open_input_file(f"{root}/{name}")
        files[name].seek(offset)
        return gzip.decompress(files[name].read(length))

    return read


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A WARC record of a page's HTTP response; a revisit has the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {' '.join((url or '').split())}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of a record, names in lower case."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    return fields, _fields(http), payload


def _fields(head: bytes) -> dict[str, str]:
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in head.decode("utf-8").split("\r\n")[1:])}


_CAPTURE = "url_key string, page_id long, file string, offset long, length long"
_BLOCK = "first_key string, file string, offset long, length long, captures long, bytes long"


def write_archive(pages: DataFrame, folder: str) -> Archive:
    """Write pages (``page_id``, ``url``, ``html``) as WARC files with their index into a new ``folder``.

    The payload is the html in UTF-8, empty for a null. Of equal payloads of at
    least REVISIT_FROM bytes the one with the smallest page_id is written; the
    others revisit it. Rows with a repeated page_id are written each, and those
    without one as responses.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    repeated = pages.where(F.octet_length("payload") >= REVISIT_FROM).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    first = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    pages = pages.join(repeated.drop("n"), "digest", "left").select(url_key(F.col("url")).alias("url_key"), "page_id", "url", "payload", "digest", first.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _Writer(f"{folder}/records", ".warc.gz")
        for batch in batches:
            places = [writer.append(record(*row)) for row in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "payload", "digest", "refers_to")))]
            columns = [pa.array([p[i] for p in places], t) for i, t in enumerate((pa.string(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch["url_key"], batch["page_id"], *columns], ["url_key", "page_id", "file", "offset", "length"])
        writer.close()

    captures = cut_lineage(pages.mapInArrow(write, _CAPTURE))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _Writer(f"{folder}/index", ".cdx.gz")
        for batch in batches:
            rows = list(zip(*(c.to_pylist() for c in batch.columns)))
            for at in range(0, len(rows), _BLOCK_CAPTURES):
                block = rows[at : at + _BLOCK_CAPTURES]
                # White space in a key would part its line.
                lines = "\n".join("\t".join(("%20".join(key.split()), *("" if x is None else str(x) for x in more))) for key, *more in block)
                place = writer.append(lines.encode())
                entry = ("%20".join(block[0][0].split()), *place, len(block), sum(row[-1] for row in block))
                yield pa.RecordBatch.from_pylist([dict(zip(("first_key", "file", "offset", "length", "captures", "bytes"), entry))])
        writer.close()

    ordered = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return Archive(folder, cut_lineage(ordered.mapInArrow(index, _BLOCK)))


def _captures(block: bytes) -> list[tuple[str, int | None, str, int, int]]:
    rows = (line.split("\t") for line in block.decode().split("\n"))
    return [(key, int(page) if page else None, file, int(offset), int(length)) for key, page, file, offset, length in rows]


def look_up(archive: Archive, url: str) -> list[bytes]:
    """All records of one URL, by binary search in the directory and in the blocks it points to."""
    spark = archive.directory.sparkSession
    key = spark.range(1).select(url_key(F.lit(url))).first()[0]
    key = "%20".join(key.split())
    before = archive.directory.where(F.col("first_key") < key).agg(F.max(F.struct("first_key", "file", "offset", "length"))).first()[0]
    blocks = [before] if before else []
    blocks += archive.directory.where(F.col("first_key") == key).select("first_key", "file", "offset", "length").collect()
    read_index, read_record = _reader(f"{archive.folder}/index"), _reader(f"{archive.folder}/records")
    found = []
    for block in blocks:
        rows = _captures(read_index(*block[1:]))
        at = bisect.bisect_left(rows, (key,))
        while at < len(rows) and rows[at][0] == key:
            found.append(read_record(*rows[at][2:]))
            at += 1
    return found


def read_archive(archive: Archive) -> DataFrame:
    """What the archive holds of each capture: page_id, payload_bytes, payload_digest, record_type, refers_to, url.

    Goes from the directory to the blocks and on to the records, file by file.
    Size and digest are those of the payload read; a revisit has them from its
    own header.
    """
    folder = archive.folder

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = _reader(f"{folder}/index")
        for batch in batches:
            for row in batch.to_pylist():
                rows = _captures(read(row["file"], row["offset"], row["length"]))
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows]) for i in (2, 3, 4)], ["file", "offset", "length"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        read = _reader(f"{folder}/records")
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                fields, http, payload = parse_record(read(row["file"], row["offset"], row["length"]))
                page, original = fields["warc-record-id"][10:-1], fields.get("warc-refers-to")
                whole = original is None
                out.append((
                    int(page) if page else None, len(payload) if whole else int(http["content-length"]),
                    hashlib.sha256(payload).hexdigest() if whole else fields["warc-payload-digest"].removeprefix("sha256:"),
                    fields["warc-type"], None if whole else int(original[10:-1]), fields["warc-target-uri"] or None,
                ))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], names)

    # Places are small beside what they point to, so the number of tasks follows the records.
    tasks = (archive.directory.agg(F.sum("bytes")).first()[0] or 0) // _READ_BYTES + 1
    places = archive.directory.select("file", "offset", "length").repartition(tasks, "file", "offset").mapInArrow(entries, "file string, offset long, length long")
    places = places.repartition(tasks, "file").sortWithinPartitions("file", "offset")
    return places.mapInArrow(records, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page in a new folder of the shared work folder and read the archive back."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return read_archive(write_archive(pages, new_run_folder(spark, "archive")))
