"""Document fingerprints from closed syncmers.

A run of k characters is an anchor when the smallest of its inner runs of s
characters is the first or the last one. That depends on the run alone, so an
edit moves no anchor outside its reach. A fingerprint keeps the anchors with
the smallest hashes and where they stand; two texts are alike as far as their
anchors agree at one common shift.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.hashed_text import mix

#: Characters of an anchor and of its inner runs (both powers of two), and anchors kept.
ANCHOR, INNER, KEPT = 16, 4, 32
PART_BYTES = 12 * 2**20
_CHUNK_CHARS = 400_000
#: Positions are kept in steps of so many characters, up to the largest two-byte number.
_STEP = 16


def _runs(value: np.ndarray, length: int, to: int) -> np.ndarray:
    """Hashes of the runs of ``to`` characters from those of ``length``, both powers of two."""
    base = pow(0x100000001B3, length, 2**64)
    while length < to:
        value = value[: len(value) - length] * np.uint64(base) + value[length:]
        base, length = base * base % 2**64, length * 2
    return value


def anchors(texts: list[str]) -> list[np.ndarray]:
    """Fingerprint of each text: up to KEPT rows of (hash, position), by hash.

    A text in which no anchor lies, as it is short, is one itself; an empty text has none.
    """
    sizes = np.array([len(t) for t in texts])
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    out = [np.zeros((0, 2), np.int64)] * len(texts)
    ends = np.cumsum(sizes)

    def add_whole(chosen: np.ndarray) -> None:
        for i in np.flatnonzero(chosen):
            own = codes[ends[i] - sizes[i] : ends[i]]
            out[i] = np.array([[int(mix(np.array([hash(tuple(own.tolist())) % 2**64], np.uint64))[0] >> np.uint64(32)), 0]])

    add_whole((sizes > 0) & (sizes < ANCHOR))
    if len(codes) < ANCHOR:
        return out
    inner = _runs(codes, 1, INNER)
    whole = _runs(inner, INNER, ANCHOR)
    order = mix(inner)
    span, least = ANCHOR - INNER + 1, order
    width = 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(whole)], least[span - width : span - width + len(whole)])
    at = np.flatnonzero((order[: len(whole)] == least) | (order[span - 1 : span - 1 + len(whole)] == least))
    text = np.searchsorted(ends, at, side="right")
    inside = at + ANCHOR <= ends[text]
    at, text = at[inside], text[inside]
    # Text and hash in one number, so that one sort brings each text's smallest hashes together.
    key = (text.astype(np.uint64) << np.uint64(32)) | (mix(whole[at]) >> np.uint64(32))
    key, first = np.unique(key, return_index=True)
    text = text[first]
    starts = np.searchsorted(text, np.arange(len(texts) + 1))
    place = np.minimum((at[first] - (ends - sizes)[text]) // _STEP, 65535)
    pairs = np.stack([(key & np.uint64(0xFFFFFFFF)).astype(np.int64), place], axis=1)
    for i in np.flatnonzero(np.diff(starts)):
        out[i] = pairs[starts[i] : min(starts[i + 1], starts[i] + KEPT)]
    add_whole((sizes >= ANCHOR) & (np.diff(starts) == 0))
    return out


def written(fingerprint: np.ndarray) -> str:
    """The fingerprint as text: eight hexadecimal digits of hash and four of position per anchor."""
    rows = np.zeros(len(fingerprint), np.dtype([("hash", ">u4"), ("place", ">u2")]))
    rows["hash"], rows["place"] = fingerprint[:, 0], fingerprint[:, 1]
    return rows.tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common anchors (Dice coefficient) that agree at one shift; 1 for equal fingerprints."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    union = np.union1d(a[:, 0], b[:, 0])[:KEPT]
    _, i, j = np.intersect1d(a[:, 0], b[:, 0], assume_unique=True, return_indices=True)
    seen = a[i, 0] <= union[-1]
    shift = (a[i, 1] - b[j, 1])[seen]
    if not len(shift):
        return 0.0
    # Rounding may part equal shifts by one step.
    agree = max(int((np.abs(shift - s) <= 1).sum()) for s in np.unique(shift))
    share = agree / len(union)
    return 2 * share / (1 + share)


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


_RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _with_next(table: pa.Table) -> pa.Table:
    """Fingerprint the documents of a part; its last row is the document after the part."""
    rows = table.to_pandas()
    rows["text"] = rows["text"].fillna("")
    own = rows[rows["own"]].sort_values(["doc_id", "text"], ascending=[False, True], na_position="last")
    after = rows[~rows["own"]].sort_values("text")["text"].head(1)
    texts, ids = [*own["text"], *after], own["doc_id"].to_numpy()
    out: list[tuple] = []
    start = 0
    while start < len(ids):
        end, size = start, 0
        while end < len(ids) and (end == start or size + len(texts[end]) <= _CHUNK_CHARS):
            size += len(texts[end])
            end += 1
        here, following = texts[start:end], texts[start + 1 : end + 1]
        changed = [edited(t, f) for t, f in zip(here, following)]
        prints, prints_changed = anchors([*here, following[-1]]), anchors(changed)
        out += [
            (len(t), hashlib.sha256(c.encode("utf-8", "surrogatepass")).hexdigest(), written(p), written(q), likeness(p, q), likeness(p, n))
            for t, c, p, q, n in zip(here, changed, prints, prints_changed, prints[1:])
        ]
        start = end
    columns = list(zip(*out)) if out else [[]] * 6
    types = [pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
    return pa.table([pa.array(own["doc_id"], pa.int64(), from_pandas=True), *(pa.array(c, t) for c, t in zip(columns, types))], [c.split()[0] for c in _RESULT.split(", ")])


def fingerprint_documents(docs: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Fingerprints of each whole text and of the text half overwritten by the next document's.

    The next document has the next smaller doc_id; after the smallest comes the
    largest, and a single document follows itself. near_edited and near_next
    tell how like the text its edited form and the next document are (0 to 1).
    Null texts count as empty. Rows with one doc_id follow each other by text.
    """
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // part_bytes) + 1
    cuts = docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 else []
    cuts = np.unique(np.array(cuts, np.int64))

    def number(ids: pd.Series) -> np.ndarray:
        # Parts count from the largest ids; rows without one come last.
        found = len(cuts) - np.searchsorted(cuts, ids.fillna(0).to_numpy(np.int64), side="right")
        return np.where(ids.isna(), len(cuts), found)

    @F.pandas_udf("long")
    def part_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield pd.Series(number(ids))

    # One row per part, as many as the text has parts.
    heads = docs.select("doc_id", part_of("doc_id").alias("part")).groupBy("part").agg(F.max("doc_id").alias("head")).orderBy("part").collect()
    before = {r["head"]: heads[i - 1]["part"] for i, r in enumerate(heads)}

    @F.pandas_udf("long")
    def part_before(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield pd.Series([before.get(None if pd.isna(i) else int(i)) for i in ids], dtype="Int64")

    places = F.array(F.struct(part_of("doc_id").alias("part"), F.lit(True).alias("own")), F.struct(part_before("doc_id").alias("part"), F.lit(False).alias("own")))
    dealt = docs.select("doc_id", "text", F.explode(F.filter(places, lambda p: p["part"].isNotNull())).alias("place"))
    return dealt.select("doc_id", "text", "place.part", "place.own").groupBy("part").applyInArrow(_with_next, _RESULT)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint, edited fingerprint and likenesses of every document."""
    return fingerprint_documents(spark.read.parquet(f"{folder}/documents.parquet"))
