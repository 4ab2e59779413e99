"""Vectorised word hashing over Arrow string columns.

Words are maximal runs of bytes other than the ASCII white space 0x20 and
0x09-0x0D; A-Z count as a-z. Equal words have equal 64-bit hashes in every
task and session. All functions work on a slice of the column's UTF-8 buffer,
so no Python object is made per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_SPACE = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]
_WORD_BASE = 0x9E3779B97F4A7C15
_SHINGLE_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


# One random-looking value per byte; letters share it with their lower case and
# white space has none, so it adds nothing to the word before it.
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE[65:91] = _BYTE[97:123]
_BYTE[_SPACE] = 0
_IS_WORD = np.ones(256, bool)
_IS_WORD[_SPACE] = False
_POWER = _powers(_WORD_BASE, 1 << 12)
_FAR_POWER = _powers(int(_POWER[-1]) * _WORD_BASE % 2**64 | 1, 1 << 16)


def chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``max_bytes``.

    Yields (first row, end row, bytes, offsets into them); a longer text forms
    a run of its own. Null texts count as empty.
    """
    column = column.fill_null("") if column.null_count else column
    if not len(column):
        return
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def string_runs(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[list[str | None]]:
    """The column's texts as lists of about ``max_bytes``."""
    for row, end, _, _ in chunks(column, max_bytes):
        yield column.slice(row, end - row).to_pylist()


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    texts = len(offsets) - 1
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(texts, np.int64)
    inside = _IS_WORD[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[heads] = inside[heads]
    starts = np.flatnonzero(starts)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(texts, np.int64)
    first = starts[0]
    place = np.arange(first, len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    value = _BYTE[data[first:]]
    if place.max() < len(_POWER):
        value *= _POWER[place]
    else:
        value *= _POWER[place % len(_POWER)] * _FAR_POWER[place // len(_POWER) % len(_FAR_POWER)]
    hashes = mix(np.add.reduceat(value, starts - first))
    return hashes, np.diff(np.searchsorted(starts, offsets))


def shingle_sets(words: np.ndarray, counts: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed runs of ``size`` words of each text.

    Returns (hash, text index), sorted by both with the text first. A text of
    fewer words has its whole sequence as its only run; one without words none.
    """
    ends = np.cumsum(counts)
    short = np.flatnonzero((counts > 0) & (counts < size))
    text = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0))
    run = np.arange(len(text)) - np.repeat(
        np.cumsum(np.maximum(counts - size + 1, 0)) - np.maximum(counts - size + 1, 0), np.maximum(counts - size + 1, 0)
    )
    at = (ends - counts)[text] + run
    value = np.zeros(len(at), np.uint64)
    for i in range(size):
        value = value * np.uint64(_SHINGLE_BASE) + words[at + i]
    value = mix(value)
    if len(short):
        few = np.zeros(len(short), np.uint64)
        for i in range(size - 1):
            more = counts[short] > i
            few[more] = few[more] * np.uint64(_SHINGLE_BASE) + words[(ends - counts)[short][more] + i]
        # The length takes part: a short text equals no run of a longer one.
        value = np.concatenate([value, mix(few ^ mix(counts[short].astype(np.uint64)))])
        text = np.concatenate([text, short])
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    keep = np.ones(len(value), bool)
    keep[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return value[keep], text[keep]


def release_memory() -> None:
    """Give memory that this process no longer uses back to the system.

    Spark keeps Python workers for later tasks, and with them all that they
    have freed but not returned.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def releasing(run: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """``run`` on one group of rows, after which the memory of its working data is given back."""

    @wraps(run)
    def then_release(table: pa.Table) -> pa.Table:
        out = run(table)
        release_memory()
        return out

    return then_release


def pack(values: np.ndarray) -> bytes:
    """Ascending 64-bit values as byte planes of their steps.

    The high planes of small steps are zeros, which Spark's compression of
    shuffled data removes.
    """
    steps = np.diff(values, prepend=values.dtype.type(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes | np.ndarray) -> np.ndarray:
    """The values that ``pack`` was given."""
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)
