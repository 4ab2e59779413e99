"""Stretches of a text in which the same words come round again and again.

A run is a stretch of words with a smallest period that no neighbouring word
extends. The words of a text feed a suffix automaton, whose links form a tree:
the suffixes of the words read so far are the path from one state to the root.
A link-cut access walks that path for each word and recolours it with the
word's position. The colours that it replaces tell where these suffixes ended
last. A suffix at least as long as the distance to its last end is a square,
and the squares of one start and period are a run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from llm.hashed_text import string_runs

#: Words, and periods, that a run has at least.
LEAST_WORDS, LEAST_PERIODS = 24, 3

_RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))
_ARROW_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SuffixAutomaton:
    """Suffix links and longest lengths of the states of a sequence; ``ends[i]`` is the state of its first i+1 items."""

    def __init__(self, items: list[int]) -> None:
        moves: list[dict[int, int]] = [{}]
        link, length = [-1], [0]
        self.link, self.length, self.ends = link, length, []
        last = 0
        for item in items:
            new = len(link)
            moves.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and item not in moves[at]:
                moves[at][item] = new
                at = link[at]
            if at >= 0:
                to = moves[at][item]
                if length[to] == length[at] + 1:
                    link[new] = to
                else:
                    copy = len(link)
                    moves.append(moves[to].copy())
                    length.append(length[at] + 1)
                    link.append(link[to])
                    link[to] = link[new] = copy
                    while at >= 0 and moves[at].get(item) == to:
                        moves[at][item] = copy
                        at = link[at]
            last = new
            self.ends.append(new)

    def path_tops(self) -> list[int]:
        """The top state of each state's heavy path, which follows the largest subtree at every state."""
        order = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        size, heavy, top = [1] * len(self.link), [0] * len(self.link), list(range(len(self.link)))
        for state in reversed(order):
            above = self.link[state]
            size[above] += size[state]
            if not heavy[above] or size[state] > size[heavy[above]]:
                heavy[above] = state
        for state in order:
            if heavy[self.link[state]] == state:
                top[state] = top[self.link[state]]
        return top


def squares(items: list[int]) -> dict[tuple[int, int], int]:
    """Last position of each periodic stretch of at least two periods, by (start, smallest period).

    Each heavy path of the automaton's link tree keeps its coloured segments
    as a stack, the one nearest the root on top, so that an access replaces a
    logarithmic number of segments on average.
    """
    automaton = SuffixAutomaton(items)
    link, length, top = automaton.link, automaton.length, automaton.path_tops()
    segments: list[list[tuple[int, int]]] = [[] for _ in link]
    found: dict[tuple[int, int], int] = {}
    for position, state in enumerate(automaton.ends):
        newest = -1
        while state > 0:
            reach, path = length[state], segments[top[state]]
            replaced = []
            covered = 0
            while path and path[-1][0] <= reach:
                replaced.append(path.pop())
                covered = replaced[-1][0]
            if path and covered < reach:
                replaced.append((reach, path[-1][1]))
            path.append((reach, position))
            # A colour's deepest segment comes first and has its longest suffix.
            for longest, before in reversed(replaced):
                if before != newest:
                    newest = before
                    period = position - before
                    if period <= longest:
                        found[before - longest + 1, period] = position
            state = link[top[state]]
    return found


def _stretches(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of the stretches outside which no run can lie.

    Every eight words in a row inside a run come again within the run, at most
    a third of its length away. Stretches without that are left out, until the
    rest no longer shrinks.
    """
    size = 8
    value = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        value = value * _MULTIPLIER + words[i : i + len(value)]
    order = np.argsort(value, kind="stable")
    value = value[order]
    step = np.where(value[1:] == value[:-1], np.diff(order), len(words))
    nearest = np.empty(len(value), np.int64)
    nearest[order] = np.minimum(np.append(step, len(words)), np.insert(step, 0, len(words)))
    inside = nearest <= len(words) // LEAST_PERIODS
    while True:
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts + size - 1
        room = np.where(long >= LEAST_WORDS, long // LEAST_PERIODS, 0)
        fits = nearest[inside] <= np.repeat(room, ends - starts)
        if fits.all():
            return zip(starts.tolist(), (ends + size - 1).tolist())
        inside[inside] = fits


def word_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """The runs of a sequence of words as (start, length, period), in order.

    A run has at least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods.
    """
    if len(words) < LEAST_WORDS:
        return []
    numbers: dict[bytes, int] = {}
    ids = np.fromiter(map(numbers.setdefault, words, count(1)), np.uint64, len(words))
    out = []
    for first, end in _stretches(ids):
        for (start, period), last in squares(ids[first:end].tolist()).items():
            if last - start + 1 >= max(LEAST_WORDS, LEAST_PERIODS * period):
                out.append((first + start, last - start + 1, period))
    return sorted(out, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, each run cut to its first period."""
    if not runs:
        return b" ".join(words)
    depth = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)])


def with_runs(docs: DataFrame) -> DataFrame:
    """Add ``runs`` (start and length in words, period) and ``collapsed``, the text without repeats.

    They replace columns of these names; all others stay. Words are separated
    by ASCII white space and compared as they are written. Null and empty texts
    have no runs and an empty collapsed text. A task holds one text's words and,
    for each word of a periodic stretch, about half a kilobyte.
    """
    docs = docs.drop("runs", "collapsed")
    schema = T.StructType([*docs.schema.fields, T.StructField("runs", _RUNS), T.StructField("collapsed", T.StringType())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in string_runs(batch["text"]):
                runs, collapsed = [], []
                for text in texts:
                    words = (text or "").encode().split()
                    runs.append(word_runs(words))
                    collapsed.append(collapse(words, runs[-1]).decode())
                part = batch.slice(row, len(texts))
                row += len(texts)
                found = pa.array([[dict(zip(("start", "length", "period"), run)) for run in some] for some in runs], _ARROW_RUNS)
                yield pa.RecordBatch.from_arrays([*part.columns, found, pa.array(collapsed, pa.string())], names=schema.names)

    return docs.mapInArrow(find, schema)


def summarise_runs(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the run with the most periods, and checksums.

    ``docs`` has ``doc_id`` and ``text``. Returns doc_id, n_runs; start, length,
    period and exponent_milli (thousandths of length over period, rounded down)
    of the run with the greatest exact length over period, of several the
    earliest, then that of the smallest period, null without runs; and SHA-256
    sums of the list of runs and of the collapsed text.
    """
    found = with_runs(docs.select("doc_id", "text")).drop("text")
    ahead = "a.length * b.period > b.length * a.period or (a.length * b.period = b.length * a.period and (a.start, a.period) < (b.start, b.period))"
    best = f"reduce(slice(runs, 2, greatest(size(runs) - 1, 0)), get(runs, 0), (b, a) -> if({ahead}, a, b))"
    listed = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    return found.selectExpr("*", f"{best} as best").selectExpr(
        "doc_id", "cast(size(runs) as long) as n_runs", "best.start", "best.length", "best.period",
        "best.length * 1000 div best.period as exponent_milli",
        f"sha2({listed}, 256) as runs_sha256", "sha2(collapsed, 256) as collapsed_sha256",
    )
