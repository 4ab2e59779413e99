"""Fisher's exact test of tables with two columns and any number of rows.

With fixed margins, the test sums the probabilities of all tables that are no
more likely than the observed one. Tables are filled row by row, smallest row
first; a partly filled table is a Spark row, and equal ones are merged. The
likeliest way to fill the rest bounds what a partial table can become: once
even that is no likelier than the observed table, all completions count, and
their sum is known in closed form. Only entries between these bounds go on, so
the last two rows are never enumerated and memory stays bounded by the batch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.session import cut_lineage

#: A table counts as no more likely than the observed one up to this relative difference.
RELATIVE_TOLERANCE = 1e-7
PARTIAL_TABLES = "variable string, rows array<long>, share double, threshold double, left long, log_p double, copies double, mass double"
_ARROW = pa.schema([
    ("variable", pa.string()), ("rows", pa.list_(pa.int64())), ("share", pa.float64()), ("threshold", pa.float64()),
    ("left", pa.int64()), ("log_p", pa.float64()), ("copies", pa.float64()), ("mass", pa.float64()),
])
_BATCH = 50_000
_STAGES_BETWEEN_CHECKPOINTS = 8

_SMALL = np.array([0.0] + [math.lgamma(n + 1) - 0.5 * math.log(2 * math.pi * n) - n * math.log(n) + n for n in range(1, 16)])


def _stirling_error(n: np.ndarray) -> np.ndarray:
    """log(n!) minus Stirling's formula; 0 for n = 0."""
    x = np.maximum(n, 16).astype(float)
    series = (1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / x**2) / x**2) / x**2) / x
    return np.where(n < 16, _SMALL[np.clip(n, 0, 15).astype(np.int64)], series)


def _deviance(k: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """k log(k / mean) + mean - k, without losing digits where both are large and close."""
    t = (k - mean) / mean
    return np.where(k > 0, mean * ((1 + t) * np.log1p(np.maximum(t, -1 + 1e-300)) - t), mean)


def log_binomial(k: np.ndarray, n: np.ndarray | int, share: float) -> np.ndarray:
    """Log probability of ``k`` successes in ``n`` draws; -inf outside 0 to n."""
    k, n = np.broadcast_arrays(np.asarray(k), np.asarray(n))
    inside = (k >= 0) & (k <= n)
    k = np.where(inside, k, 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        edge = np.where(k == 0, n * np.log1p(-share), n * np.log(share))
        middle = (
            _stirling_error(n) - _stirling_error(k) - _stirling_error(n - k) - _deviance(k, n * share) - _deviance(n - k, n * (1 - share))
            + 0.5 * np.log(n / (2 * np.pi * k * (n - k)))
        )
    return np.where(inside, np.where((k == 0) | (k == n), edge, middle), -np.inf)


def likeliest_filling(left: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Entries of the likeliest table whose rows sum to ``rows`` and whose first column sums to ``left``.

    One line of entries per value of ``left``. One more in a row of n with k
    multiplies the probability by (n - k) / (k + 1), which falls with k, so a
    proportional start needs few single steps.
    """
    at = np.floor((rows + 1) * ((left + len(rows) / 2) / (rows.sum() + len(rows)))[:, None]).astype(np.int64)
    at = np.clip(at, 0, rows)
    while True:
        missing = left - at.sum(1)
        if not missing.any():
            return at
        gain = np.where(at < rows, (rows - at) / (at + 1), -1.0)
        loss = np.where(at > 0, (rows - at + 1) / np.maximum(at, 1), np.inf)
        line = np.arange(len(left))
        up, down = missing > 0, missing < 0
        at[line[up], gain.argmax(1)[up]] += 1
        at[line[down], loss.argmin(1)[down]] -= 1


def _best(left: np.ndarray, rows: np.ndarray, share: float) -> np.ndarray:
    """Log probability of the likeliest filling; -inf where there is none."""
    fits = (left >= 0) & (left <= rows.sum())
    best = log_binomial(likeliest_filling(np.where(fits, left, 0), rows), rows, share).sum(1)
    return np.where(fits, best, -np.inf)


def _tail(edge: np.ndarray, step: int, left: np.ndarray, row: int, rest: int, share: float) -> np.ndarray:
    """Probability that the next row has ``edge`` or an entry beyond it in the direction of ``step``."""
    total = np.zeros(len(edge))
    line = np.arange(len(edge))
    term = np.exp(log_binomial(edge, row, share) + log_binomial(left - edge, rest, share))
    at = edge.astype(float)
    while len(line):
        for _ in range(16):
            total[line] += term
            if step < 0:
                term = term * at * (rest - left + at) / ((row - at + 1) * (left - at + 1))
            else:
                term = term * (row - at) * (left - at) / ((at + 1) * (rest - left + at + 1))
            # Beyond the last possible entry the factors above would turn negative.
            term = np.maximum(term, 0.0)
            at += step
        more = term > 1e-18 * total[line]
        line, term, at, left = line[more], term[more], at[more], left[more]
    return total


def fill_next_row(rows: np.ndarray, share: float, threshold: float, left: np.ndarray, log_p: np.ndarray, copies: np.ndarray) -> tuple[float, Iterator[dict[str, np.ndarray]]]:
    """Fill the first of ``rows`` in partial tables of one variable.

    ``left`` is what remains of the first column's total, ``log_p`` the log
    probability of the rows filled before, and ``copies`` the number of such
    tables. Returns the probability of all completions that are now known to
    count, and the tables that go on, in batches of these three columns.
    """
    row, rest = int(rows[0]), rows[1:]
    limit, weight = threshold - log_p, copies * np.exp(log_p)

    def counts(entry: np.ndarray) -> np.ndarray:
        return log_binomial(entry, row, share) + _best(left - entry, rest, share) <= limit

    top = likeliest_filling(left, rows)[:, 0]
    whole = counts(top)
    mass = (weight * np.exp(log_binomial(left, rows.sum(), share)))[whole].sum()
    bounds = []
    for end, step in ((np.maximum(0, left - rest.sum()) - 1, -1), (np.minimum(row, left) + 1, 1)):
        # Entries count less and less on both sides of the top: ``near`` doesn't count yet, ``far`` does or lies outside.
        near, far = top.copy(), end.copy()
        while (np.abs(far - near) > 1).any():
            middle = (near + far) // 2
            found = counts(middle) & (middle != near)
            far, near = np.where(found, middle, far), np.where(found, near, middle)
        bounds.append(far)
        beyond = ~whole & (far != end)
        mass += (weight[beyond] * _tail(far[beyond], step, left[beyond], row, int(rest.sum()), share)).sum()
    return float(mass), _between(*bounds, ~whole, row, share, left, log_p, copies) if len(rest) > 1 else iter(())


def _between(low: np.ndarray, high: np.ndarray, open_: np.ndarray, row: int, share: float, left: np.ndarray, log_p: np.ndarray, copies: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
    """One table for each entry between ``low`` and ``high`` of each open one."""
    ends = np.cumsum(np.where(open_, high - low - 1, 0))
    for start in range(0, int(ends[-1]), _BATCH):
        place = np.arange(start, min(start + _BATCH, int(ends[-1])))
        line = np.searchsorted(ends, place, side="right")
        entry = high[line] - ends[line] + place
        yield {"left": left[line] - entry, "log_p": log_p[line] + log_binomial(entry, row, share), "copies": copies[line]}


def first_tables(tables: pd.DataFrame) -> pd.DataFrame:
    """The empty table of each variable, from its observed cells ``c1`` and ``c2``."""
    out = []
    for table in tables.itertuples(index=False):
        c1 = np.asarray(table.c1, np.int64)
        rows = c1 + np.asarray(table.c2, np.int64)
        share = c1.sum() / rows.sum()
        observed = log_binomial(c1, rows, share).sum()
        out.append((table.variable, np.sort(rows), share, observed + math.log1p(RELATIVE_TOLERANCE), int(c1.sum()), 0.0, 1.0, 0.0))
    return pd.DataFrame(out, columns=_ARROW.names)


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch_of(variable: str, rows: np.ndarray, share: float, threshold: float, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
        n = len(columns["left"])
        lists = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * len(rows), np.tile(rows, n))
        same = {"variable": pa.repeat(variable, n), "rows": lists, "share": np.full(n, share), "threshold": np.full(n, threshold), "mass": np.zeros(n)}
        return pa.RecordBatch.from_pydict(same | columns, _ARROW)

    for batch in batches:
        is_open = pc.greater(pc.list_value_length(batch["rows"]), 0)
        yield batch.filter(pc.invert(is_open))
        batch = batch.filter(is_open)
        for variable in batch["variable"].unique():
            tables = batch.filter(pc.equal(batch["variable"], variable))
            variable, rows = variable.as_py(), np.array(tables["rows"][0].as_py(), np.int64)
            share, threshold = tables["share"][0].as_py(), tables["threshold"][0].as_py()
            mass, further = fill_next_row(rows, share, threshold, *(tables[name].to_numpy() for name in ("left", "log_p", "copies")))
            done = {"left": np.zeros(1, np.int64), "log_p": np.zeros(1), "copies": np.zeros(1), "mass": np.array([mass])}
            yield batch_of(variable, rows[:0], share, threshold, done)
            for columns in further:
                yield batch_of(variable, rows[1:], share, threshold, columns)


def fisher_tests(tables: DataFrame) -> DataFrame:
    """Two-sided p-value per variable: columns variable, p_value.

    ``tables`` has one row per variable with the cell counts ``c1`` and ``c2``
    of its levels in two groups; each needs two levels and two groups with rows.
    The work grows with the spread of the entries of all levels but the two
    largest, and is shared out over tasks.
    """
    partial = cut_lineage(tables.mapInPandas(lambda batches: map(first_tables, batches), PARTIAL_TABLES))
    levels = partial.agg(F.max(F.size("rows"))).first()[0] or 0
    total = partial.select("variable", F.col("left").alias("column"), F.aggregate("rows", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"), "share")
    for stage in range(1, levels):
        partial = partial.mapInArrow(_fill, PARTIAL_TABLES)
        if stage < levels - 1:
            merged = ["variable", "rows", "share", "threshold", "left", F.round("log_p", 10).alias("about")]
            partial = partial.groupBy(*merged).agg(F.max("log_p").alias("log_p"), F.sum("copies").alias("copies"), F.sum("mass").alias("mass")).drop("about")
        if stage % _STAGES_BETWEEN_CHECKPOINTS == 0:
            partial = cut_lineage(partial)
    mass = partial.groupBy("variable").agg(F.sum("mass").alias("mass"))

    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            of_all = [float(np.exp(log_binomial(t.column, t.n, t.share))) for t in batch.itertuples()]
            yield pd.DataFrame({"variable": batch["variable"], "p_value": np.minimum(batch["mass"] / of_all, 1.0)})

    return mass.join(total, "variable").mapInPandas(divide, "variable string, p_value double")
