"""Pick one row per key by an explicit order, skew-safely.

``first_per_key`` is a grouped ``min`` over a struct whose leading fields are
the sort keys. Unlike a window with ``row_number``, the aggregate is combined
map-side before the shuffle, so a patient holding a large share of all rows
never lands in one task whole. Null sort keys are encoded explicitly so that
they sort last (a bare struct ``min`` would let nulls win).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asc(c: Column | str) -> tuple[Column, bool]:
    return (F.col(c) if isinstance(c, str) else c, True)


def desc(c: Column | str) -> tuple[Column, bool]:
    return (F.col(c) if isinstance(c, str) else c, False)


def _sort_fields(order: Sequence[tuple[Column, bool]]) -> list[Column]:
    fields = []
    for i, (c, ascending) in enumerate(order):
        fields.append(c.isNull().alias(f"_n{i}"))  # nulls last either way
        if ascending:
            fields.append(c.alias(f"_v{i}"))
        else:
            fields.append(_negate(c).alias(f"_v{i}"))
    return fields


def _negate(c: Column) -> Column:
    return -c


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[Column, bool]],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (nulls last per key).

    ``order`` is a list of ``asc(...)`` / ``desc(...)``; descending keys must be
    numeric (use epoch days or microseconds for dates and times). Put a unique
    tiebreak last to make the choice deterministic. Returns ``keys`` plus
    ``columns`` (default: all other columns).
    """
    keys = list(keys)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(c) for c in columns]).alias("_row")
    best = F.min(F.struct(*_sort_fields(order), payload)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best._row")[c].alias(c) for c in columns])


def epoch_micros(ts: Column) -> Column:
    """Seconds since 1970 of a zone-free timestamp (fractional), for ordering."""
    from cohortline.functions.dates import elapsed_seconds

    return elapsed_seconds(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def epoch_days(d: Column) -> Column:
    return F.unix_date(d)
