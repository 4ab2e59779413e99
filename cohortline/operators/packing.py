"""Packed multi-valued cells: building them and taking them apart."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLE_SEPARATOR = "; "   # between samples of one family
FAMILY_SEPARATOR = " or "  # between families of one collection


def pack_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: dict[str, str],
    separator: str,
) -> DataFrame:
    """Join each ``values`` column per ``keys`` group in ``order``.

    A packed value is null when any of its parts is null, so a missing piece
    is never silently dropped. Returns ``keys`` plus the packed columns.
    """
    parts = F.sort_array(F.collect_list(F.struct(F.col(order).alias("_o"), *[F.col(c).alias(c) for c in values.values()])))
    agg = df.groupBy(*keys).agg(
        parts.alias("_parts"),
        F.count("*").alias("_n"),
        *[F.count(c).alias(f"_c_{c}") for c in values.values()],
    )
    packed = {
        out: F.when(
            F.col(f"_c_{src}") == F.col("_n"),
            F.array_join(F.transform("_parts", _field(src)), separator),
        )
        for out, src in values.items()
    }
    return agg.select(*keys, *[e.cast(T.StringType()).alias(n) for n, e in packed.items()])


def _field(name: str):
    return lambda p: p[name]


def split_packed(c: Column, separators: Sequence[str]) -> Column:
    """Array of the non-empty pieces of ``c`` split at every separator."""
    pattern = "|".join(re.escape(s) for s in separators)
    return F.filter(F.split(c, pattern), lambda x: x != F.lit(""))


def explode_packed(df: DataFrame, column: str, separators: Sequence[str], piece: str, position: str) -> DataFrame:
    """One row per non-empty piece, numbered from 1 left to right."""
    return df.select(
        "*", F.posexplode(split_packed(F.col(column), separators)).alias("_pos", piece)
    ).withColumn(position, (F.col("_pos") + 1).cast(T.IntegerType())).drop("_pos")


def two_way_split(c: Column) -> Column:
    """Replace the first ' or ' by '; ', then cut at the first '; ' into two."""
    i = F.instr(c, FAMILY_SEPARATOR)
    replaced = F.when(
        i > 0,
        F.concat(
            F.substring(c, F.lit(1), i - 1),
            F.lit(SAMPLE_SEPARATOR),
            F.substring(c, i + len(FAMILY_SEPARATOR), F.lit(1 << 30)),
        ),
    ).otherwise(c)
    return F.split(replaced, re.escape(SAMPLE_SEPARATOR), 2)
