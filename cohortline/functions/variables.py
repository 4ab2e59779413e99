"""Labels and levels of variables, kept in the metadata of their columns.

Spark carries a column's metadata through filters, joins and written tables,
so what is set once on a cohort reaches its models and display tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _with_metadata(df: DataFrame, key: str, values: Mapping[str, object]) -> DataFrame:
    return df.select(*[
        F.col(f"`{f.name}`").alias(f.name, metadata=f.metadata | {key: values[f.name]}) if f.name in values else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def set_labels(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Name variables for display; names of columns that ``df`` lacks are ignored."""
    return _with_metadata(df, "label", labels)


def set_levels(df: DataFrame, levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Order the levels of text variables, the baseline first; levels not listed follow alphabetically."""
    return _with_metadata(df, "levels", {name: list(some) for name, some in levels.items()})


def labels_of(df: DataFrame) -> dict[str, str]:
    return {f.name: f.metadata["label"] for f in df.schema.fields if "label" in f.metadata}


def levels_of(df: DataFrame, name: str) -> tuple[str, ...]:
    return tuple(df.schema[name].metadata.get("levels", ()))


def labelled(name: Column, labels: Mapping[str, str]) -> Column:
    """The label of the variable that ``name`` names, else the name itself."""
    if not labels:
        return name
    table = F.create_map(*(F.lit(x) for pair in labels.items() for x in pair))
    return F.coalesce(F.try_element_at(table, name), name)
