"""Result tables: display cells, stacked sections, correction for the number of tests."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.functions.variables import labelled


def ratio_cell(est: Column, low: Column, high: Column, p: Column, digits: int = 2) -> Column:
    """'est (low-high; p=...)', with p below 0.001 written '<0.001'."""
    fmt = f"%.{digits}f"
    pv = F.when(p < 0.001, F.lit("<0.001")).otherwise(F.format_string("%.3f", p))
    return F.when(
        est.isNotNull(),
        F.concat(
            F.format_string(fmt, est), F.lit(" ("), F.format_string(fmt, low), F.lit("-"),
            F.format_string(fmt, high), F.lit("; p="), pv, F.lit(")"),
        ),
    )


def count_cell(n: Column, events: Column) -> Column:
    """'N (events)'."""
    return F.format_string("%d (%d)", n, events)


def model_cells(results: DataFrame, ratio: str, labels: Mapping[str, str]) -> DataFrame:
    """Display cells of tidy model results; reference levels read 'Reference'.

    ``n_events`` counts the rows and events of each level, so those of a
    text term sum to the model's.
    """
    est = F.when(F.col("is_reference"), F.lit("Reference")).otherwise(
        F.coalesce(ratio_cell(F.col(ratio), F.col("ci_low"), F.col("ci_high"), F.col("p_value")), F.col("status"))
    )
    return results.select(
        "model_id", "term", labelled(F.col("term"), labels).alias("label"), "level", est.alias("estimate"),
        count_cell(F.col("level_n"), F.col("level_events")).alias("n_events"), (F.col("p_value") < 0.05).alias("significant"),
    )


def stack_sections(sections: list[tuple[str, DataFrame]]) -> DataFrame:
    """Tables stacked under section headers, numbered in the given order."""
    parts = [df.select(F.lit(name).alias("section"), F.lit(i + 1).alias("section_order"), "*") for i, (name, df) in enumerate(sections)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def adjust_for_tests(results: DataFrame, family: str, level: float = 0.05) -> DataFrame:
    """Add ``q_value``, the p-value corrected for the false discovery rate within each ``family`` (Benjamini-Hochberg).

    ``significant`` and ``significant_adjusted`` compare both with ``level``.
    Rows without a p-value count for nothing and get nulls. A family has one
    row per fitted term, so each fits one task.
    """
    p, by_p = F.col("p_value"), Window.partitionBy(family).orderBy("p_value")
    tests = F.count(p).over(Window.partitionBy(family))
    rank = F.count(p).over(by_p.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    # Rounding must not take a value below its own p.
    ranked = results.withColumn("q_value", F.when(p.isNotNull(), F.greatest(p, p * tests / rank)))
    least = F.min("q_value").over(by_p.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    adjusted = ranked.withColumn("q_value", F.when(p.isNotNull(), F.least(least, F.lit(1.0))))
    return adjusted.withColumns({"significant": p < level, "significant_adjusted": F.col("q_value") < level})
