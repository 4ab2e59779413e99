"""Patient characteristics: the display table by CH status, and the summaries of the White subgroup."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.variables import labelled, labels_of
from cohortline.operators.summary import categorical_summary, continuous_summary, observed_levels
from cohortline.plans.describe import CATEGORICAL, CONTINUOUS, GROUPS, OVERALL, compare_groups
from cohortline.plans.features import Features

def one_decimal(value: Column) -> Column:
    """Text with one decimal; halves, and values within 1e-9 of one, round away from zero."""
    size = F.floor(F.abs(value) * 10 + 0.5 + 1e-8) / 10
    return F.format_string("%.1f", F.when((value < 0) & (size > 0), -size).otherwise(size))


def _cell(*parts: Column | str) -> Column:
    """The parts as one text; null if one of them is."""
    return F.concat(*(F.lit(p) if isinstance(p, str) else p for p in parts))


def _number(name: str) -> Column:
    return F.when(F.col(name).isNotNull(), one_decimal(F.col(name)))


def characteristics(continuous: DataFrame, categorical: DataFrame, tests: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Display cells per variable, level and group from summary tables and tests.

    A continuous variable has one ``statistic`` row, a categorical one a
    ``level`` row per level (deaths only their count of level 1), and each
    variable with nulls a ``missing`` row.
    """
    quartiles = _cell(" (", _number("p25"), ", ", _number("p75"), ")")
    span = F.when(F.col("variable") == "os_months", _cell(" [", _number("min"), "-", _number("max"), "]")).otherwise("")
    none = F.lit(None).cast("string").alias("level")
    statistic = continuous.select("variable", F.lit("statistic").alias("row_type"), none, "group", _cell(_number("median"), span, quartiles).alias("cell"))
    levels = categorical.where(F.col("level").isNotNull() & ((F.col("variable") != "os_event") | (F.col("level") == "1"))).select(
        "variable", F.lit("level").alias("row_type"), "level", "group", _cell(F.col("n").cast("string"), " (", _number("pct"), "%)").alias("cell")
    )
    nulls = continuous.select("variable", "group", F.col("n_missing").alias("n")).unionByName(
        categorical.where(F.col("level").isNull()).select("variable", "group", "n")
    )
    with_nulls = nulls.where("n > 0").select("variable").distinct()
    missing = nulls.join(with_nulls, "variable", "left_semi").select(
        "variable", F.lit("missing").alias("row_type"), none, "group", F.col("n").cast("string").alias("cell")
    )
    cells = statistic.unionByName(levels).unionByName(missing)
    columns = zip((*GROUPS, OVERALL), ("no_ch", "ch", "overall"))
    table = cells.groupBy("variable", "row_type", "level").agg(*(F.max(F.when(F.col("group") == g, F.col("cell"))).alias(c) for g, c in columns))
    return table.join(tests.select("variable", "p_value"), "variable", "left").select(
        "variable", labelled(F.col("variable"), labels).alias("label"),
        "row_type", "level", "no_ch", "ch", "overall", "p_value",
    )


def _with_text_event(analysis: DataFrame) -> DataFrame:
    return analysis.withColumn("os_event", F.col("os_event").cast("string"))


def patient_characteristics_table(spark: SparkSession, base: str) -> DataFrame:
    """Labelled patient characteristics by CH status and overall, with missing counts and p-values."""
    analysis = Features(spark, base).analysis
    return characteristics(
        continuous_summary(analysis, CONTINUOUS, "ch_status", GROUPS, OVERALL),
        categorical_summary(_with_text_event(analysis), CATEGORICAL, "ch_status", GROUPS, OVERALL),
        compare_groups(analysis),
        labels_of(analysis),
    )


def subgroup_summaries(analysis: DataFrame) -> DataFrame:
    """Continuous and categorical summaries by CH status of all patients and of White ones.

    Both cohorts list the levels that occur among all patients, so that their
    rows line up.
    """
    levels = observed_levels(_with_text_event(analysis), CATEGORICAL, "ch_status")
    parts = []
    for cohort, rows in (("All", analysis), ("White", analysis.where(F.col("race") == "White"))):
        numbers = continuous_summary(rows, CONTINUOUS, "ch_status", GROUPS, OVERALL)
        classes = categorical_summary(_with_text_event(rows), CATEGORICAL, "ch_status", GROUPS, OVERALL, levels)
        parts.append(numbers.unionByName(classes, allowMissingColumns=True).withColumn("cohort", F.lit(cohort)))
    return parts[0].unionByName(parts[1]).select(
        "cohort", "variable", "group", "level", "n", "n_missing", "pct", "median", "p25", "p75", "min", "max", "sd"
    )


def subgroup_summary_by_race(spark: SparkSession, base: str) -> DataFrame:
    """Summary tables of the White subgroup by CH status, alongside those of the whole cohort."""
    return subgroup_summaries(Features(spark, base).analysis)
