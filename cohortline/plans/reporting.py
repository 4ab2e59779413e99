"""Display tables of model results, and stacked result sections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.variables import labels_of
from cohortline.operators.results import model_cells, stack_sections
from cohortline.plans.features import Features
from cohortline.plans.models import cox_grid_specs, cox_screen_specs, fit_cox_models


def _cox_tables(f: Features) -> tuple[DataFrame, DataFrame]:
    labels = labels_of(f.analysis)
    return tuple(model_cells(fit_cox_models(f.analysis, specs), "hazard_ratio", labels) for specs in (cox_screen_specs(), cox_grid_specs()))


def side_by_side(screen: DataFrame, grid: DataFrame) -> DataFrame:
    """Cells of each term's unadjusted model beside those of the model that adds it to the base."""
    uva = screen.select("term", "label", "level", F.col("n_events").alias("uva_n_events"), F.col("estimate").alias("uva_hr"))
    mva = grid.where(F.col("model_id") == F.concat(F.lit("base_"), F.col("term"))).select(
        "term", "label", "level", F.col("n_events").alias("mva_n_events"), F.col("estimate").alias("mva_hr")
    )
    both = uva.alias("uva").join(mva.alias("mva"), F.expr("uva.term = mva.term and uva.level <=> mva.level"), "full")
    names = [F.coalesce(f"uva.{c}", f"mva.{c}").alias(c) for c in ("term", "label", "level")]
    return both.select(*names, "uva_n_events", "uva_hr", "mva_n_events", "mva_hr")


def formatted_result_table(spark: SparkSession, base: str) -> DataFrame:
    """Hazard-ratio cells 'HR (low-high; p=...)', 'N (events)' per level and 'Reference'
    for the unadjusted screen and the adjusted grid, side by side per term."""
    return side_by_side(*_cox_tables(Features(spark, base)))


def stacked_result_sections(spark: SparkSession, base: str) -> DataFrame:
    """Unadjusted and adjusted Cox results stacked under section headers."""
    screen, grid = _cox_tables(Features(spark, base))
    return stack_sections([("Unadjusted Cox models", screen), ("Adjusted Cox models", grid)])
