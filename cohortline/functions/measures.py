"""Body-measure expressions and banding.

Constants: pounds per kilogram 2.205, inches per metre 39.37, centimetres per
inch 2.54, and the Du Bois body-surface-area formula
0.007184 * cm^0.725 * kg^0.425.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

LB_PER_KG = 2.205
IN_PER_M = 39.37
CM_PER_IN = 2.54

# Four-band BMI classes: lower edges 18.5, 25, 30 (left-closed).
BMI_FOUR_EDGES = (18.5, 25.0, 30.0)
BMI_FOUR_LABELS = ("Underweight", "Healthy", "Overweight", "Obese")
# Three-band BMI classes used by the analysis: edges 25 and 30.
BMI_THREE_EDGES = (25.0, 30.0)
BMI_THREE_LABELS = ("<25", "≥25 - <30", "≥30")


def weight_kg(lb: Column) -> Column:
    return lb / F.lit(LB_PER_KG)


def height_m(inches: Column) -> Column:
    return inches / F.lit(IN_PER_M)


def height_cm(inches: Column) -> Column:
    return inches * F.lit(CM_PER_IN)


def bmi(kg: Column, m: Column) -> Column:
    """kg / m^2; null when the height is zero or either side is null."""
    return F.try_divide(kg, m * m)


def bsa_du_bois(cm: Column, kg: Column) -> Column:
    return F.lit(0.007184) * F.pow(cm, F.lit(0.725)) * F.pow(kg, F.lit(0.425))


def band(x: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Left-closed bands: labels[0] below edges[0], labels[i] from edges[i-1]."""
    assert len(labels) == len(edges) + 1
    expr = F.when(x < F.lit(edges[0]), F.lit(labels[0]))
    for i in range(1, len(edges)):
        expr = expr.when(x < F.lit(edges[i]), F.lit(labels[i]))
    return F.when(x.isNotNull(), expr.otherwise(F.lit(labels[-1]))).cast(T.StringType())


def below_cut_by_group(
    x: Column, group: Column, cuts: dict[str, float], below: str, at_or_above: str
) -> Column:
    """``below`` when x < cut of its group, ``at_or_above`` otherwise.

    Null for a group without a cut or a null x.
    """
    cut = F.lit(None).cast(T.DoubleType())
    for g, v in cuts.items():
        cut = F.when(group == F.lit(g), F.lit(float(v))).otherwise(cut)
    return (
        F.when(x.isNull() | cut.isNull(), F.lit(None).cast(T.StringType()))
        .when(x < cut, F.lit(below))
        .otherwise(F.lit(at_or_above))
    )


def above_cut_by_group(
    x: Column, group: Column, cuts: dict[str, float], above: str, otherwise: str
) -> Column:
    """``above`` when x > cut of its group, ``otherwise`` when not; null as above."""
    cut = F.lit(None).cast(T.DoubleType())
    for g, v in cuts.items():
        cut = F.when(group == F.lit(g), F.lit(float(v))).otherwise(cut)
    return (
        F.when(x.isNull() | cut.isNull(), F.lit(None).cast(T.StringType()))
        .when(x > cut, F.lit(above))
        .otherwise(F.lit(otherwise))
    )
