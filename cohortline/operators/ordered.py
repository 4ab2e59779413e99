"""Running sums and row numbers over a global order, without one-task windows.

A window keyed only by a small grouping (a variable, a model, a survival
group) would put a whole cohort into one task. Here rows are instead
range-partitioned on (group keys, order keys) and tagged with their range
bucket, so every bucket is one contiguous, similarly sized slice of the
order. Running sums are taken by a window within each (bucket, group), and
each bucket's starting offset comes from the per-bucket totals (at most
buckets + groups rows), which are joined back. Everything stays in the JVM.

The bucket assignment can be computed once and reused (``assign_scan_parts``
then ``scan_sums``), which iterative jobs use to rescan the same keys with
new weights without re-sampling or re-partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline.session import cut_lineage

SCAN_PART = "_scan_part"


def _order_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def assign_scan_parts(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Tag rows with the range bucket of (by, order), materialised once.

    Range bounds are sampled from the data, so the tagging is checkpointed:
    every later use sees the same buckets.
    """
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(b) for b in by] + _order_columns(order)
    ranged = df.repartitionByRange(num_partitions, *keys).withColumn(SCAN_PART, F.spark_partition_id())
    return cut_lineage(ranged)


def scan_sums(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], sums: dict[str, Column | str]
) -> DataFrame:
    """Inclusive running sums within ``by`` in ``order`` over bucket-tagged rows."""
    by = list(by)
    names = list(sums)
    weights = {f"_w_{i}": (F.col(c) if isinstance(c, str) else c).cast("double") for i, c in enumerate(sums.values())}
    wcols = list(weights)
    base = df.withColumns(weights)
    within = Window.partitionBy(SCAN_PART, *by).orderBy(*_order_columns(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = base.withColumns({f"_l{w}": F.coalesce(F.sum(w).over(within), F.lit(0.0)) for w in wcols})
    totals = base.groupBy(SCAN_PART, *by).agg(*[F.coalesce(F.sum(w), F.lit(0.0)).alias(f"_t{w}") for w in wcols])
    before = Window.partitionBy(*by).orderBy(SCAN_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(c).alias(f"_k{c}") for c in [SCAN_PART, *by]],
        *[F.coalesce(F.sum(f"_t{w}").over(before), F.lit(0.0)).alias(f"_o{w}") for w in wcols],
    )
    cond = [local[c].eqNullSafe(offsets[f"_k{c}"]) for c in [SCAN_PART, *by]]
    # Offsets hold one row per (bucket, group): a bounded, small table.
    joined = local.join(F.broadcast(offsets), on=cond, how="inner")
    result = joined.withColumns({name: F.col(f"_l{w}") + F.col(f"_o{w}") for name, w in zip(names, wcols)})
    return result.drop(
        *[f"_k{c}" for c in [SCAN_PART, *by]], *wcols, *[f"_l{w}" for w in wcols], *[f"_o{w}" for w in wcols]
    )


def running_sums(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sums: dict[str, Column | str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add inclusive running sums of ``sums`` within ``by`` groups in ``order``.

    ``order`` must make the order total (add a unique tiebreak) when the
    result may depend on the order of ties. Sums are doubles.
    """
    tagged = assign_scan_parts(df, by, order, num_partitions)
    return scan_sums(tagged, by, order, sums).drop(SCAN_PART)


def global_row_number(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], name: str = "row_number"
) -> DataFrame:
    """1-based row number within ``by`` groups in a total ``order``."""
    out = running_sums(df, by, order, {name: F.lit(1.0)})
    return out.withColumn(name, F.col(name).cast(T.LongType()))
