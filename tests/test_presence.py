"""The zero-filled presence matrix is whole, and made by all tasks."""

from pyspark.sql import functions as F

from cohortline.plans.features import presence_matrix


def test_matrix_is_whole_and_spread(spark):
    patients = spark.range(1, 41).select(F.col("id").alias("mrn")).distinct()
    pairs = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "B")], "mrn long, variant string")
    matrix = presence_matrix(patients, pairs, "variant").withColumn("task", F.spark_partition_id()).collect()
    assert len(matrix) == 40 * 3
    assert {(r.mrn, r.variant) for r in matrix if r.present} == {(1, "a"), (1, "b"), (2, "B")}
    assert {r.present for r in matrix} == {0, 1}
    assert len({r.task for r in matrix}) == int(spark.conf.get("spark.sql.shuffle.partitions"))
