"""Folding equal trip records in tasks of bounded size."""

from pyspark.sql import functions as F

from cabflow.plans.trip_quality import fold_repeats


def test_rows_of_a_task_stay_bounded(spark):
    """More distinct records than the session's few shuffle partitions should hold."""
    rows = spark.range(20_000).select((F.col("id") % 10_000).alias("k"), (F.col("id") % 7 / 2).alias("amount"))
    folded = fold_repeats(rows, ["k", "amount"], task_rows=200)
    largest = folded.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest < 600
    assert folded.agg(F.sum("copies")).first()[0] == 20_000


def test_equal_records_meet_whatever_their_zero(spark):
    rows = spark.createDataFrame([(1, 0.0), (1, -0.0), (None, None), (None, None), (2, float("nan")), (2, float("nan")), (2, 1.0)], "k int, amount double")
    folded = fold_repeats(rows.repartition(5), ["k", "amount"], task_rows=1)
    assert sorted((r["k"] or 0, r["copies"]) for r in folded.collect()) == [(0, 2), (1, 2), (2, 1), (2, 2)]
