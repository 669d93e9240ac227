"""Training holds a bounded number of rows in a task."""

from newsloom.plans import models


def test_training_rows_of_trees_are_spread(spark):
    rows = spark.range(100).selectExpr("'file' as file_name", "id as row_in_file").coalesce(1)
    assert models.spread(rows).rdd.getNumPartitions() == 1
    dealt = models.spread(rows, at_once=10)
    assert dealt.rdd.getNumPartitions() == 10
    assert sorted(r.row_in_file for r in dealt.collect()) == list(range(100))
