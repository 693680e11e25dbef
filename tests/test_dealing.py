"""Rows are dealt by their number, not by the files that they come from."""

from pyspark.sql import functions as F

from landfall.operators.dealing import ROWS_PER_TASK, deal_rows


def test_rows_of_one_split_are_dealt_over_tasks(spark):
    dealt = deal_rows(spark.range(0, 3 * ROWS_PER_TASK, 1, 1), "id")
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3 * ROWS_PER_TASK and max(sizes) < ROWS_PER_TASK
