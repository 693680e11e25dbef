"""Exact row numbers hold for frames with any columns."""

import os

from pyspark.sql import functions as F

from landfall.operators.numbering import with_row_number
from landfall.sources.tables import read_table


def test_numbers_follow_the_key_with_all_columns(spark, data_root):
    samples = read_table(spark, os.path.join(data_root, "sf0.1"), "iris_samples")
    numbered = with_row_number(samples, "sample_id")
    rows = numbered.toPandas().sort_values("sample_id")
    assert rows["rn"].tolist() == list(range(1, len(rows) + 1))
    assert set(samples.columns) < set(numbered.columns)


def test_numbers_by_two_keys_and_an_empty_frame(spark):
    frame = spark.range(200).select((F.col("id") % 3).alias("a"), F.col("id").alias("b"))
    rows = with_row_number(frame, ["a", "b"]).orderBy("rn").collect()
    assert [(r["a"], r["b"]) for r in rows] == sorted((i % 3, i) for i in range(200))
    assert [r["rn"] for r in rows] == list(range(1, 201))
    assert with_row_number(frame.where("b < 0"), "b").count() == 0
