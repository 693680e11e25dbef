"""Merging small files keeps every row, and leaves the rest of the table alone."""

import pytest
from pyspark.sql import functions as F

from landfall.session import new_database
from landfall.sinks.compaction import compact_table, data_files


def stored(spark, name, partitioned=True):
    """A made-up table of three appends; one partition value is null, one needs quoting."""
    table = f"{new_database(spark, name)}.t"
    part = F.element_at(F.array(F.lit("a"), F.lit("it's b/c"), F.lit(None)), (F.col("id") % 3 + 1).cast("int"))
    for _ in range(3):
        writer = spark.range(90).select("id", (F.col("id") % 7).cast("string").alias("v"), part.alias("p")) \
            .repartition(2).write.mode("append")
        (writer.partitionBy("p") if partitioned else writer).saveAsTable(table)
    return table


def rows(spark, table):
    return sorted(map(repr, spark.table(table).collect()))


def files(spark, table):
    return sorted(r["path"] for r in data_files(spark, table).collect())


@pytest.mark.parametrize("partitioned", [True, False])
def test_compaction_keeps_rows_and_is_stable(spark, partitioned):
    table = stored(spark, "t_compact", partitioned)
    before = rows(spark, table)
    assert len(files(spark, table)) == (18 if partitioned else 6)
    assert compact_table(spark, table) == (3 if partitioned else 1)
    after = files(spark, table)
    assert len(after) == (3 if partitioned else 1) and rows(spark, table) == before
    assert compact_table(spark, table) == 0 and files(spark, table) == after
    # Appends go on as before, and only the partition that they touch is written again.
    spark.table(table).where("p = 'a'").limit(5).write.mode("append").saveAsTable(table, partitionBy="p" if partitioned else None)
    assert len(rows(spark, table)) == len(before) + 5
    assert compact_table(spark, table) == 1
    assert len(rows(spark, table)) == len(before) + 5
    assert not partitioned or len(set(files(spark, table)) & set(after)) == 2


def test_large_partitions_keep_several_files(spark):
    table = stored(spark, "t_compact_large")
    before, size = rows(spark, table), data_files(spark, table).agg(F.max("bytes")).first()[0]
    compact_table(spark, table, file_bytes=2 * size)
    per_part = data_files(spark, table).groupBy("p").agg(F.count("*"), F.sum("bytes")).collect()
    assert all(n <= -(-total // (2 * size)) for _, n, total in per_part)
    assert rows(spark, table) == before


def test_failure_at_any_step_keeps_rows(spark, monkeypatch):
    table = stored(spark, "t_compact_fail")
    before, run, calls = rows(spark, table), type(spark).sql, []

    def sql(self, query, *args, **kwargs):
        calls.append(query)
        if len(calls) == 2:
            raise RuntimeError("made to fail")
        return run(self, query, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", sql)
    with pytest.raises(RuntimeError):
        compact_table(spark, table)
    spark.catalog.refreshTable(table)
    assert rows(spark, table) == before
    assert compact_table(spark, table) == 2 and rows(spark, table) == before
