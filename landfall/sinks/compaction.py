"""Merge the many small files of a stored table into few large ones.

Daily appends leave at least one file per day and task.  Each partition with more
files than its size calls for is written anew, and then pointed to the new files,
which is one step of the catalog.  So a run that fails leaves every partition with
all its rows, each once, and the next run goes on with the rest.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from landfall.session import settings
from landfall.sinks.tables import UNSORTED_WRITES

#: Size that files are merged up to.
FILE_BYTES = 128 << 20
#: Partitions that are written in one job.
PARTITIONS_PER_JOB = 200
#: Rows of a file that stay together when a partition is dealt over several files.
BLOCK_ROWS = 100_000


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def data_files(spark: SparkSession, table: str) -> DataFrame:
    """The data files that a table uses, one row each: its partition columns, ``path, bytes, rows``.

    Reads no column of the data.  Files without rows are not listed.
    """
    path, size = F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes")
    return spark.table(table).groupBy(*partition_columns(spark, table), path, size) \
        .agg(F.count(F.lit(1)).alias("rows"))


def _is_partition(partition: Row, columns: list[str]) -> Column:
    found = F.lit(True)
    for column in columns:
        found &= F.col(column).eqNullSafe(F.lit(partition[column]))
    return found


def _spec(partition: Row, columns: list[str]) -> str:
    """The partition as the catalog names it; empty for a table without partitions."""
    def literal(value: str | None) -> str:
        return "null" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

    return f"PARTITION ({', '.join(f'`{c}` = {literal(partition[f'{c}__name'])}' for c in columns)})" if columns else ""


def compact_table(spark: SparkSession, table: str, file_bytes: int = FILE_BYTES) -> int:
    """Merge a Parquet table's small files; returns the number of partitions written.

    A partition is left alone unless it has more files than its bytes fill at
    ``file_bytes`` each.  So compacting again changes nothing.  Rows, exact repeats
    and null partition values included, stay as they are.  The replaced files stay
    on disk, as running jobs may still read them; nothing refers to them any more.

    Assumes one writer at a time: rows appended to a partition while it is written
    anew would be lost from view.
    """
    columns = partition_columns(spark, table)
    rest = [c for c in spark.table(table).columns if c not in columns]
    n_files = F.ceil(F.sum("bytes") / file_bytes).cast("int")
    database, _, name = table.replace("`", "").rpartition(".")
    home = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri.rstrip("/")
    written = 0
    while True:
        # One row for each partition to write; the catalog holds one for every partition.
        pending = data_files(spark, table).groupBy(*columns) \
            .agg(F.count(F.lit(1)).alias("files"), n_files.alias("wanted")).where("files > wanted") \
            .select(*columns, *[F.col(c).cast("string").alias(f"{c}__name") for c in columns], "wanted").collect()
        if not pending:
            return written
        for start in range(0, len(pending), PARTITIONS_PER_JOB):
            group = pending[start:start + PARTITIONS_PER_JOB]
            folder = f"{home}/{name}__compact_{uuid.uuid4().hex[:10]}"
            number = F.coalesce(*[F.when(_is_partition(p, columns), F.lit(i)) for i, p in enumerate(group)])
            wanted = F.element_at(F.array(*[F.lit(p["wanted"]) for p in group]), F.col("compact_part") + 1)
            block = F.xxhash64("_metadata.file_path") + F.expr(f"_metadata.row_index div {BLOCK_ROWS}")
            merged = (spark.table(table).where(number.isNotNull())
                      .select(*rest, number.alias("compact_part"), block.alias("compact_block"))
                      .withColumn("compact_file", F.pmod("compact_block", wanted))
                      .repartition(sum(p["wanted"] for p in group), "compact_part", "compact_file")
                      .select(*rest, "compact_part"))
            with settings(spark, UNSORTED_WRITES):
                merged.write.option("maxRecordsPerFile", 0).partitionBy("compact_part").parquet(folder)
            for i, partition in enumerate(group):
                spark.sql(f"ALTER TABLE {table} {_spec(partition, columns)} "
                          f"SET LOCATION '{folder}/compact_part={i}'")
            spark.catalog.refreshTable(table)
            written += len(group)
