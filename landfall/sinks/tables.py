"""Catalog tables: append, safe replacement, schema conformance and counts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# With writers for all partitions of a task open at once, its rows need not be sorted first.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "200"}


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def create_namespace(spark: SparkSession, name: str, location: str,
                     region: str | None = None) -> None:
    """Create a database at ``location``; fails when it already exists.

    ``region`` is recorded as a database property (``location`` is a reserved
    property name in Spark).
    """
    props = f" WITH DBPROPERTIES ('region' = '{region}')" if region else ""
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{location}'{props}")


def append_table(df: DataFrame, table: str) -> int:
    """Append rows, creating the table with the frame's schema when absent.

    Columns of an existing table are matched by name.  Returns the number of
    rows appended, counted while writing (the input is read once).
    """
    obs = Observation(f"append_{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    spark = df.sparkSession
    if table_exists(spark, table):
        unknown = set(df.columns) - set(spark.table(table).columns)
        if unknown:
            raise ValueError(f"columns {sorted(unknown)} are not in {table}")
    observed.write.mode("append").saveAsTable(table)
    return int(obs.get["rows"])


def replace_table(df: DataFrame, table: str) -> int:
    """Replace a table's rows; a failed run leaves the previous rows in place.

    The rows are written to a new folder first.  Then the table is pointed to
    that folder, which is one step of the catalog.  The previous folder stays,
    since jobs that started earlier may still read it.  When the columns
    change, a new table is registered over the folder and takes the old one's
    name; if that fails, the old table gets its name back.  Assumes a single
    writer per table.
    """
    spark = df.sparkSession
    suffix = uuid.uuid4().hex[:10]
    obs = Observation(f"replace_{suffix}")
    rows = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if not table_exists(spark, table):
        rows.write.saveAsTable(table)
        return int(obs.get["rows"])
    database, _, name = table.replace("`", "").rpartition(".")
    home = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    folder = f"{home.rstrip('/')}/{name}__{suffix}"
    rows.write.parquet(folder)
    if spark.table(table).dtypes == df.dtypes:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    else:
        staging, retired = f"{table}__staging_{suffix}", f"{table}__retired_{suffix}"
        spark.sql(f"CREATE TABLE {staging} USING parquet LOCATION '{folder}'")
        spark.sql(f"ALTER TABLE {table} RENAME TO {retired}")
        try:
            spark.sql(f"ALTER TABLE {staging} RENAME TO {table}")
        except Exception:
            spark.sql(f"ALTER TABLE {retired} RENAME TO {table}")
            raise
        spark.sql(f"DROP TABLE {retired}")
    # Cached file listings of the old rows must not outlive the swap.
    spark.catalog.refreshTable(table)
    return int(obs.get["rows"])


def conform(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select ``schema``'s columns by name, cast to its types.

    A column the frame lacks becomes NULL; a frame column the schema does not
    declare raises, so no value is silently dropped.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    declared = {f.name for f in schema.fields}
    unknown = [c for c in df.columns if c not in declared]
    if unknown:
        raise ValueError(f"columns {unknown} are not in the declared schema")
    return df.select(*[
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def table_row_count(spark: SparkSession, table: str) -> int:
    """The table's total rows."""
    return int(spark.table(table).agg(F.count(F.lit(1))).first()[0])


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of ``table``.

    The partition is overwritten, not appended to, so replaying a batch after
    a failure leaves exactly one copy of its rows.  The table is created,
    partitioned by ``batch_id``, on first use.
    """
    spark = df.sparkSession
    if not table_exists(spark, table):
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.partitionBy("batch_id").saveAsTable(table)
        return
    columns = [c for c in spark.table(table).columns if c != "batch_id"]
    view = f"batch_rows_{uuid.uuid4().hex[:12]}"
    df.select(*columns).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (batch_id = {int(batch_id)}) "
                  f"SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(table)
