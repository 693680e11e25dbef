"""Appending to a table while its source gains and loses columns.

Parquet files are read by column name, so rows written before a column existed
need not be rewritten.  Only the table's definition changes: a new one over the
same folder takes the old one's name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from landfall.sinks.tables import table_exists


def merged_type(old: T.DataType, new: T.DataType, name: str = "") -> T.DataType:
    """A type that holds the values of both: structs, also inside arrays and maps, get all fields."""
    if isinstance(old, T.StructType) and isinstance(new, T.StructType):
        fields = {f.name: f for f in old.fields}
        for field in new.fields:
            known = fields.get(field.name)
            kind = merged_type(known.dataType, field.dataType, f"{name}{field.name}.") if known \
                else field.dataType
            fields[field.name] = T.StructField(field.name, kind)
        return T.StructType(list(fields.values()))
    if isinstance(old, T.ArrayType) and isinstance(new, T.ArrayType):
        return T.ArrayType(merged_type(old.elementType, new.elementType, name))
    if isinstance(old, T.MapType) and isinstance(new, T.MapType) and old.keyType == new.keyType:
        return T.MapType(old.keyType, merged_type(old.valueType, new.valueType, name))
    if old != new:
        raise ValueError(f"{name.rstrip('.')} was {old.simpleString()} and is now {new.simpleString()}")
    return old


def _location(spark: SparkSession, table: str) -> tuple[str, str]:
    """The table's folder, and whether it is MANAGED or EXTERNAL."""
    rows = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {table}").collect()}
    return rows["Location"], rows["Type"]


def append_evolving(df: DataFrame, table: str) -> None:
    """Append rows to ``table``, which gets every column and struct field that ``df`` adds.

    Columns and struct fields match by name, whatever their order.  Those that ``df``
    lacks are NULL in its rows, as new ones are in the older rows.  A column whose
    type changes raises before anything is written.

    The table is created when absent, over a folder of its own in the database's.  If a
    write fails, the table may have new columns already, but has its old rows.
    """
    spark = df.sparkSession
    if not table_exists(spark, table):
        database, _, name = table.replace("`", "").rpartition(".")
        home = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
        folder = f"{home.rstrip('/')}/{name}_{uuid.uuid4().hex[:10]}"
        df.write.parquet(folder)
        spark.catalog.createTable(table, path=folder, source="parquet",
                                  schema=merged_type(T.StructType(), df.schema))
        return
    before = merged_type(T.StructType(), spark.table(table).schema)
    schema = merged_type(before, df.schema)
    folder, kind = _location(spark, table)
    if schema != before:
        if kind != "EXTERNAL":  # dropping its old definition would delete the rows
            raise ValueError(f"{table} was not made by append_evolving, so it cannot get new columns")
        wider, retired = (f"{table}__{word}_{uuid.uuid4().hex[:10]}" for word in ("wider", "retired"))
        spark.catalog.createTable(wider, path=folder, source="parquet", schema=schema)
        spark.sql(f"ALTER TABLE {table} RENAME TO {retired}")
        try:
            spark.sql(f"ALTER TABLE {wider} RENAME TO {table}")
        except Exception:
            spark.sql(f"ALTER TABLE {retired} RENAME TO {table}")
            raise
        spark.sql(f"DROP TABLE {retired}")
    df.write.mode("append").parquet(folder)
    spark.catalog.refreshTable(table)
