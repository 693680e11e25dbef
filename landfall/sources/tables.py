"""Tables stored as Parquet, addressed by folder and name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir``.

    Column pruning and filters applied later reach the Parquet scan.
    """
    return spark.read.parquet(table_path(tables_dir, name))


def scan_query(spark: SparkSession, query: str, views: dict[str, DataFrame] | None = None,
               args: dict | None = None) -> DataFrame:
    """Run a Spark SQL query over the given frames, bound as temporary views.

    ``args`` are bound as named parameters (``:name`` in the query).
    """
    for name, frame in (views or {}).items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query, args=args) if args else spark.sql(query)
