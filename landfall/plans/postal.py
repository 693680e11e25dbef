"""Landed postal-area CSV files: typed load with whole-file rejection.

``postal_lines`` holds the lines of landed ``name,post_abbr`` files.  Each
``file_name`` is one file: its distinct lines in ``line_no`` order, line 1
being the header.  Fields are comma-separated; a double-quoted field may hold
commas, and a doubled quote inside it stands for one quote.  Blank lines are
ignored.  A file with any data line of other than two fields is rejected
whole and loads nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.text import blank_to_null, trim_whitespace
from landfall.session import new_database
from landfall.sinks.tables import append_table, table_row_count
from landfall.sources.tables import read_table

TARGET_SCHEMA = "name STRING, post_abbr STRING"
# A comma outside double quotes: an even number of quotes follows it.
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def unquote(field: Column) -> Column:
    """Remove surrounding double quotes and undouble inner quotes; '' -> NULL."""
    quoted = field.rlike(r'(?s)\A".*"\z') & (F.length(field) >= 2)
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return blank_to_null(F.when(quoted, inner).otherwise(field))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Non-blank data lines with their field count and parsed fields."""
    distinct = lines.select("file_name", "line_no", "line").distinct()
    data = distinct.where((F.col("line_no") > 1) & (F.col("line") != ""))
    fields = F.split(F.col("line"), FIELD_SEPARATOR, -1)
    return (data.withColumn("_fields", fields)
            .withColumn("n_fields", F.size("_fields"))
            .withColumn("name", unquote(F.get("_fields", 0)))
            .withColumn("post_abbr", unquote(F.get("_fields", 1)))
            .drop("_fields"))


def file_status(lines: DataFrame) -> DataFrame:
    """One row per file_name: rejected, and the non-blank data lines it holds."""
    parsed = parsed_lines(lines)
    per_file = parsed.groupBy("file_name").agg(
        F.count_if(F.col("n_fields") != 2).alias("_bad"),
        F.count(F.lit(1)).alias("_rows"))
    names = lines.select("file_name").distinct()
    return names.join(per_file, "file_name", "left").select(
        "file_name",
        F.coalesce(F.col("_bad") > 0, F.lit(False)).alias("rejected"),
        F.coalesce("_rows", F.lit(0).cast("bigint")).alias("data_lines"))


def accepted_rows(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, name, post_abbr)`` of every accepted file."""
    parsed = parsed_lines(lines)
    rejected = parsed.where(F.col("n_fields") != 2).select("file_name").distinct()
    return parsed.join(rejected, "file_name", "left_anti") \
        .select("file_name", "line_no", "name", "post_abbr")


def load(lines: DataFrame, target: str) -> DataFrame:
    """Append every accepted file's rows to ``target`` and report per file.

    Returns ``file_name, rejected, rows_loaded, table_rows`` where
    ``table_rows`` is the target's row count after the load.
    """
    spark = lines.sparkSession
    rows = accepted_rows(lines)
    append_table(rows.select("name", "post_abbr"), target)
    total = table_row_count(spark, target)
    status = file_status(lines)
    return status.select(
        "file_name", "rejected",
        F.when(F.col("rejected"), F.lit(0).cast("bigint"))
        .otherwise(F.col("data_lines")).alias("rows_loaded"),
        F.lit(total).cast("bigint").alias("table_rows"))


def reject_report(lines: DataFrame) -> DataFrame:
    """Each rejected file: its malformed lines and the first of them.

    Returns ``file_name, bad_lines, first_bad_line_no, first_bad_fields``.
    """
    bad = parsed_lines(lines).where(F.col("n_fields") != 2)
    return bad.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("bad_lines"),
        F.min("line_no").alias("first_bad_line_no"),
        F.min_by("n_fields", F.col("line_no")).cast("bigint").alias("first_bad_fields"))


def _normalized(lines: DataFrame) -> DataFrame:
    rows = accepted_rows(lines)
    name = trim_whitespace(F.col("name"))
    code = trim_whitespace(F.col("post_abbr"))
    return rows.select("file_name",
                       F.when(name != "", name).alias("name"),
                       F.when(code != "", F.upper(code)).alias("post_abbr"))


def area_dedup(lines: DataFrame) -> DataFrame:
    """Distinct (name, post_abbr) areas with the files and rows giving them."""
    return _normalized(lines).groupBy("name", "post_abbr").agg(
        F.countDistinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("rows"))


def abbr_conflicts(lines: DataFrame) -> DataFrame:
    """Postal codes given to two or more distinct area names."""
    per_code = (_normalized(lines).where(F.col("post_abbr").isNotNull())
                .groupBy("post_abbr").agg(
                    F.countDistinct("name").alias("names"),
                    F.sort_array(F.collect_set("name")).alias("name_list")))
    return per_code.where(F.col("names") >= 2)


# --------------------------------------------------------------------------
# Queries over a folder of tables
# --------------------------------------------------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "postal_lines")


def postal_csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted_rows(_lines(spark, tables_dir))


def postal_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all landed postal files into a new, empty table and report."""
    db = new_database(spark, "postal_load")
    return load(_lines(spark, tables_dir), f"{db}.postal_areas")


def postal_area_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_dedup(_lines(spark, tables_dir))


def postal_abbr_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return abbr_conflicts(_lines(spark, tables_dir))


def postal_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reject_report(_lines(spark, tables_dir))
