"""Small jobs, one per building block, over the project's tables.

Each shows one operation -- a scan, a sink, a projection, a filter, an
aggregate, a scalar function or a user-function extension point -- as a
Spark user would write it, and returns a result that can be checked.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.json_pages import explode_records
from landfall.functions.timestamps import (
    ISO_PATTERN, compact_stamp, iso_text, run_ts_literal)
from landfall.operators.aggregates import aggregate_groups
from landfall.operators.latest import latest_row
from landfall.plans.passengers import REPORT_RUN_TS, audited_ingest
from landfall.plans.postal import load as postal_load
from landfall.plans.udtfs import LowerMedian, RowCount
from landfall.session import new_database, new_run_dir
from landfall.sinks.tables import (
    append_table, conform, create_namespace as create_database, replace_table)
from landfall.sinks.tables import table_row_count as count_rows
from landfall.sources.paged_api import ship_package
from landfall.sources.tables import read_table, scan_query as run_query, table_path


# --------------------------------------------------------------------------
# Scans and sinks
# --------------------------------------------------------------------------

def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register dock_snapshots as a catalog table and scan it by name."""
    db = new_database(spark, "scan_table")
    spark.sql(f"CREATE TABLE {db}.dock_snapshots USING parquet "
              f"LOCATION '{table_path(tables_dir, 'dock_snapshots')}'")
    return spark.table(f"{db}.dock_snapshots")


def scan_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A parameterised Spark SQL query over staffing_reports."""
    return run_query(spark, "SELECT * FROM staffing_reports WHERE state_code = :state",
                     {"staffing_reports": read_table(spark, tables_dir, "staffing_reports")},
                     {"state": "LM"})


def sink_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append staffing_reports twice to an absent table: every row twice."""
    db = new_database(spark, "sink_append")
    source = read_table(spark, tables_dir, "staffing_reports")
    append_table(source, f"{db}.copy")
    append_table(source, f"{db}.copy")
    return spark.table(f"{db}.copy")


def sink_truncate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all dock records, then replace the table with the 2024 ones."""
    db = new_database(spark, "sink_truncate")
    docks = read_table(spark, tables_dir, "dock_snapshots")
    replace_table(docks, f"{db}.docks")
    replace_table(docks.where(F.col("data_file_year") == 2024), f"{db}.docks")
    return spark.table(f"{db}.docks")


DECLARED_IRIS = "sample_id BIGINT, species STRING, petal_length DOUBLE, note STRING"


def sink_declared_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write iris columns under a declared schema with an extra, absent column."""
    samples = read_table(spark, tables_dir, "iris_samples").select(
        F.col("sample_id").cast("string").alias("sample_id"), "species", "petal_length")
    db = new_database(spark, "sink_declared")
    append_table(conform(samples, DECLARED_IRIS), f"{db}.iris")
    return spark.table(f"{db}.iris")


def create_namespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a database with a region, write a table in it, read both back."""
    name = f"namespace_{uuid.uuid4().hex[:12]}"
    create_database(spark, name, new_run_dir(spark, "namespace") + f"/{name}.db", "US")
    append_table(read_table(spark, tables_dir, "dock_snapshots"), f"{name}.docks")
    props = spark.sql(f"DESCRIBE DATABASE EXTENDED {name}") \
        .where(F.col("info_name") == "Properties").first()["info_value"]
    region = "US" if "(region,US)" in props else None
    return spark.table(f"{name}.docks").agg(F.count(F.lit(1)).alias("n")) \
        .select(F.lit(region).alias("region"), "n")


def table_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the postal files twice into one table; report its row count."""
    db = new_database(spark, "row_count")
    lines = read_table(spark, tables_dir, "postal_lines")
    postal_load(lines, f"{db}.areas")
    postal_load(lines, f"{db}.areas")
    return spark.range(1).select(
        F.lit(count_rows(spark, f"{db}.areas")).cast("bigint").alias("table_rows"))


# --------------------------------------------------------------------------
# Projections and filters
# --------------------------------------------------------------------------

def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staffing_reports").select(
        "report_id", "facility_id", "state_code")


def project_star_except(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "iris_samples").drop("loaded_at")


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dock_snapshots").select("station_id", "station_name") \
        .withColumnsRenamed({"station_id": "id", "station_name": "name"})


def project_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "iris_samples").select(
        "sample_id", run_ts_literal(REPORT_RUN_TS).alias("run_ts"))


def project_derived_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    reports = read_table(spark, tables_dir, "staffing_reports")
    extended = reports.select("report_id", "report_date", F.month("report_date").alias("m"))
    return extended.where(F.col("m") > 10)


def filter_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dock_snapshots").where(
        F.col("total_council_district") > 50)


def scalar_subquery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Iris samples loaded after the extract ledger's latest timestamp."""
    ledger = read_table(spark, tables_dir, "extract_ledger")
    latest = latest_row(ledger.where(F.col("Timestamp").isNotNull()),
                        ["Timestamp", "Total_Rows"]).select("Timestamp").scalar()
    return read_table(spark, tables_dir, "iris_samples").where(F.col("loaded_at") > latest) \
        .select("sample_id", "loaded_at")


def route_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One parse feeding the main output and the audit side output; count each."""
    db = new_database(spark, "route")
    lines = read_table(spark, tables_dir, "passenger_lines")
    audited_ingest(lines, f"{db}.passengers", f"{db}.rejects", f"{db}.audit", REPORT_RUN_TS)
    main = spark.table(f"{db}.passengers").agg(F.count(F.lit(1)).alias("n")) \
        .select(F.lit("main").alias("tag"), "n")
    side = spark.table(f"{db}.audit").agg(F.count(F.lit(1)).alias("n")) \
        .select(F.lit("audit").alias("tag"), "n")
    return main.unionByName(side)


# --------------------------------------------------------------------------
# Aggregates and ordering
# --------------------------------------------------------------------------

def agg_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "passenger_lines").agg(
        F.count(F.lit(1)).alias("total_rows"))


def top_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently modified dock record (ties: greater snapshot_id)."""
    return latest_row(read_table(spark, tables_dir, "dock_snapshots"),
                      ["modified_at", "snapshot_id"])


# --------------------------------------------------------------------------
# Scalar functions
# --------------------------------------------------------------------------

def fn_upper(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staffing_reports").select(
        "report_id", F.upper("state_code").alias("state"))


def fn_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render load times as ISO text and cast them back; nothing is lost."""
    text = read_table(spark, tables_dir, "iris_samples").select(
        "sample_id", iso_text(F.col("loaded_at")).alias("iso"))
    # The text is UTC; the appended zone designator makes the parse exact
    # whatever the session time zone.
    back = F.to_timestamp(F.concat("iso", F.lit("Z")), ISO_PATTERN + "X")
    return text.select("sample_id", back.alias("loaded_at"))


def fn_run_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of one run carries the same stamp."""
    stamped = read_table(spark, tables_dir, "iris_samples").select(
        run_ts_literal(dt.datetime.now(dt.timezone.utc)).alias("run_ts"))
    return stamped.agg(F.count(F.lit(1)).alias("n"),
                       F.countDistinct("run_ts").alias("n_stamps"))


def fn_stamped_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive names ``archive/<stem>_<yyyyMMdd_HHmmss>.csv`` per delivery.

    The stem is the base name with its true ``.csv`` suffix removed.
    """
    deliveries = read_table(spark, tables_dir, "passenger_lines") \
        .select("file_name", "landed_at").distinct()
    base = F.substring_index("file_name", "/", -1)
    stem = F.regexp_replace(base, r"\.csv\z", "")
    return deliveries.select(
        "file_name", "landed_at",
        F.concat(F.lit("archive/"), stem, F.lit("_"), compact_stamp(F.col("landed_at")),
                 F.lit(".csv")).alias("path"))


def fn_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unnest every valid contact page into its records' Id and level."""
    pages = read_table(spark, tables_dir, "contact_pages")
    return explode_records(pages, keep=["page_id"]).select("page_id", "pos", "Id", "Level__c")


# --------------------------------------------------------------------------
# User-function extension points
# --------------------------------------------------------------------------

def udf_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply a Python function to each record (Arrow-batched UDF)."""
    ship_package(spark)
    from landfall.plans.udtfs import reverse_text
    mapped = F.udf(reverse_text, "string", useArrow=True)
    return read_table(spark, tables_dir, "dock_snapshots").select(
        "snapshot_id", mapped("station_name").alias("mapped"))


def udtf_flat_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Python table function yielding one row per word of a facility name."""
    ship_package(spark)
    from landfall.plans.udtfs import Words
    words = F.udtf(Words, returnType="report_id BIGINT, word STRING")
    reports = read_table(spark, tables_dir, "staffing_reports")
    view = f"reports_{uuid.uuid4().hex[:12]}"
    reports.select("report_id", "facility_name").createOrReplaceTempView(view)
    spark.udtf.register("facility_words", words)
    return spark.sql(f"SELECT w.* FROM {view}, LATERAL facility_words(report_id, facility_name) w")


def udtf_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A closing summary per file from user code that keeps a state over its rows.

    The state is merged from those of all tasks that read the file, so a large
    file is not counted by one of them.
    """
    ship_package(spark)
    lines = read_table(spark, tables_dir, "passenger_lines")
    return aggregate_groups(lines, ["file_name"], [], RowCount(), "total BIGINT")


def udf_grouped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reduce each station's records with a user function (lower median).

    The extension point for reductions Spark has no built-in for.  The
    built-in route for this reduction is ``docks.station_median``.
    """
    ship_package(spark)
    docks = read_table(spark, tables_dir, "dock_snapshots")
    return aggregate_groups(docks, ["station_id"], ["number_of_docks"],
                            LowerMedian("number_of_docks"), "records BIGINT, median_docks BIGINT")
