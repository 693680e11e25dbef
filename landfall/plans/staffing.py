"""Weekly hospital staffing submissions: current reports and state totals.

``staffing_reports`` has one row per submission; ``report_date`` is the
Monday of the reported week.  A facility may resubmit a week: the latest
``reported_at`` (ties: greater ``report_id``) supersedes the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.labels import state_code
from landfall.functions.timestamps import compact_name
from landfall.operators.in_force import totals_in_force
from landfall.operators.latest import latest_per_key
from landfall.session import new_database, new_run_dir
from landfall.sinks.files import read_json_lines, write_json_lines
from landfall.sinks.tables import append_table
from landfall.sources.tables import read_table

# Relative standard deviation of the distinct-facility sketches.
DISTINCT_RSD = 0.01
CURRENT_COLUMNS = ["report_id", "reported_at", "staff_total", "nurses", "physicians",
                   "shortage", "occupancy_rate", "state_code"]


def current_reports(reports: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The latest submission per (facility_id, report_date)."""
    return latest_per_key(reports, ["facility_id", "report_date"],
                          ["reported_at", "report_id"], columns or CURRENT_COLUMNS)


def latest_per_facility_week(reports: DataFrame) -> DataFrame:
    return current_reports(reports, CURRENT_COLUMNS[:-1])


def state_weekly_totals(reports: DataFrame) -> DataFrame:
    """Facilities and summed staff per normalised state and week (current reports)."""
    current = current_reports(reports).withColumn("state", state_code(F.col("state_code")))
    return current.groupBy("state", "report_date").agg(
        F.countDistinct("facility_id").alias("facilities"),
        F.sum("staff_total").alias("staff_total"),
        F.sum("nurses").alias("nurses"),
        F.sum("physicians").alias("physicians"))


def shortage_rate(reports: DataFrame) -> DataFrame:
    """Share of current reports declaring a shortage per state (unknowns left out)."""
    current = current_reports(reports).withColumn("state", state_code(F.col("state_code")))
    counts = current.groupBy("state").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("shortage")).alias("shortage_reports"),
        F.count_if(F.col("shortage").isNull()).alias("unknown"))
    known = F.col("reports") - F.col("unknown")
    return counts.withColumn("rate", F.when(known != 0, F.col("shortage_reports") / known))


def late_reports(reports: DataFrame, min_days: int = 14) -> DataFrame:
    """Submissions received ``min_days`` or more whole days after their week began."""
    start_micros = F.unix_date("report_date").cast("bigint") * F.lit(86_400_000_000)
    days_late = F.floor((F.unix_micros("reported_at") - start_micros) / F.lit(86_400_000_000))
    return (reports.select("report_id", "facility_id", "report_date", "reported_at",
                           days_late.cast("bigint").alias("days_late"))
            .where(F.col("days_late") >= min_days))


def tag_facilities(reports: DataFrame) -> DataFrame:
    """Reports and distinct facilities per tag (each report counts a tag once)."""
    tagged = reports.select("report_id", "facility_id",
                            F.explode(F.array_distinct("tags")).alias("tag"))
    return (tagged.where(F.col("tag").isNotNull())
            .groupBy("tag").agg(F.count(F.lit(1)).alias("reports"),
                                F.countDistinct("facility_id").alias("facilities")))


def resubmissions(reports: DataFrame) -> DataFrame:
    """Facility weeks reported more than once: submissions and their time span."""
    groups = reports.groupBy("facility_id", "report_date").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.min("reported_at").alias("first_reported_at"),
        F.max("reported_at").alias("last_reported_at"))
    return groups.where(F.col("submissions") >= 2)


def state_normalize(reports: DataFrame) -> DataFrame:
    return reports.select("report_id", state_code(F.col("state_code")).alias("state"))


def facilities_approx(reports: DataFrame) -> DataFrame:
    """Estimated distinct facilities per normalised state (HyperLogLog++)."""
    return (reports.withColumn("state", state_code(F.col("state_code")))
            .groupBy("state")
            .agg(F.approx_count_distinct("facility_id", DISTINCT_RSD).alias("approx_facilities")))


def jsonl_roundtrip(reports: DataFrame, folder: str) -> DataFrame:
    """Write the reports as JSON lines into ``folder`` and read them back."""
    write_json_lines(reports, folder)
    return read_json_lines(reports.sparkSession, folder, reports.schema)


def copy_table(source: DataFrame, target: str) -> int:
    """Append ``source`` to ``target``, creating it with the source schema.

    Never removes or replaces rows; returns the number of rows appended.
    """
    return append_table(source, target)


def missing_weeks(reports: DataFrame) -> DataFrame:
    """Facilities that skipped a week between their first and last reported week."""
    week = F.date_trunc("week", "report_date").cast("date")
    per_facility = reports.select("facility_id", week.alias("_week")).distinct() \
        .groupBy("facility_id").agg(
            F.min("_week").alias("first_week"), F.max("_week").alias("last_week"),
            F.count(F.lit(1)).alias("reported_weeks"))
    span = (F.datediff("last_week", "first_week") / 7 + 1).cast("bigint")
    return per_facility.withColumn("missing_weeks", span - F.col("reported_weeks")) \
        .where(F.col("missing_weeks") > 0)


def totals_as_known(reports: DataFrame) -> DataFrame:
    """Weekly staffing totals as they stood at the end of every month with submissions.

    A submission counts from the first of the month after it arrived until the
    first of the month after a later one for the same facility and week.
    """
    as_of = F.add_months(F.date_trunc("month", "reported_at").cast("date"), 1)
    known = latest_per_key(reports.withColumn("as_of", as_of),
                           ["facility_id", "report_date", "as_of"], ["reported_at", "report_id"],
                           ["staff_total", "nurses", "physicians"])
    totals = totals_in_force(known, ["facility_id", "report_date"], "as_of", ["report_date"],
                             ["staff_total", "nurses", "physicians"], "facilities")
    return totals.select("as_of", "report_date", "facilities", "staff_total", "nurses",
                         "physicians")


# --------------------------------------------------------------------------
# Queries over a folder of tables
# --------------------------------------------------------------------------

def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staffing_reports")


def staffing_latest_per_facility_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_per_facility_week(_reports(spark, tables_dir))


def staffing_state_weekly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_weekly_totals(_reports(spark, tables_dir))


def staffing_shortage_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shortage_rate(_reports(spark, tables_dir))


def staffing_late_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_reports(_reports(spark, tables_dir))


def staffing_tag_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_facilities(_reports(spark, tables_dir))


def staffing_state_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_normalize(_reports(spark, tables_dir))


def staffing_facilities_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facilities_approx(_reports(spark, tables_dir))


def staffing_jsonl_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "staffing_jsonl") + "/staffing_reports_" + \
        compact_name(dt.datetime.now(dt.timezone.utc))
    return jsonl_roundtrip(_reports(spark, tables_dir), folder)


def staffing_append_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy staffing_reports into a new table and read the table back."""
    db = new_database(spark, "staffing_copy")
    target = f"{db}.staffing_copy"
    copy_table(_reports(spark, tables_dir), target)
    return spark.table(target)


def staffing_resubmissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resubmissions(_reports(spark, tables_dir))


def staffing_missing_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_weeks(_reports(spark, tables_dir))


def staffing_totals_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals_as_known(_reports(spark, tables_dir))
