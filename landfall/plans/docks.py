"""Bike-share dock records: monthly summaries and station reports.

``dock_snapshots`` holds one row per station data-file row:
``total_council_district`` is the dock count the record contributes to its
council district for ``(data_file_year, data_file_month)``.  Months are kept
as stored: NULL is a group of its own and out-of-range months stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.text import trim_whitespace
from landfall.operators.in_force import totals_in_force
from landfall.operators.latest import latest_per_key
from landfall.operators.numbering import with_row_number
from landfall.session import new_database
from landfall.sinks.tables import replace_table
from landfall.sources.tables import read_table

SNAPSHOT_COLUMNS = ["station_id", "snapshot_id", "station_name", "council_district",
                    "number_of_docks", "total_council_district", "data_file_month",
                    "data_file_year", "status", "modified_at"]


def month_totals(docks: DataFrame) -> DataFrame:
    """``Month`` and ``Total_number_of_docks`` (NULL when every value is NULL)."""
    return (docks.groupBy(F.col("data_file_month").alias("Month"))
            .agg(F.sum("total_council_district").alias("Total_number_of_docks")))


def monthly_summary(docks: DataFrame, target: str) -> DataFrame:
    """Rebuild ``target`` with the dock totals per data-file month.

    The table is replaced through a staging table, so a failed run leaves the
    previous contents in place.  Returns the target read back.
    """
    replace_table(month_totals(docks), target)
    return docks.sparkSession.table(target)


def district_month_totals(docks: DataFrame) -> DataFrame:
    """Records and summed docks per (year, month, council district)."""
    return (docks.groupBy("data_file_year", "data_file_month", "council_district")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("total_council_district").alias("docks")))


def latest_per_station(docks: DataFrame) -> DataFrame:
    """Each station's most recently modified record (ties: greater snapshot_id)."""
    return latest_per_key(docks, ["station_id"], ["modified_at", "snapshot_id"],
                          SNAPSHOT_COLUMNS[1:])


def month_over_month(docks: DataFrame, year: int = 2024) -> DataFrame:
    """Totals per month 1..12 of ``year`` and the change from the month before.

    The previous month is looked up by month number (a self-join of at most
    twelve rows), so a month without rows leaves a NULL previous total.
    """
    totals = (docks.where((F.col("data_file_year") == year)
                          & F.col("data_file_month").between(1, 12))
              .groupBy(F.col("data_file_month").alias("month"))
              .agg(F.sum("total_council_district").alias("total")))
    previous = totals.select((F.col("month") + 1).alias("month"),
                             F.col("total").alias("previous_total"))
    return (totals.join(previous, "month", "left")
            .withColumn("change", F.col("total") - F.col("previous_total")))


def duplicate_records(docks: DataFrame) -> DataFrame:
    """Stations with two or more records for one data-file year and month."""
    groups = (docks.where(F.col("data_file_month").isNotNull())
              .groupBy("station_id", "data_file_year", "data_file_month")
              .agg(F.count(F.lit(1)).alias("records"),
                   F.min("total_council_district").alias("min_total"),
                   F.max("total_council_district").alias("max_total")))
    return (groups.where(F.col("records") >= 2)
            .withColumn("conflicting",
                        F.coalesce(F.col("min_total") != F.col("max_total"), F.lit(False))))


def month_members(docks: DataFrame) -> DataFrame:
    """Every month's snapshot ids in ascending order, without reducing records.

    A month's member list is one value, so it must fit in one row; the list
    holds only ids.
    """
    return (docks.groupBy(F.col("data_file_month").alias("month"))
            .agg(F.sort_array(F.collect_list("snapshot_id")).alias("members"),
                 F.count(F.lit(1)).alias("n")))


def station_median(docks: DataFrame) -> DataFrame:
    """Records and the lower median of number_of_docks per station.

    ``percentile_disc(0.5)`` is the value at position ceil(n / 2) of the sorted
    values.  It aggregates counts per distinct value, so a station with very
    many records does not need its rows gathered in one place.
    """
    return (docks.groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY number_of_docks)")
                 .cast("bigint").alias("median_docks")))


def month_records(docks: DataFrame) -> DataFrame:
    """Each station's last record of every calendar month, with a normalised status.

    Rows with a month outside 1..12 are left out.  ``month_no`` counts months
    without a break over the turn of the year.
    """
    status = F.lower(trim_whitespace(F.col("status")))
    last = latest_per_key(docks.where(F.col("data_file_month").between(1, 12)),
                          ["station_id", "data_file_year", "data_file_month"],
                          ["modified_at", "snapshot_id"], ["status", "number_of_docks"])
    return (last.withColumn("status", F.when(status != "", status))
            .withColumn("month_no", F.col("data_file_year") * 12 + F.col("data_file_month") - 1))


def capacity_by_month(docks: DataFrame) -> DataFrame:
    """Stations and docks per month and status, each station by its last record so far."""
    totals = totals_in_force(month_records(docks), ["station_id"], "month_no", ["status"],
                             ["number_of_docks"], "stations")
    month = F.pmod("month_no", F.lit(12))
    return totals.select(((F.col("month_no") - month) / 12).cast("bigint").alias("year"),
                         (month + 1).cast("bigint").alias("month"), "status", "stations",
                         F.col("number_of_docks").alias("docks"))


def station_status_history(docks: DataFrame) -> DataFrame:
    """Stretches of consecutive months in which a station's status and docks stayed the same.

    A month without a record ends the stretch.
    """
    by_station = Window.partitionBy("station_id").orderBy("month_no")
    value = F.struct("status", "number_of_docks")
    goes_on = ((F.lag("month_no").over(by_station) == F.col("month_no") - 1)
               & F.lag(value).over(by_station).eqNullSafe(value))
    marked = month_records(docks).withColumn("_new", F.when(goes_on, 0).otherwise(1)) \
        .withColumn("_stretch", F.sum("_new").over(by_station))
    month = F.struct("data_file_year", "data_file_month")
    stretches = marked.groupBy("station_id", "_stretch").agg(
        F.min(month).alias("_from"), F.max(month).alias("_to"),
        F.count(F.lit(1)).alias("months"), F.first(value).alias("_value"))
    return stretches.select(
        "station_id",
        F.col("_from.data_file_year").alias("from_year"),
        F.col("_from.data_file_month").alias("from_month"),
        F.col("_to.data_file_year").alias("to_year"),
        F.col("_to.data_file_month").alias("to_month"),
        "months", "_value.status", "_value.number_of_docks")


def month_member_list(docks: DataFrame) -> DataFrame:
    """Every record's place among its month's records, in snapshot_id order.

    All records are numbered at once and each month's first number is taken
    off, so a month of any size is spread over many tasks.
    """
    numbered = with_row_number(docks.select(F.col("data_file_month").alias("month"),
                                            "snapshot_id"), ["month", "snapshot_id"], "_rn")
    months = numbered.groupBy(F.col("month").alias("_month")).agg(
        F.min("_rn").alias("_first"), F.count(F.lit(1)).alias("n"))
    return numbered.join(months, F.col("month").eqNullSafe(F.col("_month"))).select(
        "month", (F.col("_rn") - F.col("_first") + 1).alias("position"), "snapshot_id", "n")


# --------------------------------------------------------------------------
# Queries over a folder of tables
# --------------------------------------------------------------------------

def _docks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dock_snapshots")


def dock_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = new_database(spark, "dock_summary")
    return monthly_summary(_docks(spark, tables_dir), f"{db}.monthly_totals")


def dock_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_totals(_docks(spark, tables_dir))


def dock_district_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return district_month_totals(_docks(spark, tables_dir))


def dock_latest_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_per_station(_docks(spark, tables_dir))


def dock_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_over_month(_docks(spark, tables_dir))


def dock_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_records(_docks(spark, tables_dir))


def dock_month_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_members(_docks(spark, tables_dir))


def dock_station_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_median(_docks(spark, tables_dir))


def dock_capacity_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capacity_by_month(_docks(spark, tables_dir))


def dock_station_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_status_history(_docks(spark, tables_dir))


def dock_month_member_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_member_list(_docks(spark, tables_dir))
