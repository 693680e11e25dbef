"""End-to-end jobs: copy, export, load and incremental extract.

Each job takes its tables and folders as arguments and returns what it wrote
(read back) or a small report.  Run times are passed in, so that all rows and
names written by one run share one UTC timestamp.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from landfall.functions.timestamps import compact_name, run_ts_literal, utc_run_ts
from landfall.plans.audit import latest_offset
from landfall.session import new_database, new_run_dir
from landfall.sinks.files import read_csv, stamped_folder, write_csv
from landfall.sinks.tables import append_table, replace_table, table_exists, table_row_count
from landfall.sources.tables import read_table, scan_query

LEDGER_SCHEMA = "Total_Rows BIGINT, Timestamp TIMESTAMP"
# Relative error of the quantiles that narrow the search for the extract boundary.
QUANTILE_ERROR = 1e-3
# Key ranges that each extract's rows are marked off in, for the next extract.
MARKS = 100
# Run time of the registered report runs, fixed so their output is reproducible.
REPORT_RUN_TS = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
# Summary tables: name, source table, group column and summed column.
SUMMARIES = [("docks_by_district", "dock_snapshots", "council_district", "number_of_docks"),
             ("nurses_by_week", "staffing_reports", "report_date", "nurses"),
             ("errors_by_file", "audit_log", "file_name", "error")]


# --------------------------------------------------------------------------
# Export and load
# --------------------------------------------------------------------------

def export_query(spark: SparkSession, query: str, out_parent: str, name: str,
                 views: dict[str, DataFrame] | None = None,
                 run_ts: dt.datetime | None = None) -> str:
    """Write a query's result as CSV into ``out_parent/<name>_<yyyyMMdd_HHmmss>``.

    The folder must not exist yet, so every run writes a new folder and
    earlier exports stay unchanged.  Returns the folder.
    """
    folder = stamped_folder(out_parent, name, compact_name(utc_run_ts(run_ts)))
    write_csv(scan_query(spark, query, views), folder)
    return folder


@dataclasses.dataclass(frozen=True)
class LoadReport:
    rows_loaded: int
    table_rows: int


def load_csv(spark: SparkSession, path: str, schema: StructType | str, target: str,
             multi_line: bool = False) -> LoadReport:
    """Append CSV files (one header line each) under a declared schema.

    ``multi_line`` allows line breaks inside quoted fields; each file is then
    read by one task, so leave it off for large files without such fields.

    Malformed rows fail the load before anything is appended.  The rows are
    counted while they are written; the report also gives the target's total.
    """
    rows = (spark.read.schema(schema)
            .options(header="true", escape='"', mode="FAILFAST", multiLine=multi_line)
            .csv(path))
    loaded = append_table(rows, target)
    return LoadReport(loaded, table_row_count(spark, target))


# --------------------------------------------------------------------------
# Incremental extract
# --------------------------------------------------------------------------

@dataclasses.dataclass(frozen=True)
class ExtractResult:
    offset: int
    exported_rows: int
    total_rows: int
    folder: str


def read_offset(spark: SparkSession, ledger_table: str) -> int:
    """Total_Rows of the ledger's latest row; 0 when it is missing or empty."""
    if not table_exists(spark, ledger_table):
        return 0
    return int(latest_offset(spark.table(ledger_table)).first()["Total_Rows"])


def kth_value(values: DataFrame, column: str, k: int, total: int):
    """The ``k``-th smallest value (1-based) of a non-null column, repeats counted.

    The column holds numbers, dates or timestamps.

    Works by narrowing a band of values known to hold the answer.  Each pass
    takes two approximate quantiles of the band just below and just above
    the wanted rank (``percentile_approx`` keeps the column's type), counts the
    band's values around each in one aggregate, and keeps only the stretch that
    holds the answer -- a few hundred times smaller than before.  Each pass
    is two scans with filters and small aggregates; no rows are shuffled.
    Every pass removes a value at least, and the quantiles of a small band are
    exact, so the search ends at the answer.
    """
    band, below, size = values, 0, total
    accuracy = int(round(1 / QUANTILE_ERROR))
    margin = 2 * QUANTILE_ERROR
    value = F.col(column)
    while True:
        wanted = (k - below) / size
        fractions = [max(0.0, wanted - margin), min(1.0, wanted + margin)]
        low, high = band.agg(F.percentile_approx(column, fractions, accuracy)).first()[0]
        counts = band.agg(
            F.count_if(value < F.lit(low)).alias("below_low"), F.count_if(value <= F.lit(low)).alias("to_low"),
            F.count_if(value < F.lit(high)).alias("below_high"), F.count_if(value <= F.lit(high)).alias("to_high")
        ).first()
        if below + counts["below_low"] < k <= below + counts["to_low"]:
            return low
        if below + counts["below_high"] < k <= below + counts["to_high"]:
            return high
        if k <= below + counts["below_low"]:
            band, size = band.where(value < F.lit(low)), counts["below_low"]
        elif k > below + counts["to_high"]:
            band = band.where(value > F.lit(high))
            below, size = below + counts["to_high"], size - counts["to_high"]
        else:
            band = band.where((value > F.lit(low)) & (value < F.lit(high)))
            below, size = below + counts["to_low"], counts["below_high"] - counts["to_low"]


def rows_after(source: DataFrame, order_by: Sequence[str], n: int, total: int) -> DataFrame:
    """``source`` without its first ``n`` rows in the order of some columns.

    The columns are non-null, and unique together.  The n-th row is found
    column by column: its value in the first one, then its place among the rows
    that share that value, and so on.
    """
    if not n:
        return source
    later, tied, rest = F.lit(False), F.lit(True), source.select(*order_by)
    for column in order_by:
        bound = F.lit(kth_value(rest.select(column), column, n, total))
        later |= tied & (F.col(column) > bound)
        tied &= F.col(column) == bound
        counts = rest.agg(F.count_if(F.col(column) < bound).alias("less"),
                          F.count_if(F.col(column) == bound).alias("equal")).first()
        n, total = n - counts["less"], counts["equal"]
        if n == total:  # no row that shares the value comes later
            break
        rest = rest.where(F.col(column) == bound)
    return source.where(later)


def rows_after_marks(source: DataFrame, order_by: Sequence[str], n: int, total: int,
                     marks: DataFrame) -> DataFrame:
    """``rows_after``, but reading only the rows above one of some known values.

    ``marks`` has one column, values of the first column of ``order_by`` that
    may lie anywhere.  The rows wanted are the ``total - n`` last ones, so a mark
    with at least as many rows above it leaves out only rows that are not wanted.
    The highest mark is tried first.  When earlier extracts stored it and all new
    rows came after it, the new rows are all that is read.  Rows that arrived late
    among the old keys lead to lower marks, and at last to a search of all rows.
    """
    first, mark, depth = order_by[0], marks.columns[0], 1
    marks = marks.distinct().orderBy(F.desc(mark))
    while True:
        highest = [row[0] for row in marks.limit(depth).collect()]
        if len(highest) < depth:
            return rows_after(source, order_by, n, total)
        above = source.where(F.col(first) > F.lit(highest[-1]))
        n_above = above.count()
        if n_above >= total - n:
            return rows_after(above, order_by, n_above - (total - n), n_above)
        depth *= 2


def incremental_extract(source: DataFrame, order_by: str | Sequence[str], ledger_table: str,
                        out_parent: str, name: str, run_ts: dt.datetime | None = None,
                        write: Callable[..., None] = write_csv,
                        marks_table: str | None = None) -> ExtractResult:
    """Export the rows added since the last extract, then record the new total.

    Rows are numbered 1..N by ``order_by`` (one column or several, non-null,
    unique together, growing with arrival) and those above the ledger's latest
    total are written to ``out_parent/<name>_from_<offset>``; a retry from the
    same offset replaces that folder.  ``write`` is ``write_csv`` or
    ``write_json_lines``, which keeps nested values.  Only after the export has committed is
    ``(offset + rows exported, run_ts)`` appended to the ledger, so a failed
    export leaves the ledger unchanged.  Fails, exporting nothing, when the
    source has fewer rows than the offset.

    Rows beyond the offset are selected by a bound (row ``offset``, see
    ``rows_after``) found from the ``order_by`` columns alone, so the export
    itself is a filtered scan that Parquet can prune.

    ``marks_table`` names a table that keeps values of the first ``order_by``
    column between extracts: the highest exported one, and about ``MARKS`` that
    part the exported rows evenly.  The next extract then finds its rows without
    reading the old keys again (see ``rows_after_marks``).  The marks change how
    much is read, never what is exported, so the table may be lost or shared.
    """
    spark = source.sparkSession
    run_ts = utc_run_ts(run_ts)
    offset = read_offset(spark, ledger_table)
    total = source.count()
    if total < offset:
        raise ValueError(f"source has {total} rows, fewer than the recorded offset {offset}")
    columns = [order_by] if isinstance(order_by, str) else order_by
    if total == offset:
        new_rows = source.limit(0)
    elif offset and marks_table and table_exists(spark, marks_table):
        new_rows = rows_after_marks(source, columns, offset, total, spark.table(marks_table))
    else:
        new_rows = rows_after(source, columns, offset, total)
    folder = f"{out_parent.rstrip('/')}/{name}_from_{offset}"
    obs = Observation(f"extract_{offset}")
    figures = [F.count(F.lit(1)).alias("rows")]
    if marks_table:
        parts = [i / MARKS for i in range(1, MARKS)]
        figures += [F.max(columns[0]).alias("highest"),
                    F.percentile_approx(columns[0], parts, MARKS * 10).alias("between")]
    write(new_rows.observe(obs, *figures), folder, mode="overwrite")
    exported = int(obs.get["rows"])
    if marks_table and exported:
        marks = {obs.get["highest"], *obs.get["between"]}
        kind = StructType([StructField("mark", source.schema[columns[0]].dataType)])
        append_table(spark.createDataFrame([(m,) for m in marks], kind).coalesce(1), marks_table)
    ledger_row = spark.range(1).select(
        F.lit(offset + exported).cast("bigint").alias("Total_Rows"),
        run_ts_literal(run_ts).alias("Timestamp"))
    append_table(ledger_row, ledger_table)
    return ExtractResult(offset, exported, offset + exported, folder)


# --------------------------------------------------------------------------
# Summary tables
# --------------------------------------------------------------------------

def rebuild_summary(source: DataFrame, group: str, value: str, target: str) -> DataFrame:
    """Replace ``target`` with the total of ``value`` per ``group``; returns it read back.

    NULL is a group of its own, and a total is NULL when all its values are.  A
    failed run leaves the previous rows in place.
    """
    totals = source.groupBy(F.col(group).alias("group_value")).agg(F.sum(value).alias("total"))
    replace_table(totals, target)
    return source.sparkSession.table(target)


# --------------------------------------------------------------------------
# Queries over a folder of tables
# --------------------------------------------------------------------------

def export_iris_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export ``SELECT * FROM iris_samples`` and read the folder back."""
    samples = read_table(spark, tables_dir, "iris_samples")
    folder = export_query(spark, "SELECT * FROM iris_samples", new_run_dir(spark, "exports"),
                          "iris_samples", {"iris_samples": samples}, REPORT_RUN_TS)
    return read_csv(spark, folder, samples.schema)


def summary_tables_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild three summary tables and return the rows of all of them."""
    db = new_database(spark, "summaries")
    rows = [rebuild_summary(read_table(spark, tables_dir, table), group, value, f"{db}.{name}")
            .select(F.lit(name).alias("summary"), F.col("group_value").cast("string"), "total")
            for name, table, group, value in SUMMARIES]
    return functools.reduce(DataFrame.unionByName, rows)
