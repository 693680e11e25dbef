"""Landed passenger summary files: parsing, quarantine, audit and reports.

Input is a table of landed text lines (``passenger_lines``): ``file_name``,
``line_no`` (1 is the header), ``line`` and ``landed_at``.  A delivery is one
landing of a file, a distinct ``(file_name, landed_at)``.  Rows equal in
``(file_name, landed_at, line_no)`` are copies, so de-duplicating on those
keys keeps one of each.

A data line is valid when, after dropping one trailing carriage return and
splitting on every comma (quotes are not special), it has at least three
fields and fields 1 and 3 are signed 64-bit integers.  Valid lines become
``(pclass, Sex, TotalPassengers)`` rows; the rest are rejected with a reason.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.text import (
    drop_one_cr, split_fields, strict_bigint, trim_whitespace)
from landfall.functions.timestamps import run_ts_literal, utc_date, utc_run_ts
from landfall.operators.dealing import deal_rows
from landfall.session import new_database, shared_dir
from landfall.sinks.keyed import KeyedTable
from landfall.sinks.tables import append_table, table_exists
from landfall.sources.files import absolute_path, landed_files, number_lines, small_files
from landfall.sources.tables import read_table

# The header every passenger file should start with.
EXPECTED_HEADER = "pclass,Sex,TotalPassengers"
# Ports accepted by the optional allow-list rule (field 4), compared upper-cased.
PORT_ALLOW_LIST = ["PORTMERE", "SALTWICK"]

# Run time of the registered report runs, fixed so their output is reproducible.
REPORT_RUN_TS = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)

# Run time of the registered catch-up; deliveries that land later wait for the next one.
CATCHUP_RUN_TS = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

# Where the registered load of redelivered files splits the year into two runs.
HALF_YEAR = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)

# Spellings of the Sex field, trimmed and lower-cased.
FEMALE_LABELS = ["female", "f", "femme", "mujer"]
MALE_LABELS = ["male", "m", "männlich"]

DELIVERY = ["file_name", "landed_at"]
LINE_KEY = ["file_name", "landed_at", "line_no"]

PASSENGER_COLUMNS = ["pclass", "Sex", "TotalPassengers"]
PASSENGERS_SCHEMA = "pclass BIGINT, Sex STRING, TotalPassengers BIGINT"
AUDIT_SCHEMA = "file_name STRING, success BIGINT, error BIGINT, total BIGINT, timestamp TIMESTAMP"


# --------------------------------------------------------------------------
# Parsing
# --------------------------------------------------------------------------

LINE_COLUMNS = [*LINE_KEY, "line"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, landed_at, line_no)``; copies collapse.

    Copies are equal in every column, so a plain ``distinct`` over the line
    columns (a hash aggregate, combined map-side) gives the same rows as
    keeping one per key.
    """
    return lines.select(*LINE_COLUMNS).distinct()


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed fields, validity and reject reason to each line.

    Added columns: ``text`` (line without one trailing CR), ``n_fields``,
    ``pclass``, ``Sex``, ``TotalPassengers``, ``port`` (field 4 or NULL),
    ``valid`` and ``reason`` ('too_few_fields', 'bad_integer' or NULL).
    """
    text = drop_one_cr(F.col("line"))
    fields = split_fields(F.col("text"))
    parsed = (lines.withColumn("text", text)
              .withColumn("_fields", fields)
              .withColumn("n_fields", F.size("_fields").cast("bigint"))
              .withColumn("pclass", strict_bigint(F.get("_fields", 0)))
              .withColumn("Sex", F.get("_fields", 1))
              .withColumn("TotalPassengers", strict_bigint(F.get("_fields", 2)))
              .withColumn("port", F.get("_fields", 3)))
    too_few = F.col("n_fields") < 3
    bad_int = F.col("pclass").isNull() | F.col("TotalPassengers").isNull()
    return (parsed
            .withColumn("reason", F.when(too_few, F.lit("too_few_fields"))
                        .when(bad_int, F.lit("bad_integer")))
            .withColumn("valid", F.col("reason").isNull())
            .drop("_fields"))


def data_lines(lines: DataFrame, *columns: str | F.Column) -> DataFrame:
    """Chosen parsed columns of each distinct data line (line_no > 1).

    Lines are parsed before copies are removed, so that only the key and the
    chosen columns are shuffled, not the raw text.
    """
    return parse_lines(lines.where(F.col("line_no") > 1)).select(*LINE_KEY, *columns).distinct()


def line_validity(lines: DataFrame) -> DataFrame:
    """Key and validity of each distinct line, headers included."""
    return parse_lines(lines).select(*LINE_KEY, "valid").distinct()


def port_ok(port) -> F.Column:
    """True when the upper-cased port is on the allow-list; never NULL."""
    return F.coalesce(F.upper(port).isin(PORT_ALLOW_LIST), F.lit(False))


# --------------------------------------------------------------------------
# Row-level outputs
# --------------------------------------------------------------------------

def rows_parsed(lines: DataFrame) -> DataFrame:
    """Typed rows of every valid data line of every delivery."""
    fields = ["pclass", "Sex", "TotalPassengers"]
    return data_lines(lines, "valid", *fields).where("valid").select(*LINE_KEY, *fields)


def rejects(lines: DataFrame) -> DataFrame:
    """Invalid data lines with the CR-stripped text and the reason."""
    text = F.when(~F.col("valid"), F.col("text")).alias("line")
    return data_lines(lines, text, "reason").where(F.col("reason").isNotNull())


def line_fields(lines: DataFrame) -> DataFrame:
    """One row per comma-separated field of each data line, with 1-based pos."""
    distinct = distinct_lines(lines.where(F.col("line_no") > 1))
    return distinct.select(
        *LINE_KEY,
        F.posexplode(split_fields(drop_one_cr(F.col("line")))).alias("pos", "field")) \
        .select(*LINE_KEY, (F.col("pos") + 1).cast("bigint").alias("pos"), "field")


def port_flags(lines: DataFrame) -> DataFrame:
    """Each valid line's optional port and whether it is on the allow-list."""
    return (data_lines(lines, "valid", "port").where("valid")
            .select(*LINE_KEY, "port", port_ok(F.col("port")).alias("ok")))


# --------------------------------------------------------------------------
# Per-file and per-delivery aggregates
# --------------------------------------------------------------------------

def counts_per_file(parsed: DataFrame, passes=None, keys: Sequence[str] = ("file_name",),
                    loaded: bool = False) -> DataFrame:
    """success / error / total data lines per file_name (or other ``keys``) of parsed lines.

    ``parsed`` holds every line (headers too), so header-only files get zeros.
    ``loaded`` adds the valid lines, which load whether or not they pass.
    """
    passes = F.col("valid") if passes is None else passes
    is_data = F.col("line_no") > 1
    counts = parsed.groupBy(*keys).agg(
        *([F.count_if(is_data & F.col("valid")).alias("loaded")] if loaded else []),
        F.count_if(is_data & passes).alias("success"),
        F.count_if(is_data & ~passes).alias("error"))
    return counts.withColumn("total", F.col("success") + F.col("error"))


def _file_counts(lines: DataFrame, passes) -> DataFrame:
    passing = parse_lines(lines).select(*LINE_KEY, passes.alias("valid")).distinct()
    return counts_per_file(passing)


def audit_counts(lines: DataFrame) -> DataFrame:
    """success / error / total data lines per file_name, all deliveries summed."""
    return _file_counts(lines, F.col("valid"))


def port_rule_counts(lines: DataFrame) -> DataFrame:
    """Like ``audit_counts``, but a line passes only if valid and its port is allowed."""
    return _file_counts(lines, F.col("valid") & port_ok(F.col("port")))


def reject_reason_counts(lines: DataFrame) -> DataFrame:
    """Rejected lines and distinct files per reason."""
    return (data_lines(lines, "reason").where(F.col("reason").isNotNull()).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("file_name").alias("files")))


def _line_blocks(lines: DataFrame, *groups: str | F.Column) -> DataFrame:
    """The distinct line numbers of each delivery, 64 to a row.

    Has ``DELIVERY``, ``groups``, ``n_lines`` and ``n_data_lines`` (distinct
    numbers, and those of data lines), ``first`` and ``last``.  A number is a bit of
    its block, so copies collapse without a row for every line in memory.
    """
    bit = F.expr("shiftleft(1L, cast(line_no & 63 as int))")
    blocks = lines.groupBy(*DELIVERY, *groups, F.expr("shiftright(line_no, 6)").alias("_block")).agg(
        F.bit_or(bit).alias("_lines"), F.bit_or(F.when(F.col("line_no") > 1, bit)).alias("_data"),
        F.min("line_no").alias("first"), F.max("line_no").alias("last"))
    names = [c for c in blocks.columns if c not in ("_block", "_lines", "_data")]
    # Lines without a number count as one.
    return blocks.select(*names, F.coalesce(F.bit_count("_lines"), F.lit(1)).cast("bigint").alias("n_lines"),
                         F.coalesce(F.bit_count("_data"), F.lit(0)).cast("bigint").alias("n_data_lines"))


def delivery_summary(lines: DataFrame) -> DataFrame:
    """One closing summary per delivery: counts, line-number range, header."""
    header = F.when(F.col("line_no") == 1, drop_one_cr(F.col("line"))).alias("header")
    return _line_blocks(lines, header).groupBy(*DELIVERY).agg(
        F.sum("n_lines").alias("lines"),
        F.sum("n_data_lines").alias("data_lines"),
        F.min("first").alias("first_line_no"),
        F.max("last").alias("last_line_no"),
        F.max("header").alias("header"))


def header_anomalies(lines: DataFrame) -> DataFrame:
    """Deliveries whose header line is missing or not exactly the expected one."""
    headers = lines.groupBy(*DELIVERY).agg(
        F.max(F.when(F.col("line_no") == 1, drop_one_cr(F.col("line")))).alias("header"))
    return headers.where(F.col("header").isNull() | (F.col("header") != EXPECTED_HEADER))


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Files delivered more than once, and whether all deliveries match.

    Content equality is exact: every distinct ``(line_no, line)`` pair of the
    file must occur in every delivery.  Counted per pair, so no delivery's
    lines are ever gathered in one place.
    """
    pairs = lines.select(*DELIVERY, "line_no", "line").distinct()
    per_pair = pairs.groupBy("file_name", "line_no", "line").agg(
        F.count(F.lit(1)).alias("_holders"))
    coverage = per_pair.groupBy("file_name").agg(F.min("_holders").alias("_min_holders"))
    deliveries = lines.groupBy("file_name").agg(
        F.countDistinct("landed_at").alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at")).where(F.col("deliveries") >= 2)
    joined = deliveries.join(coverage, "file_name", "left")
    return joined.select(
        "file_name", "deliveries", "first_landed_at", "last_landed_at",
        F.coalesce(F.col("_min_holders") == F.col("deliveries"), F.lit(True)).alias("same_content"))


def late_files(lines: DataFrame, max_lag_hours: float = 48.0) -> DataFrame:
    """Files that first landed more than ``max_lag_hours`` after their business date.

    The business date is the first 8 digits directly after ``pax_`` in the
    name, read as yyyyMMdd; names without a valid date are skipped.
    """
    digits = F.regexp_extract("file_name", r"pax_([0-9]{8})", 1)
    firsts = lines.groupBy("file_name").agg(F.min("landed_at").alias("first_landed_at"))
    dated = firsts.withColumn(
        "business_date",
        F.to_date(F.try_to_timestamp(F.nullif(digits, F.lit("")), F.lit("yyyyMMdd"))))
    midnight_micros = F.unix_date("business_date").cast("bigint") * F.lit(86_400_000_000)
    lag = (F.unix_micros("first_landed_at") - midnight_micros) / F.lit(3_600_000_000.0)
    return (dated.where(F.col("business_date").isNotNull())
            .withColumn("lag_hours", lag)
            .where(F.col("lag_hours") > max_lag_hours)
            .select("file_name", "business_date", "first_landed_at", "lag_hours"))


def data_lines_per_file(lines: DataFrame) -> DataFrame:
    """Distinct ``(landed_at, line_no)`` data lines per file_name."""
    return (lines.where(F.col("line_no") > 1).select(*LINE_KEY).distinct()
            .groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines")))


def top_files(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` files with the most data lines, ranked 1..k (ties by name)."""
    top = data_lines_per_file(lines).orderBy(F.desc("data_lines"), F.asc("file_name")).limit(k)
    # At most k rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.desc("data_lines"), F.asc("file_name")))
    return top.select(rank.cast("bigint").alias("rank"), "file_name", "data_lines")


def totals_by_class_sex(lines: DataFrame) -> DataFrame:
    """Valid lines and passengers per (pclass, normalised sex), latest deliveries.

    Each delivery is summed before the older ones are dropped, so that join
    sees a few rows per delivery however many lines it has.

    ``passengers`` is NULL when the exact sum does not fit in 64 bits, rather
    than a wrapped value or a failed job.
    """
    sex = F.lower(trim_whitespace(F.col("Sex")))
    exact = F.col("TotalPassengers").cast("decimal(38,0)")
    per_delivery = (rows_parsed(lines).withColumn("sex", F.when(sex != "", sex))
                    .groupBy(*DELIVERY, "pclass", "sex")
                    .agg(F.count(F.lit(1)).alias("lines"), F.sum(exact).alias("passengers")))
    latest = lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    return (per_delivery.join(latest, DELIVERY, "left_semi").groupBy("pclass", "sex")
            .agg(F.sum("lines").alias("lines"),
                 F.sum("passengers").cast("decimal(38,0)").try_cast("bigint").alias("passengers")))


def daily_volume(lines: DataFrame) -> DataFrame:
    """Deliveries, data lines and valid / invalid lines per UTC landing day."""
    is_data = F.col("line_no") > 1
    per_delivery = line_validity(lines).groupBy(*DELIVERY).agg(
        F.count_if(is_data).alias("data_lines"),
        F.count_if(is_data & F.col("valid")).alias("valid_lines"))
    return (per_delivery.withColumn("day", utc_date(F.col("landed_at")))
            .groupBy("day").agg(
                F.count(F.lit(1)).alias("deliveries"),
                F.sum("data_lines").alias("data_lines"),
                F.sum("valid_lines").alias("valid_lines"))
            .withColumn("invalid_lines", F.col("data_lines") - F.col("valid_lines")))


def files_without_audit(lines: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Landed files that no audit row names (exact match)."""
    per_delivery = _line_blocks(lines).groupBy(*DELIVERY).agg(F.sum("n_data_lines").alias("data_lines"))
    per_file = per_delivery.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("data_lines").alias("data_lines"))
    return per_file.join(audit_log.select("file_name").distinct(), "file_name", "left_anti")


# --------------------------------------------------------------------------
# The audited ingest job
# --------------------------------------------------------------------------

def audited_ingest(lines: DataFrame, passengers_table: str, reject_table: str,
                   audit_table: str, run_ts: dt.datetime | None = None,
                   accept: F.Column | None = None) -> DataFrame:
    """Parse landed lines, append valid rows, quarantine bad ones, audit per file.

    ``accept`` is an optional rule over the parsed columns, such as
    ``port_ok(F.col("port"))``.  A valid line that fails it counts as an error
    in the audit but is loaded all the same.

    Writes, in order: valid rows to ``passengers_table``, invalid lines with a
    reason to ``reject_table``, then one audit row per file to ``audit_table``
    -- so an audit row is only written once its data has landed.  All audit
    rows share one run timestamp.  Returns this run's audit rows.
    """
    spark = lines.sparkSession
    run_ts = utc_run_ts(run_ts)
    passes = F.col("valid") if accept is None else F.col("valid") & F.coalesce(accept, F.lit(False))
    parsed = parse_lines(lines).select(
        *LINE_KEY, "pclass", "Sex", "TotalPassengers", "reason", "valid", passes.alias("passes"),
        F.when(~F.col("valid"), F.col("text")).alias("text")).distinct().persist()
    try:
        data = parsed.where(F.col("line_no") > 1)
        append_table(data.where("valid").select("pclass", "Sex", "TotalPassengers"),
                     passengers_table)
        append_table(data.where(~F.col("valid"))
                     .select(*LINE_KEY, F.col("text").alias("line"), "reason"), reject_table)
        audit = counts_per_file(parsed, F.col("passes")).withColumn("timestamp", run_ts_literal(run_ts))
        append_table(audit, audit_table)
    finally:
        parsed.unpersist()
    return spark.table(audit_table).where(F.col("timestamp") == run_ts_literal(run_ts))


def run_key(run_ts: dt.datetime) -> str:
    """The partition value of one ingest run: its compact UTC stamp."""
    return utc_run_ts(run_ts).strftime("%Y%m%d_%H%M%S_%f")


def write_run_partition(df: DataFrame, table: str, key: str) -> None:
    """Write ``df`` as partition ``ingest_run = key`` of ``table``, replacing it.

    Creates the table, partitioned by ``ingest_run``, on first use.
    """
    spark = df.sparkSession
    if not table_exists(spark, table):
        df.withColumn("ingest_run", F.lit(key)).write.partitionBy("ingest_run").saveAsTable(table)
        return
    columns = [c for c in spark.table(table).columns if c != "ingest_run"]
    view = f"ingest_rows_{key}"
    df.select(*columns).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (ingest_run = '{key}') "
                  f"SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(table)


def _passed(spark: SparkSession, runs_table: str, key: str, step: str) -> bool:
    return table_exists(spark, runs_table) and not spark.table(runs_table) \
        .where((F.col("ingest_run") == key) & (F.col("step") == step)).isEmpty()


def _mark(spark: SparkSession, runs_table: str, key: str, step: str) -> None:
    append_table(spark.range(1).select(F.lit(key).alias("ingest_run"), F.lit(step).alias("step")),
                 runs_table)


def audited_ingest_once(lines: DataFrame, passengers_table: str, reject_table: str,
                        audit_table: str, run_ts: dt.datetime,
                        columns: Sequence[str] = PASSENGER_COLUMNS, accept: F.Column | None = None,
                        audit_keys: Sequence[str] = ("file_name",), loaded: bool = False) -> DataFrame:
    """The audited ingest, safe to retry with the same ``run_ts`` after a failure.

    ``columns`` are those of the passengers table; they may include the line's
    key, such as ``file_name``, to trace rows back to their file.  ``accept`` is
    as in ``audited_ingest``.  There is one audit row per value of ``audit_keys``,
    with a count of the ``loaded`` lines if asked for.

    Valid rows and rejects are written as the run's own ``ingest_run``
    partition, so a retry replaces whatever a failed attempt left.  Audit rows
    come next; a retry adds those that are missing.  One row in
    ``<audit_table>_runs`` closes the run, and a closed run is not repeated.  The
    tables end as after one clean run, wherever the failed attempt stopped.
    """
    spark = lines.sparkSession
    run_ts = utc_run_ts(run_ts)
    stamp, key, runs = run_ts_literal(run_ts), run_key(run_ts), f"{audit_table}_runs"
    if _passed(spark, runs, key, "finished"):
        return spark.table(audit_table).where(F.col("timestamp") == stamp)
    passes = F.col("valid") if accept is None else F.col("valid") & F.coalesce(accept, F.lit(False))
    parsed = parse_lines(lines).select(
        *LINE_KEY, "pclass", "Sex", "TotalPassengers", "reason", "valid", passes.alias("passes"),
        F.when(~F.col("valid"), F.col("text")).alias("text")).distinct().persist()
    try:
        data = parsed.where(F.col("line_no") > 1)
        write_run_partition(data.where("valid").select(*columns), passengers_table, key)
        write_run_partition(data.where(~F.col("valid"))
                            .select(*LINE_KEY, F.col("text").alias("line"), "reason"),
                            reject_table, key)
        audit = counts_per_file(parsed, F.col("passes"), audit_keys, loaded).withColumn("timestamp", stamp)
        if table_exists(spark, audit_table):
            there = spark.table(audit_table).where(F.col("timestamp") == stamp).select(*audit_keys)
            audit = audit.join(there, list(audit_keys), "left_anti")
        append_table(audit, audit_table)
    finally:
        parsed.unpersist()
    _mark(spark, runs, key, "finished")
    return spark.table(audit_table).where(F.col("timestamp") == stamp)


def sex_labels(lines: DataFrame) -> DataFrame:
    """Every spelling of the Sex field in valid lines, its canonical sex and its lines."""
    label = F.lower(trim_whitespace(F.col("sex_raw")))
    sex = F.when(label.isin(FEMALE_LABELS), "female").when(label.isin(MALE_LABELS), "male")
    return (data_lines(lines, "valid", F.col("Sex").alias("sex_raw")).where("valid")
            .groupBy("sex_raw").agg(F.count(F.lit(1)).alias("lines"))
            .select("sex_raw", sex.alias("sex"), "lines"))


def uncovered_deliveries(lines: DataFrame, audit_log: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Deliveries landed by ``run_ts`` that no audit row of their file is as recent as."""
    audited = audit_log.groupBy("file_name").agg(F.max("timestamp").alias("_audited_at"))
    landed = lines.where(F.col("landed_at") <= run_ts_literal(run_ts)).select(*DELIVERY).distinct()
    return (landed.join(audited, "file_name", "left")
            .where(F.col("_audited_at").isNull() | (F.col("_audited_at") < F.col("landed_at")))
            .select(*DELIVERY))


def catchup_ingest(lines: DataFrame, passengers_table: str, reject_table: str, audit_table: str,
                   run_ts: dt.datetime) -> DataFrame:
    """Audited ingest of the deliveries that ``audit_table`` does not cover yet.

    Returns one audit row per file with such a delivery, and their number.  The
    run's own audit rows cover them, so a later run finds nothing to do.

    Safe to retry with the same ``run_ts``: which deliveries are missed is
    written to ``<audit_table>_missed`` first, as the audit table changes during
    the ingest, and a retry takes them from there.
    """
    spark = lines.sparkSession
    run_ts = utc_run_ts(run_ts)
    key, runs, missed_table = run_key(run_ts), f"{audit_table}_runs", f"{audit_table}_missed"
    if not _passed(spark, runs, key, "planned"):
        write_run_partition(uncovered_deliveries(lines, spark.table(audit_table), run_ts),
                            missed_table, key)
        _mark(spark, runs, key, "planned")
    missed = spark.table(missed_table).where(F.col("ingest_run") == key).select(*DELIVERY)
    audit = audited_ingest_once(lines.join(missed, DELIVERY, "left_semi"), passengers_table,
                                reject_table, audit_table, run_ts)
    per_file = missed.groupBy("file_name").agg(F.count(F.lit(1)).alias("deliveries"))
    return per_file.join(audit, "file_name").select(
        "file_name", "deliveries", "success", "error", "total", "timestamp")


def ingest_landed_folder(spark: SparkSession, landing_dir: str, passengers_table: str,
                         reject_table: str, audit_table: str, run_ts: dt.datetime,
                         accept: F.Column | None = None) -> DataFrame:
    """Ingest all files of a landing folder in one batch; returns an audit row per file.

    Files are named as for the stream (see ``landfall.sources.files.number_lines``),
    and a file's first line is its header.  Otherwise as ``audited_ingest_once``; a
    large file is read by many tasks, and many small ones by one.
    """
    with small_files(spark):
        with number_lines(landed_files(spark.read, landing_dir), absolute_path(spark, landing_dir)) as lines:
            return audited_ingest_once(lines, passengers_table, reject_table, audit_table, run_ts,
                                       accept=accept, audit_keys=DELIVERY, loaded=True)


def replace_redelivered(lines: DataFrame, passengers: KeyedTable, rejects: KeyedTable,
                        audit_table: str, run_ts: dt.datetime) -> DataFrame:
    """Load each file's newest delivery in place of the rows that older ones loaded.

    ``passengers`` and ``rejects`` are keyed by ``file_name``.  Deliveries no
    newer than the one loaded before are passed over, so the tables do not depend
    on the order or the runs in which deliveries come.  Audit rows, one per loaded
    delivery, are written last and say what is loaded; a run that failed before
    them is repeated without doubling a row.
    """
    spark = lines.sparkSession
    shared_dir(spark)
    newest = lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    if table_exists(spark, audit_table):
        loaded = spark.table(audit_table).groupBy("file_name").agg(F.max("landed_at").alias("loaded"))
        newest = newest.join(loaded, "file_name", "left") \
            .where(F.col("loaded").isNull() | (F.col("landed_at") > F.col("loaded")))
    newest = newest.select(*DELIVERY).checkpoint()
    kept = lines.join(newest.hint("shuffle_hash"), DELIVERY, "left_semi")
    parsed = parse_lines(deal_rows(kept, *LINE_KEY)).select(
        *LINE_KEY, *PASSENGER_COLUMNS, "reason", "valid",
        F.when(~F.col("valid"), F.col("text")).alias("line")).distinct().checkpoint()
    data = parsed.where(F.col("line_no") > 1)
    passengers.replace(newest, data.where("valid").select(*LINE_KEY, *PASSENGER_COLUMNS))
    rejects.replace(newest, data.where(~F.col("valid")).select(*LINE_KEY, "line", "reason"))
    append_table(counts_per_file(parsed, keys=DELIVERY)
                 .withColumn("timestamp", run_ts_literal(utc_run_ts(run_ts))), audit_table)
    return passengers.read()


# --------------------------------------------------------------------------
# Queries over a folder of tables
# --------------------------------------------------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "passenger_lines")


def passenger_rows_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rows_parsed(_lines(spark, tables_dir))


def passenger_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects(_lines(spark, tables_dir))


def passenger_reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reject_reason_counts(_lines(spark, tables_dir))


def passenger_line_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_fields(_lines(spark, tables_dir))


def passenger_delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_summary(_lines(spark, tables_dir))


def passenger_header_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return header_anomalies(_lines(spark, tables_dir))


def passenger_duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_deliveries(_lines(spark, tables_dir))


def passenger_late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_files(_lines(spark, tables_dir))


def passenger_top_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_files(_lines(spark, tables_dir))


def passenger_totals_by_class_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals_by_class_sex(_lines(spark, tables_dir))


def passenger_port_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return port_flags(_lines(spark, tables_dir))


def passenger_port_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return port_rule_counts(_lines(spark, tables_dir))


def passenger_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_volume(_lines(spark, tables_dir))


def passenger_files_without_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files_without_audit(_lines(spark, tables_dir),
                               read_table(spark, tables_dir, "audit_log"))


def passenger_audit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_counts(_lines(spark, tables_dir))


def audited_passenger_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the audited ingest into fresh tables and return its audit rows.

    The run is stamped ``REPORT_RUN_TS`` so that its output is reproducible.
    """
    db = new_database(spark, "passenger_ingest")
    return audited_ingest(_lines(spark, tables_dir), f"{db}.passengers",
                          f"{db}.passenger_rejects", f"{db}.audit_log", REPORT_RUN_TS)


def passenger_sex_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sex_labels(_lines(spark, tables_dir))


def passenger_catchup_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up on missed deliveries, starting from a copy of the audit log."""
    db = new_database(spark, "passenger_catchup")
    append_table(read_table(spark, tables_dir, "audit_log"), f"{db}.audit_log")
    return catchup_ingest(_lines(spark, tables_dir), f"{db}.passengers",
                          f"{db}.passenger_rejects", f"{db}.audit_log", CATCHUP_RUN_TS)


def passenger_redelivery_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the year's first half and then the rest; a file's newest delivery counts."""
    db = new_database(spark, "passenger_redelivery")
    passengers = KeyedTable(spark, f"{db}.passengers", ["file_name"])
    rejects = KeyedTable(spark, f"{db}.passenger_rejects", ["file_name"])
    lines, early = _lines(spark, tables_dir), F.col("landed_at") < run_ts_literal(HALF_YEAR)
    for part, run_ts in ((early, HALF_YEAR), (~early, CATCHUP_RUN_TS)):
        replace_redelivered(lines.where(part), passengers, rejects, f"{db}.audit_log", run_ts)
    return passengers.read()
