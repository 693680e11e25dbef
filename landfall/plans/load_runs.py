"""Several loads as one run, which can be attempted again until all are finished.

Each load is started on its own, so one that fails does not stop the others.  What
was started and finished is logged per run; the next attempt starts only what has
not finished.  The loads share the run's time, and each leaves its target as one
clean load does however often it is repeated: appended rows go to the run's own
partition, and rebuilt tables are replaced.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.timestamps import utc_run_ts
from landfall.plans import contacts, docks, passengers, pipelines, postal
from landfall.sinks.files import read_csv
from landfall.sinks.tables import append_table, table_exists, table_row_count
from landfall.sources.tables import read_table


@dataclasses.dataclass(frozen=True)
class Load:
    """``start`` loads; ``rows`` counts what the target holds afterwards."""

    start: Callable[[], object]
    rows: Callable[[], int]


def run_loads(spark: SparkSession, loads: dict[str, Load], log_table: str,
              run_ts: dt.datetime) -> dict[str, Exception]:
    """Start every load that this run has not finished yet; returns those that failed, and why."""
    key, failed = passengers.run_key(run_ts), {}

    def log(load: str, event: str) -> None:
        append_table(spark.range(1).select(F.lit(key).alias("run"), F.lit(load).alias("load"),
                                           F.lit(event).alias("event")), log_table)

    finished = set()
    if table_exists(spark, log_table):
        finished = {r["load"] for r in spark.table(log_table).where(
            (F.col("run") == key) & (F.col("event") == "finished")).collect()}
    for name, load in loads.items():
        if name in finished:
            continue
        log(name, "started")
        try:
            load.start()
        except Exception as error:  # the other loads go on; the caller gets the error
            failed[name] = error
        else:
            log(name, "finished")
    return failed


def run_report(spark: SparkSession, loads: dict[str, Load], log_table: str,
               run_ts: dt.datetime) -> DataFrame:
    """``load, attempts, rows_written`` of a run."""
    started = {r["load"]: r["count"] for r in spark.table(log_table).where(
        (F.col("run") == passengers.run_key(run_ts)) & (F.col("event") == "started"))
        .groupBy("load").count().collect()}
    return spark.createDataFrame([(name, started.get(name, 0), load.rows()) for name, load in loads.items()],
                                 "load STRING, attempts BIGINT, rows_written BIGINT")


def nightly_loads(spark: SparkSession, tables_dir: str, database: str, out: str,
                  run_ts: dt.datetime) -> dict[str, Load]:
    """The loads of all sources below ``tables_dir`` into tables of ``database`` and files in ``out``."""
    run_ts = utc_run_ts(run_ts)
    key = passengers.run_key(run_ts)

    def source(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    def into(table: str, start: Callable[[str], object]) -> Load:
        target = f"{database}.{table}"
        return Load(lambda: start(target), lambda: table_row_count(spark, target))

    samples = source("iris_samples")
    return {
        "passengers": into("passengers", lambda t: passengers.audited_ingest_once(
            source("passenger_lines"), t, f"{database}.passenger_rejects", f"{database}.audit_log", run_ts)),
        "postal_areas": into("postal_areas", lambda t: passengers.write_run_partition(
            postal.accepted_rows(source("postal_lines")).select("name", "post_abbr"), t, key)),
        "docks_by_month": into("docks_by_month", lambda t: docks.monthly_summary(source("dock_snapshots"), t)),
        "contacts": into("contacts", lambda t: contacts.snapshot(source("contact_pages"), t)),
        "staffing": into("staffing", lambda t: passengers.write_run_partition(
            source("staffing_reports"), t, key)),
        "iris": Load(
            lambda: pipelines.incremental_extract(samples, "sample_id", f"{database}.extract_ledger", out,
                                                  "iris_samples", run_ts),
            lambda: read_csv(spark, f"{out}/iris_samples_from_*", samples.schema).count()),
    }
