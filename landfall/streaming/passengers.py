"""Stream ingest of landed passenger files, with archive, delete and audit.

Each micro-batch holds the lines of newly landed files.  They are numbered
(see ``sources.files``), parsed exactly as the batch ingest parses the
landed-lines table, and written as the batch's own partition of the output
tables, so a replayed batch replaces its earlier copy.  The checkpoint records
which files were ingested; a restart from it continues with files that
landed since, and a file is never ingested twice.
"""

from __future__ import annotations

import dataclasses

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans.passengers import LINE_KEY, counts_per_file, parse_lines
from landfall.sinks.tables import table_exists, write_batch
from landfall.sources.files import absolute_path, number_lines, small_files
from landfall.streaming.files import land_flush_marker, read_landed_files, remove_flush_marker

CLEANER_THREADS = "spark.sql.streaming.fileSource.cleaner.numThreads"

PASSENGER_COLUMNS = [*LINE_KEY, "pclass", "Sex", "TotalPassengers"]


@dataclasses.dataclass(frozen=True)
class StreamTargets:
    """Tables a passenger stream writes: valid rows and per-file audit counts."""
    passengers: str
    audit: str


def _process(landing_uri: str, targets: StreamTargets):
    def handle(batch: DataFrame, batch_id: int) -> None:
        with number_lines(batch, landing_uri) as lines:
            # Line numbers are unique within a landed file by construction, so
            # no de-duplication is needed here.
            parsed = parse_lines(lines).select(*PASSENGER_COLUMNS, "valid").persist(StorageLevel.MEMORY_AND_DISK)
            try:
                valid = parsed.where((F.col("line_no") > 1) & F.col("valid"))
                write_batch(valid.select(*PASSENGER_COLUMNS), targets.passengers, batch_id)
                write_batch(counts_per_file(parsed), targets.audit, batch_id)
            finally:
                parsed.unpersist()
    return handle


def _run_once(spark: SparkSession, landing_dir: str, checkpoint_dir: str, targets: StreamTargets,
              max_files_per_trigger: int | None, clean_source: str | None,
              archive_dir: str | None) -> None:
    stream = read_landed_files(spark, landing_dir, max_files_per_trigger, clean_source, archive_dir)
    # Without threads of its own the clean-up ends before the stream does, however
    # many files a batch has.
    with small_files(spark, **{CLEANER_THREADS: "0"}):
        query = (stream.writeStream
                 .foreachBatch(_process(absolute_path(spark, landing_dir), targets))
                 .option("checkpointLocation", checkpoint_dir)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()


def ingest_landed_files(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                        targets: StreamTargets, max_files_per_trigger: int | None = None,
                        clean_source: str | None = None, archive_dir: str | None = None) -> None:
    """Ingest every file landed so far, then stop.

    ``clean_source`` ('archive' or 'delete', opt-in) hands ingested files to
    Spark's source clean-up, which acts on a batch's files only after that
    batch has committed.  Because the clean-up of the last batch waits for
    one more batch, a marker file is landed and streamed once more at the end
    and then removed, so no ingested file is left in the landing folder.
    """
    _run_once(spark, landing_dir, checkpoint_dir, targets, max_files_per_trigger,
              clean_source, archive_dir)
    if clean_source:
        marker = land_flush_marker(spark, landing_dir)
        _run_once(spark, landing_dir, checkpoint_dir, targets, None, clean_source, archive_dir)
        remove_flush_marker(spark, marker)


def ingested_rows(spark: SparkSession, targets: StreamTargets) -> DataFrame:
    """All passenger rows the stream has written, one per valid data line."""
    if not table_exists(spark, targets.passengers):
        return spark.createDataFrame(
            [], "file_name STRING, landed_at TIMESTAMP, line_no BIGINT, pclass BIGINT, "
                "Sex STRING, TotalPassengers BIGINT")
    return spark.table(targets.passengers).select(*PASSENGER_COLUMNS)


def audit_totals(spark: SparkSession, targets: StreamTargets) -> DataFrame:
    """Per-file audit counts summed over every batch that saw the file."""
    return (spark.table(targets.audit).groupBy("file_name")
            .agg(F.sum("success").alias("success"), F.sum("error").alias("error"),
                 F.sum("total").alias("total")))
