"""Streams over landed table files: running totals, upserts and extracts.

Each stream reads Parquet files as they land in a folder (in modification
time order), keeps its progress in a checkpoint, and writes every
micro-batch so that replaying it changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.functions.json_pages import explode_records
from landfall.functions.timestamps import run_ts_literal
from landfall.operators.latest import latest_per_key
from landfall.plans.docks import month_totals
from landfall.sinks.files import read_csv, write_csv
from landfall.sinks.keyed import KeyedTable
from landfall.sinks.tables import append_table, table_exists, write_batch
from landfall.streaming.files import ANY_AGE

CONTACT_VALUES = ["Name", "Email", "Level__c", "Title"]
CONTACT_ORDER = ["fetched_at", "page_id", "pos"]


def read_landed_parquet(spark: SparkSession, landing_dir: str, schema: StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    reader = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
              .option("maxFileAge", ANY_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _run(query_builder, checkpoint_dir: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint_dir) \
        .trigger(availableNow=True).start()
    query.awaitTermination()


# --------------------------------------------------------------------------
# Dock totals per month
# --------------------------------------------------------------------------

def stream_month_totals(spark: SparkSession, landing_dir: str, schema: StructType,
                        checkpoint_dir: str, target: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Keep ``target`` equal to the dock totals per month of all landed records.

    The running sums live in the stream's state (no watermark, so no record
    is ever dropped as late); each batch's changed months replace their rows
    in ``target``.
    """
    totals = month_totals(read_landed_parquet(spark, landing_dir, schema, max_files_per_trigger))

    table = KeyedTable(spark, target, ["Month"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch)

    _run(totals.writeStream.outputMode("update").foreachBatch(upsert), checkpoint_dir)


# --------------------------------------------------------------------------
# Contact upserts
# --------------------------------------------------------------------------

def stream_contact_upserts(spark: SparkSession, landing_dir: str, schema: StructType,
                           checkpoint_dir: str, target: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Upsert every record of landed contact pages into ``target`` by Id.

    A contact keeps the record from the page with the latest ``fetched_at``
    (ties: larger ``page_id``), last in that page.  Contacts missing from
    later pages are kept.  Merging by that order makes replays harmless.
    """
    pages = read_landed_parquet(spark, landing_dir, schema, max_files_per_trigger)

    table = KeyedTable(spark, target, ["Id"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        recs = explode_records(batch, keep=["page_id", "fetched_at"])
        incoming = latest_per_key(recs, ["Id"], CONTACT_ORDER, [*CONTACT_VALUES, *CONTACT_ORDER])
        if table.exists():
            same_id = F.col("s.Id").eqNullSafe(F.col("i.Id"))
            newer = F.struct(*[f"s.{c}" for c in CONTACT_ORDER]) > F.struct(
                *[f"i.{c}" for c in CONTACT_ORDER])
            incoming = incoming.alias("i").join(table.read().alias("s"), same_id & newer, "left_anti")
        table.upsert(incoming)

    _run(pages.writeStream.foreachBatch(upsert), checkpoint_dir)


def current_contacts(spark: SparkSession, target: str) -> DataFrame:
    return spark.table(target).select("Id", *CONTACT_VALUES)


# --------------------------------------------------------------------------
# Continuous extract
# --------------------------------------------------------------------------

def stream_extract(spark: SparkSession, landing_dir: str, schema: StructType,
                   checkpoint_dir: str, exports_dir: str, ledger_table: str, batches_table: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Export landed rows as they arrive, each exactly once, with a running ledger.

    Batch ``n`` writes its rows as CSV to ``exports_dir/batch_<n>`` (replaced
    on replay), records its row count as partition ``n`` of
    ``batches_table``, then appends ``(running total, batch time)`` to the
    ledger unless a replay already did.
    """
    rows = read_landed_parquet(spark, landing_dir, schema, max_files_per_trigger)

    def export(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch_ts = dt.datetime.now(dt.timezone.utc)
        obs = Observation(f"stream_extract_{batch_id}")
        write_csv(batch.observe(obs, F.count(F.lit(1)).alias("rows")),
                  f"{exports_dir.rstrip('/')}/batch_{batch_id:010d}", mode="overwrite")
        count = int(obs.get["rows"])
        write_batch(session.range(1).select(F.lit(count).cast("bigint").alias("rows")),
                    batches_table, batch_id)
        running = session.table(batches_table).where(F.col("batch_id") <= batch_id) \
            .agg(F.sum("rows")).first()[0]
        if table_exists(session, ledger_table) and \
                session.table(ledger_table).where(F.col("Total_Rows") == running).limit(1).count():
            return
        append_table(session.range(1).select(F.lit(running).cast("bigint").alias("Total_Rows"),
                                           run_ts_literal(batch_ts).alias("Timestamp")),
                     ledger_table)

    _run(rows.writeStream.foreachBatch(export), checkpoint_dir)


def exported_rows(spark: SparkSession, exports_dir: str, schema: StructType) -> DataFrame:
    """Every row the extract stream has exported, read back from its folders."""
    return read_csv(spark, f"{exports_dir.rstrip('/')}/batch_*", schema)
