"""Contact fetches from a paged API: validation, snapshots, history and reports.

``contact_pages`` holds the raw JSON pages of full fetches: ``page_id``,
``run_id`` (larger is later), ``page_no``, ``fetched_at`` and ``body``.  Each
fetch returns every current contact over its pages.  A page whose body is not
a JSON object with a ``records`` array is unparseable: it is quarantined and
contributes no records.

Within one run, a contact's record is the one on the largest ``page_id``,
last in that page's array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.json_pages import CONTACT_FIELDS, explode_records, validate_pages
from landfall.functions.labels import email_domain, normalized_email
from landfall.functions.text import trim_whitespace
from landfall.operators.components import connected_components
from landfall.operators.latest import latest_per_key
from landfall.session import new_database
from landfall.sinks.changes import take_changes
from landfall.sinks.keyed import KeyedTable
from landfall.sinks.tables import append_table, replace_table
from landfall.sources.tables import read_table

VALUE_FIELDS = ["Name", "Email", "Level__c", "Title"]
PAGE_COLUMNS = ["page_id", "run_id", "page_no", "fetched_at"]
# Relative standard deviation of the distinct-email sketches.
DISTINCT_RSD = 0.01


# --------------------------------------------------------------------------
# Pages and records
# --------------------------------------------------------------------------

def page_validation(pages: DataFrame) -> DataFrame:
    """One row per page: valid, record count, done flag and reported total."""
    return validate_pages(pages).select("page_id", "run_id", "valid", "records", "done",
                                        "total_size")


def quarantine_pages(pages: DataFrame, quarantine_table: str) -> int:
    """Append the unparseable pages, whole, to ``quarantine_table``."""
    bad = validate_pages(pages).where(~F.col("valid")).select(*pages.columns)
    return append_table(bad, quarantine_table)


def records(pages: DataFrame) -> DataFrame:
    """One row per record of every valid page, with its page and position."""
    return explode_records(pages, keep=[c for c in PAGE_COLUMNS if c in pages.columns])


def latest_run(pages: DataFrame) -> DataFrame:
    """Pages of the largest run_id (a scalar subquery; nothing is collected)."""
    newest = pages.select(F.max("run_id")).scalar()
    return pages.where(F.col("run_id") == newest)


def record_per_run(recs: DataFrame) -> DataFrame:
    """Each contact's record per run: largest page_id, last in its array."""
    return latest_per_key(recs, ["run_id", "Id"], ["page_id", "pos"], VALUE_FIELDS)


def _value_key() -> F.Column:
    return F.struct(*[F.col(c) for c in VALUE_FIELDS])


# --------------------------------------------------------------------------
# Reports on the latest fetch
# --------------------------------------------------------------------------

def level_counts(pages: DataFrame) -> DataFrame:
    recs = records(latest_run(pages))
    return recs.groupBy("Level__c").agg(F.countDistinct("Id").alias("contacts"))


def email_domains(pages: DataFrame) -> DataFrame:
    recs = records(latest_run(pages)).withColumn("email", normalized_email(F.col("Email")))
    with_domain = recs.withColumn("domain", email_domain(F.col("email"))) \
        .where(F.col("domain").isNotNull())
    return with_domain.groupBy("domain").agg(F.countDistinct("Id").alias("contacts"),
                                             F.countDistinct("email").alias("emails"))


def missing_email(pages: DataFrame) -> DataFrame:
    """Contacts of the latest fetch none of whose records has a usable email."""
    recs = records(latest_run(pages))
    usable = F.coalesce(trim_whitespace(F.col("Email")) != "", F.lit(False))
    per_id = recs.groupBy("Id").agg(
        F.max(usable).alias("_usable"),
        F.max_by("Name", F.struct("page_id", "pos")).alias("Name"))
    return per_id.where(~F.col("_usable")).select("Id", "Name")


def shared_emails(pages: DataFrame) -> DataFrame:
    """Emails held by two or more contacts of the latest fetch, with their Ids."""
    recs = records(latest_run(pages)).withColumn("email", normalized_email(F.col("Email")))
    per_email = recs.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.countDistinct("Id").alias("contacts"),
        F.sort_array(F.collect_set("Id")).alias("ids"))
    return per_email.where(F.col("contacts") >= 2)


def snapshot(pages: DataFrame, target: str, quarantine_table: str | None = None) -> DataFrame:
    """Replace ``target`` with the distinct records of the latest fetch.

    Unparseable pages of that fetch go to ``quarantine_table`` when given.  The
    replacement is staged, so a failed run keeps the previous rows.
    """
    newest = latest_run(pages)
    if quarantine_table:
        quarantine_pages(newest, quarantine_table)
    rows = records(newest).select(*CONTACT_FIELDS).distinct()
    replace_table(rows, target)
    return pages.sparkSession.table(target)


def api_snapshot(spark: SparkSession, fetcher: str, pages: int | None, target: str,
                 params: dict | None = None, quarantine_table: str | None = None) -> DataFrame:
    """Fetch every page of one API query in parallel and snapshot its records.

    ``fetcher`` names the page-fetch function (``module:function``) that the
    executors call for every page; ``pages`` may be None; see ``landfall.sources.paged_api``.
    """
    from landfall.sources.paged_api import read_pages

    fetched = read_pages(spark, fetcher, pages, params).select(
        F.col("page_no").alias("page_id"), F.lit(1).cast("bigint").alias("run_id"),
        "page_no", "fetched_at", "body")
    return snapshot(fetched, target, quarantine_table)


# --------------------------------------------------------------------------
# Reports across fetches
# --------------------------------------------------------------------------

def run_completeness(pages: DataFrame) -> DataFrame:
    checked = validate_pages(pages)
    per_run = checked.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(~F.col("valid")).alias("bad_pages"),
        F.sum(F.when(F.col("valid"), F.col("records"))).alias("records"),
        F.max(F.when(F.col("valid"), F.col("total_size"))).alias("total_size"),
        F.max(F.when(F.col("valid"), F.col("done"))).alias("_any_done"))
    complete = ((F.col("bad_pages") == 0) & F.coalesce(F.col("_any_done"), F.lit(False))
                & F.coalesce(F.col("records") == F.col("total_size"), F.lit(False)))
    return per_run.select("run_id", "pages", "bad_pages",
                          F.coalesce("records", F.lit(0).cast("bigint")).alias("records"),
                          "total_size", complete.alias("complete"))


def page_gaps(pages: DataFrame) -> DataFrame:
    """Per fetch: pages held, the highest page number, and how many are missing.

    Page numbers of a complete fetch run 1..n; ``missing_pages`` counts the
    numbers in 1..max that no page of the run carries.
    """
    per_run = pages.groupBy("run_id").agg(
        F.countDistinct("page_no").alias("pages"),
        F.max("page_no").alias("max_page_no"),
        F.count_if(F.col("page_no") < 1).alias("_below_one"))
    return per_run.select(
        "run_id", "pages", "max_page_no",
        (F.col("max_page_no") - (F.col("pages") - F.col("_below_one"))).alias("missing_pages"))


def _runs_with_previous(pages: DataFrame) -> DataFrame:
    # One row per fetch run; the run list is small (one row per fetch), so
    # ordering it in one partition is cheap.
    runs = pages.select("run_id").distinct()
    return runs.withColumn("prev_run_id", F.lag("run_id").over(Window.orderBy("run_id")))


def _with_run(recs: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the columns of ``runs``, one row per fetch, to the records of each fetch.

    Pages are small in storage next to the records in them, so the run list is
    named as the side to send to every task; the records stay where they are.
    """
    return recs.join(F.broadcast(runs), "run_id")


def churn_per_run(pages: DataFrame) -> DataFrame:
    """Contacts added, removed and changed by each fetch against the one before."""
    current = record_per_run(records(pages)).select("run_id", "Id", _value_key().alias("v"))
    runs = _runs_with_previous(pages)
    # Re-key each run's records to the run after it.
    following = runs.where(F.col("prev_run_id").isNotNull()).select(
        F.col("prev_run_id").alias("run_id"), F.col("run_id").alias("next_run_id"))
    shifted = _with_run(current, following).select(
        F.col("next_run_id").alias("run_id"), "Id", F.col("v").alias("prev_v"))
    both = current.join(shifted, ["run_id", "Id"], "full_outer")
    counts = both.groupBy("run_id").agg(
        F.count_if(F.col("v").isNotNull()).alias("contacts"),
        F.count_if(F.col("v").isNotNull() & F.col("prev_v").isNull()).alias("added"),
        F.count_if(F.col("v").isNull() & F.col("prev_v").isNotNull()).alias("removed"),
        F.count_if(F.col("v").isNotNull() & F.col("prev_v").isNotNull()
                   & ~F.col("v").eqNullSafe(F.col("prev_v"))).alias("changed"))
    zero = F.lit(0).cast("bigint")
    return runs.select("run_id").join(counts, "run_id", "left").select(
        "run_id", *[F.coalesce(c, zero).alias(c)
                    for c in ["contacts", "added", "removed", "changed"]])


def current_state(pages: DataFrame) -> DataFrame:
    """One row per contact ever seen: its newest record and a deleted flag.

    The record comes from the largest run holding the Id (then largest
    page_id, last in array); ``deleted`` is true when the Id is absent from
    the table's largest run.
    """
    recs = records(pages)
    newest = latest_per_key(recs, ["Id"], ["run_id", "page_id", "pos"],
                            [*VALUE_FIELDS, "run_id"])
    top = pages.select(F.max("run_id")).scalar()
    return newest.select("Id", *VALUE_FIELDS, F.col("run_id").alias("last_run_id"),
                         (F.col("run_id") != top).alias("deleted"))


def merge_fetch(target: KeyedTable, run_records: DataFrame, run_id: int) -> None:
    """Merge one full fetch into a current-state table keyed by Id.

    New Ids are inserted, stored ones take the fetch's record, and Ids missing
    from the fetch are flagged deleted.  Only rows last seen in an earlier fetch
    change, so merging a fetch again, or an older one late, changes nothing.
    """
    incoming = latest_per_key(run_records, ["Id"], ["page_id", "pos"], VALUE_FIELDS) \
        .withColumn("last_run_id", F.lit(run_id).cast("bigint")).withColumn("deleted", F.lit(False))
    if target.exists():
        same_id = F.col("s.Id").eqNullSafe(F.col("i.Id"))
        stored = target.read()
        newer = stored.where(F.col("last_run_id") >= run_id)
        missing = stored.where((F.col("last_run_id") < run_id) & ~F.col("deleted")).alias("s") \
            .join(incoming.alias("i"), same_id, "left_anti").withColumn("deleted", F.lit(True))
        incoming = incoming.alias("i").join(newer.alias("s"), same_id, "left_anti").unionByName(missing)
    target.upsert(incoming)


def merge_fetches(pages: DataFrame, target: KeyedTable) -> DataFrame:
    """Merge all fetches of ``pages`` into ``target``, the oldest first."""
    # One number per fetch.
    for (run_id,) in pages.select("run_id").distinct().orderBy("run_id").collect():
        merge_fetch(target, records(pages.where(F.col("run_id") == run_id)), run_id)
    return target.read()


def history_versions(pages: DataFrame) -> DataFrame:
    """One row per stretch of consecutive fetches in which a contact was unchanged."""
    per_run = record_per_run(records(pages))
    # Position of each run among all runs of the table (small: one row per run).
    run_index = pages.select("run_id").distinct() \
        .withColumn("run_index", F.row_number().over(Window.orderBy("run_id")))
    top = pages.select(F.max("run_id")).scalar()
    indexed = _with_run(per_run, run_index).withColumn("v", _value_key())
    # A contact has at most one row per run, so each window holds at most
    # as many rows as there are runs.
    by_id = Window.partitionBy("Id").orderBy("run_index")
    starts = indexed.withColumn(
        "_new", F.when((F.lag("run_index").over(by_id) == F.col("run_index") - 1)
                       & F.lag("v").over(by_id).eqNullSafe(F.col("v")), 0).otherwise(1))
    islands = starts.withColumn("_version", F.sum("_new").over(
        by_id.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    versions = islands.groupBy("Id", "_version").agg(
        F.first("v").alias("v"),
        F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"))
    return versions.select("Id", *[F.col("v")[c].alias(c) for c in VALUE_FIELDS],
                           "first_run_id", "last_run_id",
                           (F.col("last_run_id") == top).alias("is_current"))


def distinct_emails_approx(pages: DataFrame) -> DataFrame:
    """Estimated distinct emails per domain across all fetches (HyperLogLog++)."""
    emails = records(pages).select(normalized_email(F.col("Email")).alias("email"))
    with_domain = emails.withColumn("domain", email_domain(F.col("email"))) \
        .where(F.col("domain").isNotNull())
    return with_domain.groupBy("domain").agg(
        F.approx_count_distinct("email", DISTINCT_RSD).alias("approx_emails"))


def identity_clusters(pages: DataFrame) -> DataFrame:
    """Contact Ids linked, transitively, by ever sharing an email address.

    Each email links its Ids to the smallest of them (a star, so no pairs
    are enumerated), then connected components close the links.  Ids with no
    link are clusters of one.
    """
    recs = records(pages).select("Id", normalized_email(F.col("Email")).alias("email"))
    ids = recs.where(F.col("Id").isNotNull()).select("Id").distinct()
    pairs = recs.where(F.col("Id").isNotNull() & F.col("email").isNotNull()).distinct()
    anchors = pairs.groupBy("email").agg(F.min("Id").alias("anchor"))
    links = pairs.join(anchors, "email").select(F.col("Id").alias("src"),
                                                F.col("anchor").alias("dst"))
    components = connected_components(links)
    labelled = ids.join(components, ids["Id"] == components["node"], "left") \
        .select("Id", F.coalesce("component", "Id").alias("cluster_id"))
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "cluster_id").select("Id", "cluster_id", "cluster_size")


def email_changes(pages: DataFrame) -> DataFrame:
    """Contacts whose email differs from the previous fetch, with both domains.

    Gaining or losing an address is a change; case and outer spaces are not.
    """
    recs = records(pages).where(F.col("Id").isNotNull())
    emails = recs.select("run_id", "Id", "page_id", "pos", normalized_email(F.col("Email")).alias("email"))
    current = latest_per_key(emails, ["run_id", "Id"], ["page_id", "pos"], ["email"])
    # The run list has one row per fetch.
    following = _runs_with_previous(pages).where(F.col("prev_run_id").isNotNull()).select(
        F.col("run_id").alias("next_run_id"), F.col("prev_run_id").alias("run_id"))
    before = _with_run(current, following).select(
        F.col("next_run_id").alias("run_id"), "Id", F.col("email").alias("old_email"))
    return (current.join(before, ["run_id", "Id"])
            .where(~F.col("email").eqNullSafe(F.col("old_email")))
            .select("run_id", "Id", email_domain(F.col("old_email")).alias("old_domain"),
                    email_domain(F.col("email")).alias("new_domain")))


# --------------------------------------------------------------------------
# Queries over a folder of tables
# --------------------------------------------------------------------------

def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "contact_pages")


def contact_page_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every page; unparseable pages are quarantined in a new table."""
    pages = _pages(spark, tables_dir)
    db = new_database(spark, "contact_pages")
    quarantine_pages(pages, f"{db}.quarantined_pages")
    return page_validation(pages)


def contact_run_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_completeness(_pages(spark, tables_dir))


def contact_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return level_counts(_pages(spark, tables_dir))


def contact_email_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return email_domains(_pages(spark, tables_dir))


def contacts_missing_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_email(_pages(spark, tables_dir))


def contact_shared_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_emails(_pages(spark, tables_dir))


def contact_churn_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_per_run(_pages(spark, tables_dir))


def contact_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every fetch into a new current-state table, and read it."""
    db = new_database(spark, "contact_state")
    return merge_fetches(_pages(spark, tables_dir), KeyedTable(spark, f"{db}.contacts", ["Id"]))


def contact_history_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_versions(_pages(spark, tables_dir))


def contact_distinct_emails_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_emails_approx(_pages(spark, tables_dir))


def contact_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity_clusters(_pages(spark, tables_dir))


def contact_api_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot the latest fetch into a new contacts table and read it back."""
    db = new_database(spark, "contact_snapshot")
    return snapshot(_pages(spark, tables_dir), f"{db}.contacts", f"{db}.quarantined_pages")


def contact_page_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_gaps(_pages(spark, tables_dir))


def contact_email_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return email_changes(_pages(spark, tables_dir))


def contact_table_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the last fetch changed in a copy of the contacts of the one before."""
    pages = _pages(spark, tables_dir)
    copy = KeyedTable(spark, f"{new_database(spark, 'contact_copy')}.contacts", ["Id"])
    changes = None
    for (run_id,) in reversed(pages.select("run_id").distinct().orderBy(F.desc("run_id")).take(2)):
        current = record_per_run(records(pages.where(F.col("run_id") == run_id)))
        changes = take_changes(current.select(*CONTACT_FIELDS), copy)
    return changes
