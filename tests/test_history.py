"""Reports over time on small made-up tables, with answers worked out by hand."""

import datetime as dt

from landfall.operators.in_force import totals_in_force
from landfall.plans import contacts, docks, passengers, staffing
from landfall.session import new_database

UTC = dt.timezone.utc


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _docks(spark, rows):
    # Made-up records: station, year, month, status, docks; later rows are newer.
    return spark.createDataFrame(
        [(i, *row, dt.datetime(2024, 1, 1, tzinfo=UTC)) for i, row in enumerate(rows)],
        "snapshot_id BIGINT, station_id BIGINT, data_file_year BIGINT, data_file_month BIGINT,"
        "status STRING, number_of_docks BIGINT, modified_at TIMESTAMP")


RECORDS = [(1, 2023, 12, "Active", 10), (1, 2024, 1, " active ", 10), (1, 2024, 3, "active", 10),
           (2, 2024, 1, None, 5), (2, 2024, 3, "closed", 5), (2, 2024, 3, "", 6), (3, 2024, 13, "x", 9)]


def test_station_counts_once_and_carries_over(spark):
    assert _rows(docks.capacity_by_month(_docks(spark, RECORDS))) == sorted([
        (2023, 12, "active", 1, 10), (2024, 1, "active", 1, 10), (2024, 1, None, 1, 5),
        (2024, 3, "active", 1, 10), (2024, 3, None, 1, 6)], key=repr)


def test_status_stretches_end_at_gaps(spark):
    assert _rows(docks.station_status_history(_docks(spark, RECORDS))) == sorted([
        (1, 2023, 12, 2024, 1, 2, "active", 10), (1, 2024, 3, 2024, 3, 1, "active", 10),
        (2, 2024, 1, 2024, 1, 1, None, 5), (2, 2024, 3, 2024, 3, 1, None, 6)], key=repr)


def test_totals_in_force_of_null_measures_and_no_rows(spark):
    schema = "id BIGINT, t BIGINT, g STRING, v BIGINT"
    records = spark.createDataFrame([(1, 1, "a", None), (2, 2, "a", 4), (2, 5, "b", 7)], schema)
    def totals(df):
        return _rows(totals_in_force(df, ["id"], "t", ["g"], ["v"], "n"))
    assert totals(records) == [("a", 1, 1, None), ("a", 2, 2, 4), ("a", 5, 1, None), ("b", 5, 1, 7)]
    assert totals(records.limit(0)) == []


def test_later_submissions_leave_earlier_totals_alone(spark):
    week = dt.date(2024, 1, 1)
    reports = spark.createDataFrame(
        [(1, 7, week, dt.datetime(2024, 1, 31, 23, 59, tzinfo=UTC), 10, 1, None),
         (2, 7, week, dt.datetime(2024, 2, 1, tzinfo=UTC), 20, 2, None),
         (3, 8, dt.date(2024, 1, 15), dt.datetime(2024, 4, 2, tzinfo=UTC), 5, 3, 1)],
        "report_id BIGINT, facility_id BIGINT, report_date DATE, reported_at TIMESTAMP,"
        "staff_total BIGINT, nurses BIGINT, physicians BIGINT")
    assert _rows(staffing.totals_as_known(reports)) == sorted([
        (dt.date(2024, 2, 1), week, 1, 10, 1, None), (dt.date(2024, 3, 1), week, 1, 20, 2, None),
        (dt.date(2024, 5, 1), week, 1, 20, 2, None),
        (dt.date(2024, 5, 1), dt.date(2024, 1, 15), 1, 5, 3, 1)], key=repr)
    assert _rows(staffing.missing_weeks(reports)) == []


def test_email_changes_against_the_previous_fetch(spark):
    # Made-up pages; the second fetch is unreadable, so the third has nothing to compare with.
    def page(*people):
        return '{"records": [%s]}' % ", ".join('{"Id": "%s", "Email": %s}' % p for p in people)
    bodies = [(1, page(("a", '"x@one.example"'), ("b", "null"))),
              (2, page(("a", '" X@ONE.example"'), ("b", '"b@two.example"'))), (3, "{"),
              (4, page(("a", '"new@one.example"')))]
    pages = spark.createDataFrame(
        [(run, run, 1, dt.datetime(2024, 1, run, tzinfo=UTC), body) for run, body in bodies],
        "page_id BIGINT, run_id BIGINT, page_no BIGINT, fetched_at TIMESTAMP, body STRING")
    assert _rows(contacts.email_changes(pages)) == [(2, "b", None, "two.example")]


def test_catchup_ingests_missed_deliveries_once(spark):
    def day(n):
        return dt.datetime(2024, 1, n, tzinfo=UTC)
    # Made-up files: one audited before its second delivery, one never, one landing later.
    landed = [("a.csv", day(1)), ("a.csv", day(5)), ("b.csv", day(2)), ("c.csv", day(20))]
    lines = spark.createDataFrame(
        [(name, n, text, at) for name, at in landed for n, text in [(1, "h"), (2, "1,f,2"), (3, "x")]],
        "file_name STRING, line_no BIGINT, line STRING, landed_at TIMESTAMP")
    db = new_database(spark, "t_catchup")
    spark.createDataFrame([("a.csv", 1, 1, 2, day(3)), ("b.csv", 1, 1, 2, None)],
                          passengers.AUDIT_SCHEMA).write.saveAsTable(f"{db}.audit")
    tables = [f"{db}.passengers", f"{db}.rejects", f"{db}.audit"]
    first = _rows(passengers.catchup_ingest(lines, *tables, day(10)).drop("timestamp"))
    assert first == [("a.csv", 1, 1, 1, 2), ("b.csv", 1, 1, 1, 2)]
    assert _rows(passengers.catchup_ingest(lines, *tables, day(11))) == []
    assert spark.table(tables[0]).count() == 2
