"""Passenger reports read few columns, and sums and rules come out as worked by hand."""

import datetime as dt

from landfall.plans import passengers
from landfall.session import new_database

LINES = "file_name STRING, line_no BIGINT, line STRING, landed_at TIMESTAMP"
DAY = dt.datetime(2024, 1, 2)


def made_up_lines(spark, texts, name="pax_1.csv"):
    """One delivery of made-up lines below a header."""
    rows = [(name, i + 1, text, DAY) for i, text in enumerate(["pclass,Sex,TotalPassengers", *texts])]
    return spark.createDataFrame(rows, LINES)


def test_sum_fits_although_a_partial_sum_does_not(spark):
    lines = made_up_lines(spark, ["1,f,9223372036854775807", "1,f,5", "1,f,-100"]).repartition(3)
    row = passengers.totals_by_class_sex(lines).first()
    assert (row["lines"], row["passengers"]) == (3, 9223372036854775712)


def test_lines_that_fail_only_the_rule_load_but_count_as_errors(spark):
    lines = made_up_lines(spark, ["1,f,1,portmere", "2,m,2,other", "3,f,3", "x"])
    db = new_database(spark, "t_rule")
    row = passengers.audited_ingest(lines, f"{db}.pax", f"{db}.bad", f"{db}.audit",
                                    accept=passengers.port_ok(passengers.F.col("port"))).first()
    assert (row["success"], row["error"], row["total"]) == (1, 3, 4)
    assert sorted(r["pclass"] for r in spark.table(f"{db}.pax").collect()) == [1, 2, 3]
    assert spark.table(f"{db}.bad").count() == 1


def test_line_numbers_are_counted_without_a_row_for_each(spark):
    # Made-up lines for the test: 1 to 1000, each twice, and a file with a header only.
    lines = spark.range(2000).selectExpr(
        "'a.csv' AS file_name", "timestamp'2024-01-01' AS landed_at", "id div 2 + 1 AS line_no", "'h' AS line") \
        .unionAll(spark.sql("SELECT 'b.csv', timestamp'2024-01-01', 1L, 'h'"))
    assert passengers._line_blocks(lines).count() == 17
    summary = {r.file_name: tuple(r)[2:] for r in passengers.delivery_summary(lines).collect()}
    assert summary == {"a.csv": (1000, 999, 1, 1000, "h"), "b.csv": (1, 0, 1, 1, "h")}
    audit = spark.createDataFrame([], "file_name string")
    found = {tuple(r) for r in passengers.files_without_audit(lines, audit).collect()}
    assert found == {("a.csv", 1, 999), ("b.csv", 1, 0)}
