"""Edge cases on small made-up inputs, with their expected results."""

import datetime as dt

from pyspark.sql import functions as F

from landfall.functions.timestamps import compact_stamp
from landfall.plans import docks, passengers
from landfall.session import new_database

UTC = dt.timezone.utc
LANDED = dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=UTC)


def _lines(spark, files):
    rows = [(name, i + 1, line, LANDED) for name, lines in files.items()
            for i, line in enumerate(lines)]
    return spark.createDataFrame(
        rows, "file_name STRING, line_no BIGINT, line STRING, landed_at TIMESTAMP")


# Made-up passenger files for the test: one dirty file and one header-only.
DIRTY = ["pclass,Sex,TotalPassengers", "1,female,94", "2,male,108,extra", "3,,7", "3,male", "",
         "x,female,4", "1,male,", '2,"male,adult",3']
FILES = {"dirty.csv": DIRTY, "empty.csv": ["pclass,Sex,TotalPassengers"]}


def test_dirty_file_counts(spark):
    counts = {r.file_name: (r.success, r.error, r.total)
              for r in passengers.audit_counts(_lines(spark, FILES)).collect()}
    assert counts == {"dirty.csv": (3, 5, 8), "empty.csv": (0, 0, 0)}


def test_counts_do_not_depend_on_partitioning(spark):
    lines = _lines(spark, FILES)
    base = sorted(passengers.audit_counts(lines).collect())
    for n in (1, 3, 7):
        assert sorted(passengers.audit_counts(lines.repartition(n)).collect()) == base
    doubled = lines.unionByName(lines)
    assert sorted(passengers.audit_counts(doubled).collect()) == base


def test_parsed_rows_and_reasons(spark):
    lines = _lines(spark, FILES)
    rows = sorted((r.line_no, r.pclass, r.Sex, r.TotalPassengers)
                  for r in passengers.rows_parsed(lines).collect())
    assert rows == [(2, 1, "female", 94), (3, 2, "male", 108), (4, 3, "", 7)]
    reasons = sorted((r.line_no, r.reason) for r in passengers.rejects(lines).collect())
    assert reasons == [(5, "too_few_fields"), (6, "too_few_fields"), (7, "bad_integer"),
                       (8, "bad_integer"), (9, "bad_integer")]


def test_integer_edges(spark):
    # Made-up lines for the test: signs, padding, leading zeros, overflow.
    lines = _lines(spark, {"f.csv": [
        "h", "+1,a,-5", " 2\t,b, 007 ", "9223372036854775807,c,1", "9223372036854775808,d,1",
        "1.0,e,1", "3,f,1\r", "4,g,1\r\r"]})
    got = {r.line_no: (r.pclass, r.TotalPassengers) for r in passengers.rows_parsed(lines).collect()}
    assert got == {2: (1, -5), 3: (2, 7), 4: (9223372036854775807, 1), 7: (3, 1)}
    texts = {r.line_no: r.line for r in passengers.rejects(lines).collect()}
    assert texts == {5: "9223372036854775808,d,1", 6: "1.0,e,1", 8: "4,g,1\r"}


def test_allow_list_flags_keep_every_line(spark):
    lines = _lines(spark, {"p.csv": ["h", "1,a,1,Portmere", "1,a,1,saltwick", "1,a,1, PORTMERE",
                                     "1,a,1", "1,a,1,ELSEWHERE,x"]})
    flags = sorted((r.line_no, r.port, r.ok) for r in passengers.port_flags(lines).collect())
    assert flags == [(2, "Portmere", True), (3, "saltwick", True), (4, " PORTMERE", False),
                     (5, None, False), (6, "ELSEWHERE", False)]
    counts = [tuple(r) for r in passengers.port_rule_counts(lines).collect()]
    assert counts == [("p.csv", 2, 3, 5)]


def test_month_sums_with_nulls(spark):
    rows = [(1, 5), (1, 7), (2, 3), (2, None), (3, None), (None, 4)]
    df = spark.createDataFrame(rows, "data_file_month BIGINT, total_council_district BIGINT")
    got = {r.Month: r.Total_number_of_docks for r in docks.month_totals(df).collect()}
    assert got == {1: 12, 2: 3, 3: None, None: 4}
    db = new_database(spark, "t_summary")
    key = repr
    first = sorted(docks.monthly_summary(df, f"{db}.m").collect(), key=key)
    assert sorted(docks.monthly_summary(df, f"{db}.m").collect(), key=key) == first
    assert len(first) == 4


def test_stamped_name_strips_the_true_suffix(spark):
    df = spark.createDataFrame([("docs.csv", LANDED)], "f STRING, ts TIMESTAMP")
    name = df.select(F.concat(F.regexp_replace("f", r"\.csv$", ""), F.lit("_"),
                              compact_stamp(F.col("ts")), F.lit(".csv"))).first()[0]
    assert name == "docs_20240102_030405.csv"
