"""Structured Streaming jobs on files landed by the test itself."""

import datetime as dt
import gzip
import os

from pyspark.sql import functions as F

from landfall.session import new_database
from landfall.plans import passengers
from landfall.sources import files as landed
from landfall.streaming import tables as table_streams

UTC = dt.timezone.utc


def _files(root):
    return sorted(os.path.join(r, f) for r, _, fs in os.walk(root) for f in fs
                  if not f.startswith("."))


# Made-up deliveries for the test: two landings of one name, a file with
# carriage returns, blank lines and bad fields, and a header-only file.
FIRST = dt.datetime(2024, 3, 1, 8, 0, 0, 123456, tzinfo=UTC)
SECOND = dt.datetime(2024, 3, 2, 9, 30, 0, 1, tzinfo=UTC)
DELIVERIES = [
    ("in/a/pax_20240301.csv", FIRST, ["pclass,Sex,TotalPassengers", "1,female,10", "2,male,20\r"]),
    ("in/a/pax_20240301.csv", SECOND, ["pclass,Sex,TotalPassengers", "1,female,10"]),
    ("in/b/pax_20240302.csv", FIRST, ["pclass,Sex,TotalPassengers\r", "", "3,,7", "x,y,1",
                                      "4,m,1\r\r", "5,f,2,port"]),
    ("in/c/pax_20240303.csv", SECOND, ["pclass,Sex,TotalPassengers"]),
]


def test_month_totals_stream_matches_batch(spark, scratch):
    # Made-up dock records for the test, landed in three waves.
    schema = "data_file_month BIGINT, total_council_district BIGINT"
    waves = [[(1, 5), (2, None)], [(1, 7), (None, 4)], [(2, 3), (3, None), (1, -2)]]
    landing = os.path.join(scratch, "landing")
    for i, rows in enumerate(waves):
        folder = os.path.join(landing, f"wave_{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)
        for name in os.listdir(folder):
            stamp = 1_700_000_000 + i
            os.utime(os.path.join(folder, name), (stamp, stamp))
    db = new_database(spark, "t_dock_stream")
    table_streams.stream_month_totals(spark, landing, spark.createDataFrame([], schema).schema,
                                      os.path.join(scratch, "ck"), f"{db}.totals", 1)
    got = {r.Month: r.Total_number_of_docks for r in spark.table(f"{db}.totals").collect()}
    assert got == {1: 10, 2: 3, 3: None, None: 4}
