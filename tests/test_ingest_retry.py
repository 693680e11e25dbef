"""An ingest that fails anywhere and is retried ends as after one clean run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from landfall.plans import passengers
from landfall.session import new_database

UTC = dt.timezone.utc
RUN_TS = dt.datetime(2024, 3, 1, tzinfo=UTC)
SCHEMA = "file_name STRING, line_no BIGINT, line STRING, landed_at TIMESTAMP"


def lines(spark, *files):
    """Files made up for the test: name, day of landing and data lines."""
    return spark.createDataFrame(
        [(name, n, line, dt.datetime(2024, 1, day)) for name, day, rows in files
         for n, line in enumerate(["header", *rows], 1)], SCHEMA)


def content(spark, db):
    def rows(table):
        frame = spark.table(f"{db}.{table}")
        return sorted(map(str, frame.drop("ingest_run").collect()))
    return [rows(t) for t in ("passengers", "rejects", "audit")]


class Stopped(Exception):
    pass


def fail_at(monkeypatch, step):
    """Let the ingest's ``step``-th write fail, halfway through if it can be halved."""
    calls = []

    def patched(write, half):
        def run(frame, *args):
            calls.append(args)
            if len(calls) == step:
                if half:
                    write(frame.limit(1), *args)
                raise Stopped
            return write(frame, *args)
        return run

    monkeypatch.setattr(passengers, "write_run_partition", patched(passengers.write_run_partition, True))
    monkeypatch.setattr(passengers, "append_table", patched(passengers.append_table, True))


def ingest(spark, db, landed):
    return passengers.audited_ingest_once(landed, f"{db}.passengers", f"{db}.rejects", f"{db}.audit",
                                          RUN_TS, ["file_name", *passengers.PASSENGER_COLUMNS])


def catch_up(spark, db, landed):
    return passengers.catchup_ingest(landed, f"{db}.passengers", f"{db}.rejects", f"{db}.audit", RUN_TS)


@pytest.mark.parametrize("job, steps", [(ingest, 4), (catch_up, 6)])
def test_retries_end_as_a_clean_run(spark, monkeypatch, job, steps):
    landed = lines(spark, ("a", 2, ["1,f,1", "x"]), ("b", 3, ["2,m,2"]), ("b", 5, ["2,m,3", "3,m"]), ("c", 4, []))

    def start():
        db = new_database(spark, "retry_test")
        spark.createDataFrame([("b", 1, 0, 1, dt.datetime(2024, 1, 4))], passengers.AUDIT_SCHEMA) \
            .write.saveAsTable(f"{db}.audit")
        return db

    clean = start()
    report = sorted(map(str, job(spark, clean, landed).collect()))
    want = content(spark, clean)
    for step in range(1, steps + 1):
        db = start()
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            fail_at(patch, step)
            job(spark, db, landed)
        for _ in range(2):
            assert sorted(map(str, job(spark, db, landed).collect())) == report
            assert content(spark, db) == want
