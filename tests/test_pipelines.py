"""Copy, export, load, replace and incremental extract, end to end."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from landfall.plans import pipelines
from landfall.session import new_database
from landfall.sinks.files import read_csv, write_csv, read_json_lines, write_json_lines
from landfall.sinks.tables import append_table, replace_table

UTC = dt.timezone.utc


def _keys(spark, folder, schema="k BIGINT, v STRING"):
    return sorted(r.k for r in read_csv(spark, folder, schema).collect())


def test_incremental_extract_sequence(spark, scratch):
    db = new_database(spark, "t_extract")
    ledger = f"{db}.ledger"
    out = os.path.join(scratch, "exports")

    def source(keys):
        return spark.createDataFrame([(k, f"v{k}") for k in keys], "k BIGINT, v STRING")

    first = pipelines.incremental_extract(source([10, 20, 30]), "k", ledger, out, "src",
                                          dt.datetime(2024, 1, 1, tzinfo=UTC))
    assert (first.offset, first.exported_rows, first.total_rows) == (0, 3, 3)
    assert _keys(spark, first.folder) == [10, 20, 30]

    same = pipelines.incremental_extract(source([10, 20, 30]), "k", ledger, out, "src",
                                         dt.datetime(2024, 1, 2, tzinfo=UTC))
    assert (same.offset, same.exported_rows, same.total_rows) == (3, 0, 3)

    # A failing export (the folder's parent is a file) leaves the ledger alone.
    blocker = os.path.join(scratch, "blocked")
    open(blocker, "w").close()
    with pytest.raises(Exception):
        pipelines.incremental_extract(source([10, 20, 30, 40, 50]), "k", ledger, blocker, "src",
                                      dt.datetime(2024, 1, 3, tzinfo=UTC))
    assert pipelines.read_offset(spark, ledger) == 3

    retry = pipelines.incremental_extract(source([10, 20, 30, 40, 50]), "k", ledger, out, "src",
                                          dt.datetime(2024, 1, 4, tzinfo=UTC))
    assert (retry.offset, retry.exported_rows, retry.total_rows) == (3, 2, 5)
    assert _keys(spark, retry.folder) == [40, 50]

    with pytest.raises(ValueError):
        pipelines.incremental_extract(source([10, 20]), "k", ledger, out, "src",
                                      dt.datetime(2024, 1, 5, tzinfo=UTC))
    assert pipelines.read_offset(spark, ledger) == 5


def test_kth_value_every_way(spark, monkeypatch):
    # Keys with gaps and a skewed spread, in scrambled order.
    keys = sorted({(k * 7919) % 100_003 * (1 + (k % 5 == 0) * 1000) for k in range(1, 3001)})
    src = spark.createDataFrame([(k,) for k in keys], "k BIGINT").repartition(6)
    want = {r: keys[r - 1] for r in (1, 2, 1500, len(keys) - 1, len(keys))}
    for error in (1e-3, 0.05):  # coarser quantiles need more passes
        monkeypatch.setattr(pipelines, "QUANTILE_ERROR", error)
        for rank, key in want.items():
            got = pipelines.kth_value(src, "k", rank, len(keys))
            assert got == key and isinstance(got, int)


def test_rows_after_with_ties_in_every_column(spark):
    rows = sorted({(k * 31 % 5, dt.datetime(2024, 1, 1 + k % 3), k * 17 % 11) for k in range(60)})
    source = spark.createDataFrame(rows, "a BIGINT, b TIMESTAMP, c BIGINT").repartition(4)
    for n in (0, 1, 7, 12, 29, len(rows) - 1, len(rows)):
        got = pipelines.rows_after(source, ["a", "b", "c"], n, len(rows)).collect()
        assert sorted(map(tuple, got)) == rows[n:]


def test_rows_after_marks_equals_a_full_search(spark):
    rows = sorted({(k * 31 % 40, k * 17 % 11) for k in range(300)})
    source = spark.createDataFrame(rows, "a BIGINT, b BIGINT").repartition(4)
    for marks in ([], [39], [100], [-1], [30, 30, 12, 35], list(range(0, 40, 3))):
        known = spark.createDataFrame([(m,) for m in marks], "mark BIGINT")
        for n in (1, 150, len(rows) - 9, len(rows) - 1):
            got = pipelines.rows_after_marks(source, ["a", "b"], n, len(rows), known).collect()
            assert sorted(map(tuple, got)) == rows[n:]


def test_extract_with_marks_reads_only_new_keys(spark, scratch, monkeypatch):
    db = new_database(spark, "t_marks")
    searched, search = [], pipelines.rows_after

    def rows_after(source, order_by, n, total):
        searched.append((n, total))
        return search(source, order_by, n, total)

    monkeypatch.setattr(pipelines, "rows_after", rows_after)

    def extract(keys):
        stamps = [(dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(minutes=k), k) for k in keys]
        source = spark.createDataFrame(stamps, "at TIMESTAMP, k BIGINT")
        result = pipelines.incremental_extract(source, ["at", "k"], f"{db}.ledger", scratch, "src",
                                               marks_table=f"{db}.marks")
        return _keys(spark, result.folder, "at TIMESTAMP, k BIGINT")

    assert extract(range(0, 2000, 2)) == list(range(0, 2000, 2))
    assert extract(range(0, 2200, 2)) == list(range(2000, 2200, 2))
    assert searched == [(0, 1000), (0, 100)]  # nothing but the new rows
    # Three keys arrive late: the last three of the old order count as new, as without marks.
    assert extract([*range(0, 2200, 2), 11, 13, 15]) == [2194, 2196, 2198]
    assert searched[-1][1] <= 10


def test_csv_round_trip_keeps_every_value(spark, scratch):
    # Made-up rows for the test: NULL and empty text, separators, quotes,
    # line breaks, non-ASCII, full-precision doubles and microseconds.
    rows = [(1, None, 0.1 + 0.2, dt.datetime(2024, 1, 1, 0, 0, 0, 123456, tzinfo=UTC)),
            (2, "", None, None),
            (3, 'a,b "q"\nline2\ttab é', 1e-300, dt.datetime(1999, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)),
            (4, "  padded  ", -0.0, dt.datetime(2024, 6, 1, 12, 0, 0, 1, tzinfo=UTC))]
    df = spark.createDataFrame(rows, "id BIGINT, s STRING, d DOUBLE, ts TIMESTAMP")
    folder = os.path.join(scratch, "csv")
    write_csv(df, folder)
    assert sorted(read_csv(spark, folder, df.schema).collect()) == sorted(df.collect())


def test_json_lines_round_trip_nested(spark, scratch):
    rows = [(1, ["a", None], {"city": None, "zip": "1"}, None),
            (2, [], None, "tab\there"), (3, None, {"city": "x", "zip": None}, "é")]
    df = spark.createDataFrame(rows, "id BIGINT, tags ARRAY<STRING>, addr STRUCT<city: STRING, zip: STRING>, note STRING")
    folder = os.path.join(scratch, "jsonl")
    write_json_lines(df, folder)
    assert sorted(read_json_lines(spark, folder, df.schema).collect()) == sorted(df.collect())
    text = "".join(open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.endswith(".json"))
    assert '"note":null' in text


def test_export_query_writes_a_new_stamped_folder_each_run(spark, scratch):
    df = spark.createDataFrame([(1, "x")], "k BIGINT, v STRING")
    first = pipelines.export_query(spark, "SELECT * FROM t", scratch, "t", {"t": df},
                                   dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=UTC))
    assert os.path.basename(first) == "t_20240102_030405"
    second = pipelines.export_query(spark, "SELECT * FROM t", scratch, "t", {"t": df},
                                    dt.datetime(2024, 1, 2, 3, 4, 6, tzinfo=UTC))
    assert second != first and _keys(spark, first) == [1]
    with pytest.raises(Exception):
        pipelines.export_query(spark, "SELECT * FROM t", scratch, "t", {"t": df},
                               dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=UTC))


def test_load_csv_appends_and_reports(spark, scratch):
    # Made-up file for the test.
    path = os.path.join(scratch, "states.csv")
    with open(path, "w") as handle:
        handle.write('name,post_abbr\nAlabama,AL\n"Washington, D.C.",DC\nNowhere,\n')
    db = new_database(spark, "t_load")
    first = pipelines.load_csv(spark, path, "name STRING, post_abbr STRING", f"{db}.states")
    assert (first.rows_loaded, first.table_rows) == (3, 3)
    second = pipelines.load_csv(spark, path, "name STRING, post_abbr STRING", f"{db}.states")
    assert (second.rows_loaded, second.table_rows) == (3, 6)
    rows = sorted(spark.table(f"{db}.states").distinct().collect())
    assert [tuple(r) for r in rows] == [("Alabama", "AL"), ("Nowhere", None),
                                        ("Washington, D.C.", "DC")]


def test_append_twice_doubles_and_replace_does_not(spark):
    db = new_database(spark, "t_sinks")
    df = spark.range(5).withColumnRenamed("id", "k")
    assert append_table(df, f"{db}.a") == 5
    assert append_table(df, f"{db}.a") == 5
    assert spark.table(f"{db}.a").count() == 10
    replace_table(df, f"{db}.r")
    replace_table(df, f"{db}.r")
    assert spark.table(f"{db}.r").count() == 5


def test_failed_replace_keeps_old_rows(spark):
    db = new_database(spark, "t_replace")
    replace_table(spark.range(3).withColumnRenamed("id", "k"), f"{db}.r")
    broken = spark.range(3).select(
        F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("k"))
    with pytest.raises(Exception):
        replace_table(broken, f"{db}.r")
    assert sorted(r.k for r in spark.table(f"{db}.r").collect()) == [0, 1, 2]


@pytest.mark.parametrize("column", ["k", "other"])
@pytest.mark.parametrize("step", ["SET LOCATION", "CREATE TABLE", "__retired", "__staging"])
def test_replace_that_fails_at_any_step_keeps_old_rows(spark, monkeypatch, step, column):
    db = new_database(spark, "t_steps")
    replace_table(spark.range(3).withColumnRenamed("id", "k"), f"{db}.r")
    run, failed = type(spark).sql, []

    def sql(self, query, *args, **kwargs):
        if step in query and not failed:
            failed.append(query)
            raise RuntimeError("made to fail")
        return run(self, query, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", sql)
    try:
        replace_table(spark.range(9).withColumnRenamed("id", column), f"{db}.r")
    except RuntimeError:
        assert sorted(r.k for r in spark.table(f"{db}.r").collect()) == [0, 1, 2]
    else:
        assert not failed
        assert spark.table(f"{db}.r").columns == [column]
        assert spark.table(f"{db}.r").count() == 9
        assert append_table(spark.range(1).withColumnRenamed("id", column), f"{db}.r") == 1
        assert spark.table(f"{db}.r").count() == 10
