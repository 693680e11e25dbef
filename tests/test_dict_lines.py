import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.session import new_database
from landfall.sources import dict_lines
from landfall.sources.dict_lines import dict_line, recover_table

SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in [
    ("id", T.LongType()), ("width", T.DoubleType()), ("ok", T.BooleanType()),
    ("name", T.StringType()), ("at", T.TimestampType())]])


def test_records_come_back_and_other_lines_are_kept_apart(spark, scratch):
    # Made-up texts with everything that could be taken for the format itself.
    names = [None, "", " x ", "it's", 'say "None"', "a, 'b': {c}", "back\\slash\n\r\ttab", "é日本\x00\x85💡"]
    at = dt.datetime(2024, 5, 6, 7, 8, 9, 123456, tzinfo=dt.timezone.utc)
    records = [{"id": i if i else 2**62, "width": (None, 0.1 + 0.2, 5e-324)[i % 3], "ok": (None, True)[i % 2],
                "name": name, "at": at if i % 2 else None} for i, name in enumerate(names)]
    bad = ["", "{'id': 1", "{'id': 1}", "print('x')", "[1]", dict_line(records[1]).replace("'id': 1", "'id': '1'")]
    lines = [dict_line(dict(reversed(r.items()))) for r in records] + bad
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{scratch}/old.csv")
    db = new_database(spark, "dict_lines_test")
    got = recover_table(spark, f"{scratch}/old.csv", SCHEMA, f"{db}.rows", f"{db}.bad")
    assert got.schema == SCHEMA
    shown = got.withColumn("at", F.unix_micros("at")).collect()
    want = [(r["id"], r["width"], r["ok"], r["name"], r["at"] and int(at.timestamp()) * 10**6 + 123456)
            for r in records]
    assert sorted(map(tuple, shown), key=str) == sorted(want, key=str)
    assert sorted(r["line"] for r in spark.table(f"{db}.bad").collect()) == sorted(bad)


def test_each_line_is_parsed_once(spark, scratch, monkeypatch):
    # Made-up lines for the test: nulls, a repeated record and one that is cut off.
    record = dict.fromkeys(SCHEMA.names)
    lines = [dict_line(record), dict_line(record | {"id": 1}), dict_line(record | {"id": 1}), "{'id': 2"]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{scratch}/old.csv")
    parsed, read = spark.sparkContext.accumulator(0), dict_lines.read_dict_lines

    @F.udf("boolean")
    def count(_):
        parsed.add(1)
        return True

    monkeypatch.setattr(dict_lines, "read_dict_lines",
                        lambda *args: read(*args).where(count.asNondeterministic()("bad_line")))
    db = new_database(spark, "dict_lines_once")
    got = recover_table(spark, f"{scratch}/old.csv", SCHEMA, f"{db}.rows", f"{db}.bad")
    assert sorted(r["id"] or 0 for r in got.collect()) == [0, 1, 1]
    assert [r["line"] for r in spark.table(f"{db}.bad").collect()] == ["{'id': 2"]
    assert parsed.value == len(lines)
