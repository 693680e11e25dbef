import pytest
from pyspark.sql import functions as F

from landfall.session import new_database
from landfall.sinks.evolving import append_evolving


def test_columns_and_fields_come_and_go(spark):
    table = f"{new_database(spark, 'evolving_test')}.t"
    waves = [("a long, b string", [(1, "x")]),
             ("s struct<p: string, q: long>, a long", [((None, 2), 2), (None, 3), (("p", None), 4)]),
             ("a long, s struct<r: array<struct<m: long>>, p: string>, b string", [(5, ([(1,)], "p"), None)]),
             ("a long, s struct<r: array<struct<n: string, m: long>>>", [(6, ([("n", None)],)), (7, None)]),
             ("c double, a long", [])]
    for schema, rows in waves:
        append_evolving(spark.createDataFrame(rows, schema), table)
    got = {r["a"]: r.asDict(recursive=True) for r in spark.table(table).collect()}
    assert spark.table(table).columns == ["a", "b", "s", "c"]
    assert {a: (r["b"], r["c"]) for a, r in got.items()} == {a: ("x" if a == 1 else None, None) for a in range(1, 8)}
    assert {a: r["s"] for a, r in got.items()} == {
        1: None, 2: {"p": None, "q": 2, "r": None}, 3: None, 4: {"p": "p", "q": None, "r": None},
        5: {"p": "p", "q": None, "r": [{"m": 1, "n": None}]},
        6: {"p": None, "q": None, "r": [{"m": None, "n": "n"}]}, 7: None}


def test_a_changed_type_or_a_failed_write_keeps_the_rows(spark):
    db = new_database(spark, "evolving_test")
    append_evolving(spark.range(3), f"{db}.t")
    with pytest.raises(ValueError, match="id was bigint and is now string"):
        append_evolving(spark.range(3).select(F.col("id").cast("string")), f"{db}.t")
    with pytest.raises(Exception, match="made to fail"):
        append_evolving(spark.range(3).withColumn("x", F.raise_error(F.lit("made to fail")).cast("int")),
                        f"{db}.t")
    assert sorted(r["id"] for r in spark.table(f"{db}.t").collect()) == [0, 1, 2]
    spark.range(2).write.saveAsTable(f"{db}.other")
    append_evolving(spark.range(2), f"{db}.other")
    with pytest.raises(ValueError, match="cannot get new columns"):
        append_evolving(spark.range(2).withColumn("x", F.lit(1)), f"{db}.other")
    assert spark.table(f"{db}.other").count() == 4
