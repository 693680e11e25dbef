"""Text files that hold one Python dict per line, as some jobs print their records.

Such a line reads ``{'id': 7, 'width': None, 'name': ' Setosa'}``.  Commas, braces and
quotes inside a text belong to it, so the lines are read as Python literals, never
run as code.
"""

from __future__ import annotations

import ast
import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.sinks.tables import append_table

#: Python types that a column's values may have; other columns are written as text and cast.
PLAIN = {T.LongType(): (int,), T.DoubleType(): (float, int), T.BooleanType(): (bool,)}


def _record(line: str, kinds: dict[str, tuple]) -> list | None:
    """The line's values in the order of ``kinds``, or None if it is not a whole record."""
    try:
        found = ast.literal_eval(line)
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return None
    if not isinstance(found, dict) or found.keys() != kinds.keys():
        return None
    values = [found[name] for name in kinds]
    whole = all(value is None or type(value) in kind for value, kind in zip(values, kinds.values()))
    return values if whole else None


def read_dict_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every line of the files below ``path``: the columns of ``schema``, and ``bad_line``.

    ``bad_line`` is null, or the whole line if it does not hold exactly the schema's
    columns with values of their types; its columns are null then.  The order of a
    line's keys does not matter.  Whole numbers, doubles and booleans are written as
    such, any other column as text that casts to its type.
    """
    kinds = {f.name: PLAIN.get(f.dataType, (str,)) for f in schema.fields}
    raw = T.StructType([*[T.StructField(f.name, f.dataType if f.dataType in PLAIN else T.StringType())
                          for f in schema.fields], T.StructField("bad_line", T.StringType())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(raw)
        for batch in batches:
            lines = batch.column(0).to_pylist()
            rows = []
            for line in lines:
                record = _record(line, kinds)
                rows.append([*record, None] if record else [*[None] * len(kinds), line])
            columns = list(zip(*rows)) or [()] * len(arrow)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    text = spark.read.option("lineSep", "\n").text(path)
    parsed = text.mapInArrow(parse, raw)
    cast = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    return parsed.select(*cast, "bad_line")


def recover_table(spark: SparkSession, path: str, schema: T.StructType, target: str,
                  quarantine_table: str) -> DataFrame:
    """Append the records of dict lines to ``target`` and all other lines to ``quarantine_table``.

    Parsing costs far more than writing, so the parsed rows are kept on the
    executors' disks until both tables are written.
    """
    rows = read_dict_lines(spark, path, schema).persist(StorageLevel.DISK_ONLY)
    try:
        append_table(rows.where("bad_line IS NOT NULL").select(F.col("bad_line").alias("line")), quarantine_table)
        append_table(rows.where("bad_line IS NULL").drop("bad_line"), target)
    finally:
        rows.unpersist()
    return spark.table(target)


def dict_line(record: dict) -> str:
    """A record as such a line; times in UTC with microseconds."""
    return repr({k: v.astimezone(dt.timezone.utc).isoformat() if isinstance(v, dt.datetime) else v
                 for k, v in record.items()})
