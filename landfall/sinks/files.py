"""File exports: CSV and JSON lines that read back without loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Timestamps keep microseconds and an explicit UTC offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# CSV: one header line; fields with a comma, quote or line break are quoted
# with inner quotes doubled; NULL is an empty field and the empty string is
# "" so the two stay distinct; white space is written and read unchanged.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On reading, an unquoted empty field is NULL and a quoted "" is the empty
# string; the NUL null marker (never written for a value) keeps them apart.
CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": "\u0000",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV part files into the folder ``path``.

    Doubles are written with full precision (Spark renders the shortest text
    that reads back to the same value).
    """
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a folder written by ``write_csv`` under a known schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON object per line; NULLs are written as null, nesting kept."""
    df.write.mode(mode).options(**JSON_OPTIONS).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)


def stamped_folder(parent: str, name: str, stamp: str) -> str:
    """``parent/<name>_<stamp>``; the stamp must hold no colon."""
    if ":" in stamp or ":" in name:
        raise ValueError("folder names must not contain ':'")
    return f"{parent.rstrip('/')}/{name}_{stamp}"
