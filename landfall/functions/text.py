"""Text helpers for landed CSV lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed 64-bit integer written as an optional sign and ASCII digits.
# \A and \z anchor the whole text (Java's $ would also match before a
# trailing line break).
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def drop_one_cr(line: Column) -> Column:
    """Remove exactly one trailing carriage return, if there is one."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split on every comma, quotes ignored; empty fields are kept.

    A blank line gives one empty field and n commas give n + 1 fields.
    """
    return F.split(line, ",", -1)


def trim_spaces_tabs(value: Column) -> Column:
    """Trim spaces and tabs from both ends."""
    return F.btrim(value, F.lit(" \t"))


def strict_bigint(value: Column) -> Column:
    """Parse text as a signed 64-bit integer, or NULL.

    Only an optional sign followed by ASCII digits is accepted, after trimming
    spaces and tabs; decimals, words, empty text and overflow give NULL.
    """
    trimmed = trim_spaces_tabs(value)
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("bigint"))


def trim_whitespace(value: Column) -> Column:
    """Trim white space (spaces, tabs, line breaks and Unicode spaces)."""
    return F.regexp_replace(value, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def blank_to_null(value: Column) -> Column:
    """NULL for an empty string, the value otherwise."""
    return F.when(value != "", value)
