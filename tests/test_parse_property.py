"""Passenger line parsing against a plain-Python statement of the same rules."""

import re

from hypothesis import given, settings, strategies as st

from landfall.plans import passengers

INT = re.compile(r"[+-]?[0-9]+")
LIMIT = 2 ** 63


def _strict(field: str):
    text = field.strip(" \t")
    if not INT.fullmatch(text):
        return None
    value = int(text)
    return value if -LIMIT <= value < LIMIT else None


def _expected(line: str):
    text = line[:-1] if line.endswith("\r") else line
    fields = text.split(",")
    if len(fields) < 3:
        return ("too_few_fields", None, None, None)
    pclass, total = _strict(fields[0]), _strict(fields[2])
    if pclass is None or total is None:
        return ("bad_integer", None, None, None)
    return (None, pclass, fields[1], total)


pieces = st.sampled_from(["1", "23", "-4", "+5", "007", " ", "\t", ",", "\r", "x", "1.0",
                          "9223372036854775807", "9223372036854775808", "-9223372036854775808",
                          "male", "é", '"', ""])
lines = st.lists(pieces, max_size=8).map("".join)


@settings(max_examples=8, deadline=None)
@given(st.lists(lines, min_size=1, max_size=60))
def test_parse_matches_rules(spark, sample):
    rows = [("f.csv", i + 2, line) for i, line in enumerate(sample)]
    df = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING")
    got = {r.line_no: (r.reason, r.pclass if r.valid else None,
                       r.Sex if r.valid else None, r.TotalPassengers if r.valid else None)
           for r in passengers.parse_lines(df).collect()}
    assert got == {no: _expected(line) for _, no, line in rows}
