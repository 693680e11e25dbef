"""Postal CSV parsing checked against Python's csv module."""

import csv

from landfall.plans import postal
from landfall.sources.tables import read_table


def _expected(rows):
    files = {}
    for file_name, line_no, line in set(rows):
        files.setdefault(file_name, []).append((line_no, line))
    out = {}
    for file_name, lines in files.items():
        parsed = []
        ok = True
        for line_no, line in sorted(lines):
            if line_no == 1 or line == "":
                continue
            fields = next(csv.reader([line]))
            if len(fields) != 2:
                ok = False
                break
            parsed.append((file_name, line_no, *[f if f != "" else None for f in fields]))
        if ok:
            for row in parsed:
                out[(row[0], row[1])] = row
    return out


def test_accepted_rows_match_csv_module(spark, sf001):
    lines = read_table(spark, sf001, "postal_lines")
    got = {(r.file_name, r.line_no): tuple(r) for r in postal.accepted_rows(lines).collect()}
    want = _expected([(r.file_name, r.line_no, r.line) for r in lines.collect()])
    assert got == want


def test_odd_lines(spark):
    # Made-up files for the test.
    rows = [
        ("a.csv", 1, '"name","post_abbr"'), ("a.csv", 2, '"Wash, D.C.",DC'),
        ("a.csv", 3, ""), ("a.csv", 4, 'Nowhere,'), ("a.csv", 5, '"Old ""Town""", ot '),
        ("a.csv", 5, '"Old ""Town""", ot '),
        ("b.csv", 1, "name,post_abbr"), ("b.csv", 2, "Good,GD"), ("b.csv", 3, "Too,many,fields"),
        ("c.csv", 1, "name,post_abbr"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = sorted(tuple(r) for r in postal.accepted_rows(lines).collect())
    assert got == [("a.csv", 2, "Wash, D.C.", "DC"), ("a.csv", 4, "Nowhere", None),
                   ("a.csv", 5, 'Old "Town"', " ot ")]
    status = {r.file_name: (r.rejected, r.data_lines)
              for r in postal.file_status(lines).collect()}
    assert status == {"a.csv": (False, 3), "b.csv": (True, 2), "c.csv": (False, 0)}
