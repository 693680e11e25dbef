"""Per-file line numbers stay exact when files are split into many blocks."""

import os

from landfall.sources.files import read_csv_inferred, read_lines


def test_line_numbers_across_blocks(spark, scratch):
    # Made-up files for the test: one long file, one with blank lines and a
    # trailing carriage return, one header-only file.
    long_lines = [f"{i},row {i}," + "x" * (i % 37) for i in range(1, 6001)]
    files = {
        "a/long.csv": ["h"] + long_lines,
        "b/odd.csv": ["h", "", "1,2,3\r", "", "last"],
        "c/header_only.csv": ["h"],
    }
    for name, lines in files.items():
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as handle:
            handle.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = sorted((r.file_name, r.line_no, r.line)
                     for r in read_lines(spark, scratch, skip_header=False).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = sorted((name, i + 1, line) for name, lines in files.items()
                  for i, line in enumerate(lines))
    assert got == want
    skipped = read_lines(spark, scratch).collect()
    assert len(skipped) == sum(len(v) - 1 for v in files.values())


def test_inferred_csv_widens_integers(spark, scratch):
    path = os.path.join(scratch, "t.csv")
    with open(path, "w") as handle:
        handle.write("a,b,c\n1,2.5,x \n3,,y\n")
    df = read_csv_inferred(spark, path)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "double", "string"]
    assert sorted(tuple(r) for r in df.collect()) == [(1, 2.5, "x "), (3, None, "y")]
