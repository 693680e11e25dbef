"""What changed in a table since its last copy, deleted rows included.

An extract by row count sees new rows only.  Here a copy is kept as a keyed table,
with a digest of each part as the source had it.  A run digests the source part by
part in one scan.  Parts with the same digest are left alone; the others are
compared row by row with the copy, which is then brought up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.session import shared_dir
from landfall.sinks.keyed import KeyedTable


def part_digests(rows: DataFrame, copy: KeyedTable) -> DataFrame:
    """``part, rows, digest, second``: each part's number of rows and two hashes of their values."""
    # Nulls do not change a hash, so where they stand is hashed too.
    values = [*rows.columns, *[F.col(c).isNull() for c in rows.columns]]
    return rows.groupBy(copy.part().alias("part")).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64(*values)).alias("digest"),
        F.bit_xor(F.xxhash64(F.lit(1), *values)).alias("second"))


def take_changes(source: DataFrame, copy: KeyedTable) -> DataFrame:
    """Bring ``copy`` up to date with ``source``; returns the rows that differed.

    ``source`` has one row per key of ``copy``.  The result has its columns and
    ``change``: insert, update or delete.  Deleted rows have their old values, the
    others the new ones.  The first run inserts everything.  A run that fails leaves
    either the old copy, or the new one with the old digests, which costs a
    comparison but gives no change twice.
    """
    spark = source.sparkSession
    shared_dir(spark)
    digests = KeyedTable(spark, f"{copy.name}_digests", ["part"], parts=1)
    now = part_digests(source, copy).checkpoint()
    if not copy.exists():
        copy.replace(source.select(*copy.keys).limit(0), source)
        digests.upsert(now)
        return copy.read().withColumn("change", F.lit("insert"))
    # A row per part at most.
    after = {r["part"]: tuple(r) for r in now.collect()}
    before = {r["part"]: tuple(r) for r in digests.read().collect()} if digests.exists() else {}
    parts = [p for p in {*after, *before, *copy.versions()} if p not in after or after[p] != before.get(p)]
    new = source.where(copy.part().isin(parts)).select(*copy.keys, F.struct(*source.columns).alias("new"))
    old = copy.stored(parts).select(*copy.keys, F.struct(*source.columns).alias("old"))
    keys = [F.col(f"n.{k}").eqNullSafe(F.col(f"o.{k}")) for k in copy.keys]
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete") \
        .when(~F.col("new").eqNullSafe(F.col("old")), "update")
    shown = F.coalesce("new", "old")
    changes = new.alias("n").join(old.alias("o"), keys, "full_outer") \
        .select(change.alias("change"), shown.alias("row")).where(F.col("change").isNotNull()) \
        .select("row.*", "change").checkpoint()
    copy.replace(changes.select(*copy.keys), changes.where("change <> 'delete'").drop("change"))
    digests.replace(spark.createDataFrame([(p,) for p in before], "part int"), now)
    return changes
