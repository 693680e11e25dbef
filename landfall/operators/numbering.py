"""Exact global row numbers without funnelling rows through one partition.

``row_number() OVER (ORDER BY k)`` moves every row into a single task.  Here
the rows are range-partitioned on the key and sorted within each partition;
each partition is counted, the counts are turned into running offsets (one
row per partition, so the offsets table is bounded by the partition count),
and each row's number is its partition's offset plus its position inside the
partition.  The position comes from ``monotonically_increasing_id``, which
holds the partition index in its upper 31 bits and the row's index within the
partition in its lower 33 bits.

The ranged rows are checkpointed once and both the counts and the numbers are
taken from that copy.  Range boundaries are sampled anew by every shuffle, so
counts from one shuffle would not fit the rows of another.

The key should be unique and non-null; rows that tie on it get consecutive
numbers in an unspecified order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from landfall.session import shared_dir


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    # As wide as the session's shuffles, so each range partition stays the
    # size the cluster is tuned for.
    if partitions:
        return partitions
    shuffle = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, shuffle, df.sparkSession.sparkContext.defaultParallelism)


def with_row_number(df: DataFrame, order_by: str | list[str], name: str = "rn",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of the row in ``order_by`` order (BIGINT)."""
    shared_dir(df.sparkSession)
    n_parts = _partition_count(df, partitions)
    keys = [F.col(c).asc() for c in ([order_by] if isinstance(order_by, str) else order_by)]
    ranged = (df.repartitionByRange(n_parts, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
              .checkpoint())
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    # One row per range partition: the offsets table is bounded by n_parts.
    numbered = ranged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.col("_offset") + F.col("_local") + 1) \
        .drop("_part", "_local", "_offset")
