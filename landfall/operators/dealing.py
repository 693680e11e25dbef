"""Rows dealt over tasks by their number, so that none holds too many at once."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task groups in memory.
ROWS_PER_TASK = 200_000


def deal_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows by ``keys`` over as many tasks as their number calls for.

    Grouping them by these keys, or by these and more, then needs no more memory
    when a file or a split has many rows.  Counts the rows first.
    """
    return df.repartition(df.count() // ROWS_PER_TASK + 1, *keys)
