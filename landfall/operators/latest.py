"""Pick one row per key by an ordering, without sorting whole groups.

``max_by`` over a struct is an ordinary aggregate, so Spark combines it on the
map side: a key that holds a large share of the rows still sends only one
partial row per task through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _null_last_key(order: Sequence[str | Column]) -> Column:
    # Each ordering column is preceded by a not-null flag, so NULL ranks
    # below every value instead of relying on struct comparison rules.
    parts = []
    for i, item in enumerate(order):
        col = F.col(item) if isinstance(item, str) else item
        parts.append(col.isNotNull().alias(f"_k{i}_set"))
        parts.append(col.alias(f"_k{i}"))
    return F.struct(*parts)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """For each key, the row with the greatest ``order`` (NULL is lowest).

    Later ordering columns break ties of earlier ones.  Returns the key
    columns followed by ``columns`` (default: all non-key columns).
    """
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    picked = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*columns), _null_last_key(order)).alias("_row")))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in columns])


def latest_row(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """The single row with the greatest ``order`` (NULL lowest), as one row.

    An empty input gives no row.
    """
    columns = df.columns
    picked = df.agg(F.max_by(F.struct(*columns), _null_last_key(order)).alias("_row"))
    return picked.where(F.col("_row").isNotNull()).select(
        *[F.col("_row")[c].alias(c) for c in columns])
