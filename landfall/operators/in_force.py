"""Totals per period over records that hold until a later one replaces them.

Each entity (a station, a facility's week) has at most one record per period,
and that record counts in every following period until the entity's next one.
Instead of repeating records for every period, each record adds its values
where it starts and takes them away where the next one starts.  Only those
changes are summed and accumulated: one row per group and period, however many
entities there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def totals_in_force(records: DataFrame, entity: Sequence[str], period: str,
                    groups: Sequence[str], measures: Sequence[str], count: str) -> DataFrame:
    """``groups``, ``period``, ``count`` and summed ``measures`` of the records in force.

    The periods are those in which any entity has a record.  ``count`` is the
    number of entities; a measure is NULL when it is NULL in all their records.
    NULL is a group like any other.  Groups without an entity give no row.
    """
    def change(at: str, sign: int):
        return F.struct(
            F.col(at).alias("_at"), F.lit(sign).cast("bigint").alias("_n"),
            *[(F.coalesce(F.col(m), F.lit(0)) * sign).alias(f"_sum_{m}") for m in measures],
            *[(F.col(m).isNotNull().cast("bigint") * sign).alias(f"_set_{m}") for m in measures])

    values = ["_n", *[f"_sum_{m}" for m in measures], *[f"_set_{m}" for m in measures]]
    replaced = F.lead(period).over(Window.partitionBy(*entity).orderBy(period))
    changes = (records.withColumn("_until", replaced)
               .select(*groups, F.inline(F.array(change(period, 1), change("_until", -1))))
               .where(F.col("_at").isNotNull())
               .groupBy(*groups, "_at").agg(*[F.sum(v).alias(v) for v in values]))
    # One row per period, so these windows stay small.
    periods = records.select(F.col(period).alias("_at")).distinct().select(
        "_at", F.row_number().over(Window.orderBy("_at")).alias("_pos"),
        F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("_last"))
    in_order = Window.partitionBy(*groups).orderBy("_pos")
    running = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = changes.join(periods, "_at").select(
        *groups, *[F.sum(v).over(running).alias(v) for v in values],
        F.sequence("_pos", F.coalesce(F.lead("_pos").over(in_order) - 1, "_last")).alias("_span"))
    spread = totals.where(F.col("_n") > 0).withColumn("_pos", F.explode("_span"))
    return spread.join(periods, "_pos").select(
        *groups, F.col("_at").alias(period), F.col("_n").alias(count),
        *[F.when(F.col(f"_set_{m}") > 0, F.col(f"_sum_{m}")).alias(m) for m in measures])
