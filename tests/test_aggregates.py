"""User aggregates merged from partial states, and the repair of running totals."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from landfall.operators.aggregates import aggregate_groups
from landfall.plans import passengers
from landfall.plans.udtfs import LowerMedian, RowCount


@pytest.mark.parametrize("held_groups", [50_000, 1])
def test_states_of_all_tasks_are_merged(spark, held_groups):
    rows = [(k % 4 or None, "ab"[k % 2], 2**60 + k * 7 % 13 if k % 5 else None) for k in range(500)]
    frame = spark.createDataFrame(rows, "k BIGINT, s STRING, v BIGINT").repartition(7)
    want = defaultdict(list)
    for k, s, v in rows:
        if v is not None:
            want[k, s].append(v)
    got = aggregate_groups(frame.where("v IS NOT NULL"), ["k", "s"], ["v"], LowerMedian("v"),
                           "n BIGINT, median BIGINT", held_groups).collect()
    assert {(r["k"], r["s"]): (r["n"], r["median"]) for r in got} == {
        key: (len(v), sorted(v)[math.ceil(len(v) / 2) - 1]) for key, v in want.items()}
    assert len(got) == len(want)
    counts = aggregate_groups(frame, ["k"], [], RowCount(), "total BIGINT", held_groups).collect()
    assert sorted((r["k"] or 0, r["total"]) for r in counts) == [(k, 125) for k in range(4)]
    assert aggregate_groups(frame.limit(0), ["k"], [], RowCount(), "total BIGINT").count() == 0
