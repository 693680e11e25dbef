"""Aggregates written in Python that are merged from partial states.

A reduction that Spark has no function for is often handed to pandas group by
group, which puts a group's whole history into one task.  Here it is written in
four steps instead: ``start`` a state, ``add`` rows to it, ``merge`` two states and
``finish``.  Every task adds the rows it reads to states of its own, and only the
states are shuffled and merged, in two steps.  So a group with a large share of
all rows is spread over all tasks, as long as its state stays small.
"""

from __future__ import annotations

import functools
import pickle
from collections.abc import Iterator, Sequence
from typing import Any, Protocol

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Groups whose states a task holds before it sends them on.
HELD_GROUPS = 50_000
#: Partial states of a group are merged in this many shares first.
SHARES = 64


class Aggregate(Protocol):
    """What a user writes.  States are pickled, so they may be any Python value."""

    def start(self) -> Any: ...

    def add(self, state: Any, rows: pd.DataFrame) -> Any:
        """The state with some rows of its group added."""

    def merge(self, one: Any, other: Any) -> Any: ...

    def finish(self, state: Any) -> tuple:
        """The group's values, in the order of the result's columns."""


def _groups(frame: pd.DataFrame, keys: list[str]) -> Iterator[tuple[tuple, Sequence[int]]]:
    """Each group's key and the places of its rows."""
    if frame[keys].notna().all(axis=None):
        for key, places in frame.groupby(keys, sort=False).indices.items():
            yield key if isinstance(key, tuple) else (key,), places
        return
    groups: dict[tuple, list[int]] = {}
    for place, key in enumerate(zip(*[frame[k] for k in keys])):
        groups.setdefault(tuple(None if pd.isna(k) else k for k in key), []).append(place)
    yield from groups.items()


def aggregate_groups(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                     aggregate: Aggregate, returns: str, held_groups: int = HELD_GROUPS) -> DataFrame:
    """One row per group: its keys, and the columns of ``returns`` (DDL) from ``aggregate``.

    ``add`` gets the ``columns``, with Arrow types, so that whole numbers stay
    whole next to nulls.  Null keys form a group like any other.
    """
    keys, columns = list(keys), list(columns)
    key_fields = [df.schema[k] for k in keys]
    partial = T.StructType([*key_fields, T.StructField("share", T.IntegerType()),
                            T.StructField("state", T.BinaryType())])
    result = T.StructType([*key_fields, *T.StructType.fromDDL(returns).fields])
    partial_arrow, result_arrow = to_arrow_schema(partial), to_arrow_schema(result)

    def table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
        values = list(zip(*rows)) or [()] * len(schema)
        return pa.table([pa.array(v, f.type) for v, f in zip(values, schema)], schema=schema)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        share = TaskContext.get().partitionId() % SHARES
        states: dict[tuple, Any] = {}

        def sent() -> Iterator[pa.RecordBatch]:
            rows = [(*key, share, pickle.dumps(state)) for key, state in states.items()]
            states.clear()
            return iter(table(rows, partial_arrow).to_batches())

        for batch in batches:
            frame = batch.to_pandas(types_mapper=pd.ArrowDtype)
            for key, places in _groups(frame, keys):
                state = states[key] if key in states else aggregate.start()
                states[key] = aggregate.add(state, frame[columns].take(places))
            if len(states) > held_groups:
                yield from sent()
        yield from sent()

    def merged(part: pa.Table) -> Any:
        return functools.reduce(aggregate.merge, map(pickle.loads, part["state"].to_pylist()))

    def merge(part: pa.Table) -> pa.Table:
        first = part.slice(0, 1)
        return first.set_column(len(first.schema) - 1, "state", pa.array(
            [pickle.dumps(merged(part))], pa.binary()))

    def finish(part: pa.Table) -> pa.Table:
        key = tuple(part[k][0].as_py() for k in keys)
        return table([(*key, *aggregate.finish(merged(part)))], result_arrow)

    states = df.select(*dict.fromkeys([*keys, *columns])).mapInArrow(add, partial)
    return states.groupBy(*keys, "share").applyInArrow(merge, partial) \
        .groupBy(*keys).applyInArrow(finish, result)
