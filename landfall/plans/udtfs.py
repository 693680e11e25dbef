"""User functions used by the extension-point jobs in ``basics``.

They live in their own module so that executors import them by name.
"""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd


def reverse_text(value: str | None) -> str | None:
    """A per-record user function: the text reversed."""
    return None if value is None else value[::-1]


class Words:
    """Yield ``(report_id, word)`` for each space-separated word of a name."""

    def eval(self, report_id, name):
        if name is None:
            return
        for word in name.split(" "):
            yield report_id, word


class RowCount:
    """Count a group's rows; the state is the number so far."""

    def start(self) -> int:
        return 0

    def add(self, state: int, rows: pd.DataFrame) -> int:
        return state + len(rows)

    def merge(self, one: int, other: int) -> int:
        return one + other

    def finish(self, state: int) -> tuple:
        return (state,)


class LowerMedian:
    """The value at position ceil(n / 2) of a group's sorted values, and n.

    The state counts the rows per value, so it grows with the different values
    only.
    """

    def __init__(self, column: str):
        self.column = column

    def start(self) -> Counter:
        return Counter()

    def add(self, state: Counter, rows: pd.DataFrame) -> Counter:
        state.update(rows[self.column].tolist())
        return state

    def merge(self, one: Counter, other: Counter) -> Counter:
        one.update(other)
        return one

    def finish(self, state: Counter) -> tuple:
        n, passed = state.total(), 0
        for value in sorted(state):
            passed += state[value]
            if passed >= math.ceil(n / 2):
                return n, value
        return n, None
