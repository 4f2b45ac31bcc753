"""Helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once a row, however often inner functions refer to it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def unused_names(df: DataFrame, count: int) -> list[str]:
    """``count`` column names that ``df`` does not have, in any case."""
    taken = {c.lower() for c in df.columns}
    free = (name for i in range(len(taken) + count) if (name := f"_made_{i}") not in taken)
    return [next(free) for _ in range(count)]
