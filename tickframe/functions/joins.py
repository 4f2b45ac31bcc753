"""Joins against small per-group tables, broadcast only behind a measured size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000


def join_small(
    big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner", max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Join ``big`` to an aggregate ``small``, broadcasting it only when its row count is bounded.

    Per-group statistics (per strategy, per symbol) have few rows but their keys can be
    hot, and a shuffle join would send a hot key's rows to one task. The small side is
    cached and counted; within ``max_rows`` it is broadcast, otherwise the join falls back
    to a shuffle join, where adaptive execution splits skewed partitions.
    """
    small = small.cache()
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on=list(on), how=how)
    return big.join(small, on=list(on), how=how)
