"""Null-safe numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(c: Column) -> Column:
    """NULL for NaN and infinities, the value otherwise (Spark treats NaN as larger than any number)."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)




def flag(cond: Column) -> Column:
    """1.0 where ``cond`` holds, else 0.0 (NULL counts as false)."""
    return F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))
