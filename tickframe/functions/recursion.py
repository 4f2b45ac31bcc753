"""Clipped linear recursions over long series, without a loop over all rows in one task.

A step maps the value that comes in to ``clamp(slope * x + offset, low, high)`` with ``slope >= 0``. Two such
steps in a row are again one such step, so a chunk of a series sums up to a single map. The maps of the chunks
are a series themselves, shorter by the chunk size, and are solved in the same way; then every chunk knows what
comes into it and works out its own rows.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 1024


def _apply(step: Column, x: Column) -> Column:
    return F.least(F.greatest(step["slope"] * x + step["offset"], step["low"]), step["high"])


def _then(first: Column, second: Column) -> Column:
    """The map that applies ``first`` and then ``second``."""
    bound = lambda x: _apply(second, x)
    return F.struct(
        (first["slope"] * second["slope"]).alias("slope"), (second["slope"] * first["offset"] + second["offset"]).alias("offset"),
        bound(first["low"]).alias("low"), bound(first["high"]).alias("high"),
    )


def backward_recursion(steps: DataFrame, keys: Sequence[str], longest: int, chunk: int = CHUNK) -> DataFrame:
    """Solve a recursion that runs from the last position of each series to the first, starting from 0.

    ``steps`` has ``keys``, ``pos`` (bigint), ``step`` (a struct of the doubles slope, offset, low and high) and
    ``kept`` (anything). The result has ``keys``, ``pos``, ``kept``, ``into`` (the value that came in) and ``x``
    (the value after the step). ``longest`` is the largest position, which tells how many levels are needed.
    """
    keys = list(keys)
    rows = steps.groupBy(*keys, F.floor(F.col("pos") / chunk).cast("bigint").alias("chunk")).agg(
        F.sort_array(F.collect_list(F.struct("pos", "step", "kept")), asc=False).alias("rows")
    )
    if longest < chunk:
        rows = rows.withColumn("start", F.lit(0.0))
    else:
        no_bound = F.lit(sys.float_info.max)  # not infinity, which times a slope of 0 is no number
        same = F.struct(F.lit(1.0).alias("slope"), F.lit(0.0).alias("offset"), (-no_bound).alias("low"), no_bound.alias("high"))
        whole = F.aggregate("rows", same, lambda before, row: _then(before, row["step"]))
        outer = backward_recursion(rows.select(*keys, F.col("chunk").alias("pos"), whole.alias("step"), F.lit(None).alias("kept")), keys, longest // chunk, chunk)
        rows = rows.join(outer.select(*keys, F.col("pos").alias("chunk"), F.col("into").alias("start")), [*keys, "chunk"])
    begin = F.struct(F.col("start").alias("x"), F.array(F.col("start")).alias("all"))

    def advance(state: Column, row: Column) -> Column:
        x = _apply(row["step"], state["x"])
        return F.struct(x.alias("x"), F.concat(state["all"], F.array(x)).alias("all"))

    values = rows.select(*keys, "rows", F.aggregate("rows", begin, advance, lambda state: state["all"]).alias("values"))
    placed = F.transform("rows", lambda row, i: F.struct(
        row["pos"].alias("pos"), row["kept"].alias("kept"), F.get("values", i).alias("into"), F.get("values", i + 1).alias("x")
    ))
    return values.select(*keys, F.inline(placed))
