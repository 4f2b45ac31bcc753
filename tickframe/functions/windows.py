"""Window building blocks that stay bounded when one key holds a large share of the rows.

A plain ``Window.partitionBy(run_id)`` puts a whole run into one task. The prefix sums
here cut each key's ordered series into fixed-size chunks of the ordering value: rows
are summed inside their chunk, the per-chunk totals (one row per chunk, so the data
shrinks by the chunk size) are prefix-summed, and the carry is joined back. Every task
then holds at most one chunk of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

DEFAULT_CHUNK = 1 << 16
CHUNK = "chunk"


def chunk_of(order: Column, chunk: int) -> Column:
    """Chunk index of an integer ordering value (a step counter)."""
    return F.floor(order / F.lit(chunk)).cast("bigint")


def in_chunks(df: DataFrame, chunk: int = DEFAULT_CHUNK, order: str = "step") -> DataFrame:
    """``df`` with the column ``chunk``; one that is there already stays, so that its partitioning can be used again."""
    return df if CHUNK in df.columns else df.withColumn(CHUNK, chunk_of(F.col(order), chunk))


def chunked_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: Column,
    out: str,
    *,
    inclusive: bool = True,
    chunk: int = DEFAULT_CHUNK,
    dedupe: bool = False,
) -> DataFrame:
    """Add ``out`` = running sum of ``value`` per ``keys`` in ``order`` (integer) order.

    ``inclusive`` chooses whether the current row is part of its own sum. The ordering
    value must be unique per key, or ``dedupe`` keeps one row per (keys, order), for input
    whose repeated rows are copies; the deduplication reuses the chunk shuffle.
    """
    keys = list(keys)
    tmp_chunk, tmp_val, tmp_total, tmp_carry = "__chunk", "__val", "__chunk_total", "__carry"
    staged = df.withColumn(tmp_chunk, chunk_of(F.col(order), chunk)).withColumn(tmp_val, value)
    # Rows of one (key, chunk) share a partition; both the in-chunk window and the join
    # below reuse this one shuffle.
    staged = staged.repartition(*[F.col(k) for k in keys], F.col(tmp_chunk))
    if dedupe:
        # The chunk is a function of the ordering value, so (keys, chunk, order) is the same
        # key as (keys, order) and the aggregate keeps the (keys, chunk) partitioning.
        staged = staged.dropDuplicates([*keys, tmp_chunk, order])
    frame = Window.partitionBy(*keys, tmp_chunk).orderBy(order)
    frame = frame.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    in_chunk = staged.withColumn(out, F.coalesce(F.sum(tmp_val).over(frame), F.lit(0)))
    totals = staged.groupBy(*keys, tmp_chunk).agg(F.sum(tmp_val).alias(tmp_total))
    carry_w = Window.partitionBy(*keys).orderBy(tmp_chunk).rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select(
        *keys, tmp_chunk, F.coalesce(F.sum(tmp_total).over(carry_w), F.lit(0)).alias(tmp_carry)
    )
    joined = in_chunk.join(carries, on=[*keys, tmp_chunk], how="left")
    return joined.withColumn(out, F.col(out) + F.col(tmp_carry)).drop(tmp_chunk, tmp_val, tmp_carry)


def running(keys: Sequence[str], order: Sequence[str] | str) -> Window:
    """Cumulative frame: from the first row of the key up to the current row."""
    order = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)


def trailing(keys: Sequence[str], order: Sequence[str] | str, rows: int) -> Window:
    """Frame of the last ``rows`` rows ending at the current row."""
    order = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(1 - rows, 0)


def _merged(df: DataFrame, parts: Sequence[tuple[Column, Column, Column]], temporary: Sequence[str]) -> DataFrame:
    """Add ``__n``, ``__mean`` and ``__squares`` (squared distances from the mean) of ``parts`` taken together."""
    # Means are averaged as distances from the first one, so that equal values have no deviation at all.
    first = parts[0][1]
    df = df.withColumn("__total", sum(n for n, _, _ in parts))
    shift = F.when(F.col("__total") > 0, sum(n * (mean - first) for n, mean, _ in parts) / F.col("__total")).otherwise(0.0)
    df = df.withColumn("__center", first + shift)
    distances = [squares + n * (mean - F.col("__center")) * (mean - F.col("__center")) for n, mean, squares in parts]
    df = df.withColumn("__distances", sum(distances)).drop(*temporary)
    return df.withColumnsRenamed({"__total": "__n", "__center": "__mean", "__distances": "__squares"})


def trailing_deviation(df: DataFrame, value: str, window: WindowSpec, out: str, group: int, groups: int) -> DataFrame:
    """Add ``out``, the sample deviation of ``value`` over the last ``group * groups`` rows of the ordered ``window``.

    Same result as ``stddev_samp`` over that frame (NULLs left out, NULL below two values), which goes through the
    whole frame again for every row. Here each row sums up the last ``group`` values and merges that with the
    sums of earlier rows, so it looks at ``group + groups`` rows.
    """
    values = [f"__value_{i}" for i in range(group)]
    df = df.withColumns({c: F.lag(value, i).over(window) if i else F.col(value) for i, c in enumerate(values)})
    ones = [(F.col(c).isNotNull().cast("double"), F.coalesce(c, F.lit(0.0)), F.lit(0.0)) for c in values]
    df = _merged(df, ones, values)
    names = ("__n", "__mean", "__squares")
    earlier = {f"{c}_{i}": F.lag(c, i * group, 0.0).over(window) if i else F.col(c) for i in range(groups) for c in names}
    df = df.withColumns(earlier).drop(*names)
    df = _merged(df, [tuple(F.col(f"{c}_{i}") for c in names) for i in range(groups)], list(earlier))
    return df.withColumn(out, F.when(F.col("__n") > 1, F.sqrt(F.col("__squares") / (F.col("__n") - 1)))).drop(*names)


def ordered(keys: Sequence[str], order: Sequence[str] | str) -> Window:
    order = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*order)


def chunked_running_max(
    df: DataFrame, keys: Sequence[str], order: str, value: Column, out: str, *, chunk: int = DEFAULT_CHUNK
) -> DataFrame:
    """Add ``out`` = running maximum of ``value`` per ``keys`` up to and including each row.

    Same chunk-and-carry plan as :func:`chunked_prefix_sum`, so a key with most of the
    rows is still spread over many tasks.
    """
    keys = list(keys)
    staged = df.withColumn("__chunk", chunk_of(F.col(order), chunk)).withColumn("__val", value)
    staged = staged.repartition(*[F.col(k) for k in keys], F.col("__chunk"))
    frame = Window.partitionBy(*keys, "__chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    in_chunk = staged.withColumn(out, F.max("__val").over(frame))
    tops = staged.groupBy(*keys, "__chunk").agg(F.max("__val").alias("__top"))
    carry_w = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carries = tops.select(*keys, "__chunk", F.max("__top").over(carry_w).alias("__carry"))
    joined = in_chunk.join(carries, on=[*keys, "__chunk"], how="left")
    return joined.withColumn(out, F.greatest(F.col(out), F.col("__carry"))).drop("__chunk", "__val", "__carry")


def with_halo(df: DataFrame, keys: Sequence[str], order: str, chunk: Column, halo: int) -> DataFrame:
    """Cut each ordered series into chunks and prepend to every chunk a copy of the ``halo`` rows before it.

    Trailing windows of up to ``halo`` rows (and ``lag``) can then run per (keys, chunk)
    instead of per series: rows gain ``__chunk`` and ``__halo`` (true on the copies, which the
    caller drops after its windows). Only each chunk's last ``halo`` rows can be copied, so
    the copies are found on that reduced table: each such row is numbered within its series
    and sent to the chunks whose first reduced row lies within ``halo`` rows after it (an
    equi-join on the row number), which also reaches past chunks shorter than ``halo``.
    """
    keys = list(keys)
    staged = df.withColumn("__chunk", chunk)
    from_end = Window.partitionBy(*keys, "__chunk").orderBy(F.col(order).desc())
    tails = staged.withColumn("__r_end", F.row_number().over(from_end)).filter(F.col("__r_end") <= halo).drop("__r_end")
    in_series = Window.partitionBy(*keys).orderBy(order)
    in_chunk = Window.partitionBy(*keys, "__chunk").orderBy(order)
    tails = tails.withColumns({"__j": F.row_number().over(in_series), "__first": F.row_number().over(in_chunk) == 1})
    firsts = tails.filter("__first").select(*keys, F.col("__j").alias("__target_j"), F.col("__chunk").alias("__target"))
    candidates = tails.select("*", F.explode(F.sequence(F.lit(1), F.lit(halo))).alias("__k")).withColumn(
        "__target_j", F.col("__j") + F.col("__k")
    )
    copies = candidates.join(firsts, on=[*keys, "__target_j"], how="inner")
    copies = copies.withColumn("__chunk", F.col("__target")).withColumn("__halo", F.lit(True))
    cols = [*staged.columns, "__halo"]
    return staged.withColumn("__halo", F.lit(False)).select(*cols).unionByName(copies.select(*cols))
