"""Dense grids of bucket labels between a first and a last bucket per key.

A grid for 100 ms bars over a day is 864,000 labels per symbol. Exploding that from one
row would create them all in one task, so ranges are first cut into blocks of
``block`` labels, the block rows are spread over the cluster, and only then expanded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCK = 4096


def label_grid(
    ranges: DataFrame,
    keys: Sequence[str],
    first_col: str,
    last_col: str,
    width_us: int,
    out: str = "label_us",
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """One row per key and label ``first..last`` (inclusive, step ``width_us``, in microseconds)."""
    keys = list(keys)
    idx = ranges.select(
        *keys,
        F.col(first_col).alias("__lo"),
        ((F.col(last_col) - F.col(first_col)) / F.lit(width_us)).cast("bigint").alias("__n"),
    )
    blocks = idx.select(
        *keys, "__lo", "__n",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(F.col("__n") / F.lit(block)).cast("bigint"))).alias("__b"),
    )
    # Spread the block rows so each task expands only a few blocks.
    blocks = blocks.repartition(*keys, "__b")
    labels = blocks.select(
        *keys,
        "__lo",
        F.explode(
            F.sequence(
                F.col("__b") * F.lit(block),
                F.least(F.col("__b") * F.lit(block) + F.lit(block - 1), F.col("__n")),
            )
        ).alias("__i"),
    )
    return labels.select(*keys, (F.col("__lo") + F.col("__i") * F.lit(width_us)).alias(out))
