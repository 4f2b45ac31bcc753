"""Training windows cut from replay bars, as the replay feed samples episodes.

Random draws come from a keyed hash, ``md5(seed, key, window, purpose)``, so a window is
the same on every engine, partitioning and rerun; the same seed gives the same windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = ["exchange", "symbol", "date"]


def keyed_uniform(*parts: Column) -> Column:
    """A uniform draw in [0, 1) from the first 8 hex digits of an md5 of the parts."""
    text = F.concat_ws("|", *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(float(2**32))


def replay_episode_windows(
    bars: DataFrame,
    n: int = 4,
    length: int = 24,
    warmup: int = 5,
    seed: int = 0,
    price_range: tuple[float, float] = (0.8, 1.2),
    spread_range: tuple[float, float] = (0.5, 1.5),
) -> DataFrame:
    """``n`` windows per (exchange, symbol, date) of consecutive bars, each with its own multipliers.

    With ``N`` bars the start is uniform in ``[warmup, N - length)`` and the window has
    ``length`` rows; a short day starts at ``warmup`` with ``N - warmup`` rows, or none.
    """
    w = Window.partitionBy(*DAY).orderBy("ts")
    indexed = bars.withColumn("__i", F.row_number().over(w) - 1)
    counts = indexed.groupBy(*DAY).agg(F.count(F.lit(1)).alias("__N"))
    wins = counts.select(*DAY, "__N", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("window_id"))
    key = [F.lit(seed), F.col("exchange"), F.col("symbol"), F.col("date"), F.col("window_id")]
    u_start = keyed_uniform(*key, F.lit("start"))
    u_price = keyed_uniform(*key, F.lit("price"))
    u_spread = keyed_uniform(*key, F.lit("spread"))
    full = F.col("__N") >= F.lit(length + warmup)
    span = F.col("__N") - F.lit(length + warmup)
    wins = wins.select(
        *DAY,
        "window_id",
        F.when(full, F.lit(warmup) + F.floor(u_start * span)).otherwise(F.lit(warmup)).cast("bigint").alias("__start"),
        F.when(full, F.lit(length)).otherwise(F.col("__N") - F.lit(warmup)).cast("int").alias("__len"),
        (F.lit(price_range[0]) + u_price * F.lit(price_range[1] - price_range[0])).alias("price_mult"),
        (F.lit(spread_range[0]) + u_spread * F.lit(spread_range[1] - spread_range[0])).alias("spread_mult"),
    ).filter(F.col("__len") > 0)
    steps = wins.select("*", F.explode(F.sequence(F.lit(0), F.col("__len") - 1)).alias("step")).withColumn(
        "__i", F.col("__start") + F.col("step")
    )
    j = steps.join(indexed.select(*DAY, "__i", "ts", "midprice", "spread"), on=[*DAY, "__i"], how="inner")
    return j.select(
        *DAY,
        F.col("window_id").cast("int").alias("window_id"),
        F.col("step").cast("int").alias("step"),
        "ts",
        (F.col("midprice") * F.col("price_mult")).alias("midprice"),
        (F.col("spread") * F.col("spread_mult")).alias("spread"),
        "price_mult",
        "spread_mult",
    )
