"""Candle features and candle-to-tick expansion."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.windows import with_halo

SERIES = ["exchange", "symbol", "bar_interval"]
FEATURE_COLUMNS = [
    "exchange", "symbol", "bar_interval", "open_time", "open", "high", "low", "close", "volume", "mid", "spread",
    "spread_pct", "ret", "log_ret", "volatility",
]


def candle_features(candles: DataFrame, window: int = 20) -> DataFrame:
    """Feature columns of :func:`candle_feature_rows`."""
    return candle_feature_rows(candles, window).select(*FEATURE_COLUMNS)


def candle_feature_rows(candles: DataFrame, window: int = 20) -> DataFrame:
    """All candle columns plus range, returns and rolling log-return volatility per candle series.

    Consecutive candles are used regardless of time gaps. Volatility is the sample
    deviation of the last ``window`` log returns × sqrt(1440), NULL until ``window`` exist;
    rows with any NULL feature (each series' first ``window`` candles) are dropped. Series
    are cut into UTC days, each day carrying a copy of the ``window`` candles before it, so
    the windows run per series-day rather than over a series' whole history in one task.
    """
    day = F.floor(F.unix_micros("open_time") / F.lit(86_400_000_000)).cast("bigint")
    rows = with_halo(candles, SERIES, "open_time", day, window)
    w = Window.partitionBy(*SERIES, "__chunk").orderBy("open_time")
    frame = w.rowsBetween(1 - window, 0)
    prev = F.lag("close").over(w)
    feats = rows.withColumns(
        {
            "mid": (F.col("high") + F.col("low")) / 2,
            "spread": F.col("high") - F.col("low"),
            "ret": F.try_divide(F.col("close"), prev) - 1,
            "log_ret": F.log(F.try_divide(F.col("close"), prev)),
        }
    ).withColumn("spread_pct", F.try_divide(F.col("spread"), F.col("mid")))
    vol = F.when(
        F.count("log_ret").over(frame) >= F.lit(window),
        F.stddev_samp("log_ret").over(frame) * F.lit(math.sqrt(1440)),
    )
    feats = feats.withColumn("volatility", vol).filter(~F.col("__halo")).drop("__chunk", "__halo")
    return feats.dropna(subset=["mid", "spread", "spread_pct", "ret", "log_ret", "volatility"])


# Ticks generated at a time, so that a busy candle never becomes one huge array.
TICK_BLOCK = 4096


def candle_upsample(features: DataFrame, volume_per_tick: float = 100.0, bar_seconds: int = 60) -> DataFrame:
    """Spread each candle into ``max(1, floor(volume/volume_per_tick))`` evenly spaced ticks (no noise)."""
    n = F.greatest(F.lit(1), F.floor(F.col("volume") / F.lit(volume_per_tick))).cast("bigint")
    last = F.col("n_ticks") - 1
    blocks = features.withColumn("n_ticks", n).withColumn("__from", F.explode(F.sequence(F.lit(0).cast("bigint"), last, F.lit(TICK_BLOCK).cast("bigint"))))
    ticks = blocks.withColumn("tick_index", F.explode(F.sequence("__from", F.least(F.col("__from") + (TICK_BLOCK - 1), last))))
    offset_us = F.floor(F.col("tick_index") * F.lit(bar_seconds * 1_000_000).cast("bigint") / F.col("n_ticks"))
    return ticks.select(
        "exchange",
        "symbol",
        "open_time",
        F.col("tick_index").cast("int").alias("tick_index"),
        F.col("n_ticks").cast("int").alias("n_ticks"),
        F.timestamp_micros(F.unix_micros("open_time") + offset_us.cast("bigint")).alias("ts"),
        F.col("mid").alias("midprice"),
        "spread",
        "volume",
        "volatility",
        (F.col("trades") / F.col("n_ticks")).alias("expected_prints"),
    )
