"""Per-symbol step tables from raw equity ticks: tick features, fixed buckets, steps, rounding.

Ticks are co-located once on (symbol, date); the tick-level windows, the bucket
aggregate and the step numbering all reuse that partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions.time import bucket_start
from tickframe.operators.bars import last_non_null
from tickframe.sources.stores import read_store, replace_days
from tickframe.sources.ticks import TICK_ORDER, clean_ticks, print_count

STATE = ["midprice", "spread", "best_bid", "best_ask", "bid_size", "ask_size", "ret", "vol_rolling", "imbalance"]
TICK_REPLAY_COLUMNS = [
    "symbol", "date", "ts", "step", "midprice", "spread", "best_bid", "best_ask", "bid_size", "ask_size", "traded_vol",
    "vwap_step", "ret", "vol_rolling", "imbalance", "depth_at_best", "num_trades", "volume",
]


def snap(x: F.Column, tick_size: float) -> F.Column:
    """Round to the tick grid, half to even."""
    return F.rint(x / F.lit(tick_size)) * F.lit(tick_size)


def tick_features(ticks: DataFrame) -> DataFrame:
    """Per tick: touch prices, simple return, rolling volatility, imbalance and traded volume."""
    keys = ["symbol", "date"]
    w = Window.partitionBy(*keys).orderBy(*TICK_ORDER)
    half = F.col("spread") / 2
    n = print_count(F.col("trades"))
    out = ticks.withColumns(
        {
            "best_bid": F.col("midprice") - half,
            "best_ask": F.col("midprice") + half,
            "ret": F.try_divide(F.col("midprice"), F.lag("midprice").over(w)) - 1,
            "imbalance": (F.col("bid_size") - F.col("ask_size")) / (F.col("bid_size") + F.col("ask_size") + F.lit(1e-6)),
            "__n": n,
            "traded_vol": n * F.col("volume") / (n + F.lit(1e-6)),
        }
    )
    return out.withColumn("vol_rolling", F.stddev_samp("ret").over(w.rowsBetween(-19, 0)) * F.lit(math.sqrt(252)))


def build_tick_replay(raw_ticks: DataFrame, step_ms: int = 1000, tick_size: float = 0.01) -> DataFrame:
    """Step table per (symbol, date): bucketed tick features with a dense step index and tick rounding."""
    width = step_ms * 1000
    ticks = clean_ticks(raw_ticks).repartition("symbol", "date")
    feats = tick_features(ticks)
    order = F.struct(*[F.col(c) for c in TICK_ORDER])
    staged = feats.withColumns({"label_us": bucket_start(F.unix_micros("ts"), width), "__order": order})
    bars = staged.groupBy("symbol", "date", "label_us").agg(
        *[last_non_null(c, F.col("__order")).alias(c) for c in STATE],
        F.sum("__n").cast("bigint").alias("num_trades"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
        F.coalesce(F.sum("traded_vol"), F.lit(0.0)).alias("traded_vol"),
    ).dropna(subset=STATE)
    w = Window.partitionBy("symbol", "date").orderBy("label_us")
    bars = bars.withColumns(
        {
            "step": (F.row_number().over(w) - 1).cast("bigint"),
            "depth_at_best": F.col("bid_size") + F.col("ask_size"),
            "vwap_step": F.col("midprice"),
            "ts": F.timestamp_micros("label_us"),
        }
    )
    bars = bars.withColumns(
        {
            "midprice": snap(F.col("midprice"), tick_size),
            "best_bid": snap(F.col("best_bid"), tick_size),
            "best_ask": snap(F.col("best_ask"), tick_size),
        }
    ).withColumn("spread", F.col("best_ask") - F.col("best_bid"))
    return bars.select(*TICK_REPLAY_COLUMNS)


def write_tick_replay(steps: DataFrame, path: str) -> None:
    """Store step tables partitioned by symbol and date; a rerun replaces only its days."""
    replace_days(steps, path, keys=["symbol", "date"], sort=["step"])


def read_tick_replay(spark: SparkSession, path: str) -> DataFrame:
    return read_store(spark, path, ["symbol", "date"]).select(*TICK_REPLAY_COLUMNS)
