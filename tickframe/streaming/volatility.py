"""Per-symbol rolling return and volatility over a streamed tick feed.

State per symbol (``applyInPandasWithState``): the last applied timestamp, the last 20
applied prices and the applied and dropped counts. In each micro-batch a symbol's new
ticks are sorted by time, equal times in the order they were landed; a tick not later than the last applied one (a repeat or an
out-of-order arrival) is dropped and counted. Everything inside a group is vectorised.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

HISTORY = 20
# Optional columns of the feed that tell where a tick was landed.
POSITION = ["file_name", "row_index"]
MIN_PRICES = 10
SCALE = math.sqrt(252)

OUT_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("midprice", T.DoubleType()),
    T.StructField("ret", T.DoubleType()),
    T.StructField("vol", T.DoubleType()),
    T.StructField("dropped", T.LongType()),
])
STATE_SCHEMA = T.StructType([
    T.StructField("last_us", T.LongType()),
    T.StructField("prices", T.ArrayType(T.DoubleType())),
    T.StructField("applied", T.LongType()),
    T.StructField("dropped", T.LongType()),
])


def apply_ticks(
    ts_us: np.ndarray, mids: np.ndarray, last_us: int | None, prices: list[float], applied: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pick the ticks to apply (time-sorted, strictly after the last applied) and their ret and vol.

    Returns (keep mask over the sorted input, ret, vol, new price history).
    """
    # Input is sorted by time: a tick is applied when it is later than its predecessor and
    # than the last tick applied in earlier batches.
    keep = np.ones(len(ts_us), dtype=bool)
    if len(ts_us):
        keep[1:] = ts_us[1:] > ts_us[:-1]
    if last_us is not None:
        keep &= ts_us > last_us
    new = mids[keep]
    hist = np.asarray(prices, dtype=float)
    allp = np.concatenate([hist, new])
    k0 = len(hist)
    idx = np.arange(k0, k0 + len(new))
    ret = np.full(len(new), np.nan)
    has_prev = idx >= 1
    ret[has_prev] = allp[idx[has_prev]] / allp[idx[has_prev] - 1] - 1.0
    logr = pd.Series(np.log(allp[1:] / allp[:-1]) if len(allp) > 1 else np.array([], dtype=float))
    roll = logr.rolling(HISTORY - 1, min_periods=1).std(ddof=0).to_numpy()
    vol = np.zeros(len(new))
    count = applied + np.arange(1, len(new) + 1)
    ready = count >= MIN_PRICES
    vol[ready] = roll[idx[ready] - 1] * SCALE
    return keep, ret, vol, allp[-HISTORY:]


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    (symbol,) = key
    if state.exists:
        last_us, prices, applied, dropped = state.get
        prices = list(prices or [])
    else:
        last_us, prices, applied, dropped = None, [], 0, 0
    pdf = pd.concat(list(batches), ignore_index=True)
    pdf = pdf[pdf["midprice"].notna() & np.isfinite(pdf["midprice"].astype(float))]
    pdf = pdf.sort_values(["ts_us", *[c for c in POSITION if c in pdf]], kind="stable")
    ts_us = pdf["ts_us"].to_numpy(np.int64)
    mids = pdf["midprice"].to_numpy(float)
    keep, ret, vol, hist = apply_ticks(ts_us, mids, last_us, prices, applied)
    kept = pdf[keep]
    dropped += int((~keep).sum())
    applied += int(keep.sum())
    if keep.any():
        last_us = int(ts_us[keep][-1])
    state.update((last_us, [float(x) for x in hist], applied, dropped))
    ticks = pd.DataFrame(
        {
            "kind": "tick",
            "symbol": symbol,
            "ts": pd.to_datetime(kept["ts_us"].to_numpy(np.int64), unit="us", utc=True),
            "midprice": kept["midprice"].to_numpy(float),
            "ret": ret,
            "vol": vol,
            "dropped": None,
        }
    )
    summary = pd.DataFrame(
        {"kind": ["dropped"], "symbol": [symbol], "ts": [pd.NaT], "midprice": [np.nan], "ret": [np.nan],
         "vol": [np.nan], "dropped": [dropped]}
    )
    if len(ticks):
        yield ticks
    yield summary


def volatility_stream(ticks: DataFrame) -> DataFrame:
    """Streaming rows: one ``tick`` row per applied tick and a ``dropped`` running count per symbol and batch."""
    position = [c for c in POSITION if c in ticks.columns]
    rows = ticks.select("symbol", F.unix_micros("timestamp").alias("ts_us"), "midprice", *position)
    return rows.groupBy("symbol").applyInPandasWithState(
        _update, OUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def start_volatility(ticks: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    writer = (
        volatility_stream(ticks)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_volatility(spark: SparkSession, sink_path: str) -> DataFrame:
    out = spark.read.schema(OUT_SCHEMA).parquet(sink_path)
    return out.filter(F.col("kind") == "tick").select("symbol", "ts", "midprice", "ret", "vol")


def read_dropped(spark: SparkSession, sink_path: str) -> DataFrame:
    """Out-of-order and repeated ticks dropped per symbol (the latest running count)."""
    out = spark.read.schema(OUT_SCHEMA).parquet(sink_path)
    return out.filter(F.col("kind") == "dropped").groupBy("symbol").agg(F.max("dropped").alias("dropped"))
