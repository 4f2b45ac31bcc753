"""Tumbling-window trade bars over a streamed trade feed, with an event-time watermark.

Rows behind the watermark (``delay`` before the greatest event time seen in earlier
micro-batches) may be dropped; a bar is emitted once the watermark passes its end, and
the file sink with its checkpoint makes a restarted query resume without counting twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.sources.trades import valid_trades

BAR_COLUMNS = ["exchange", "symbol", "ts", "amount", "value", "vwap", "trade_count"]


def trade_bar_stream(prints: DataFrame, every: str = "1 minute", delay: str = "10 minutes") -> DataFrame:
    """Streaming bars of valid prints per exchange and symbol (non-empty buckets only)."""
    rows = valid_trades(prints).select(
        "exchange", "symbol", F.timestamp_micros("timestamp").alias("event_ts"), "price", "amount"
    )
    bars = (
        rows.withWatermark("event_ts", delay)
        .groupBy("exchange", "symbol", F.window("event_ts", every).alias("w"))
        .agg(
            F.sum("amount").alias("amount"),
            F.sum(F.col("price") * F.col("amount")).alias("value"),
            F.count(F.lit(1)).alias("trade_count"),
        )
    )
    return bars.select(
        "exchange", "symbol", F.col("w.start").alias("ts"), "amount", "value",
        (F.col("value") / F.col("amount")).alias("vwap"), "trade_count",
    )


def start_trade_bars(
    prints: DataFrame, sink_path: str, checkpoint_path: str, every: str = "1 minute", delay: str = "10 minutes",
    available_now: bool = True,
) -> StreamingQuery:
    """Run the bar stream into a Parquet table (append mode: each bar written once, when final)."""
    writer = (
        trade_bar_stream(prints, every, delay)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_bars(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.parquet(sink_path).select(*BAR_COLUMNS)
