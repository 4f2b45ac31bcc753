"""One feed of six-field ticks from every prepared market source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_COLUMNS = ["source", "exchange", "symbol", "ts", "midprice", "spread", "bid_size", "ask_size", "trades"]
# Sizes assumed for sources that do not report any.
TICK_SIZE, BAR_SIZE = 100.0, 1000.0


def conform_source(rows: DataFrame, source: str, size: float = TICK_SIZE) -> DataFrame:
    """``rows`` of one source in the feed's columns.

    Needs ``symbol, ts, midprice, spread``. Sizes that the source has no column for become ``size``, trades 0 and
    the exchange NULL; a NULL in a column that exists stays. Rows without a mid or spread are dropped.
    """
    absent = {
        "exchange": F.lit(None).cast("string"), "bid_size": F.lit(size), "ask_size": F.lit(size), "trades": F.lit(0),
    }
    filled = rows.withColumns({c: v for c, v in absent.items() if c not in rows.columns}).withColumn("source", F.lit(source))
    known = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("midprice", "spread")]
    return filled.filter(known[0] & known[1]).withColumn("trades", F.col("trades").cast("bigint")).select(*FEED_COLUMNS)


def unified_feed_job(spark: SparkSession, ticks: DataFrame, bars: DataFrame, candles: DataFrame, path: str) -> DataFrame:
    """Store equity step tables, crypto replay bars and candle features as one feed; return the stored rows."""
    feed = (
        conform_source(ticks.withColumn("trades", F.col("num_trades")), "equity")
        .unionByName(conform_source(bars, "crypto", BAR_SIZE))
        .unionByName(conform_source(candles.withColumns({"ts": F.col("open_time"), "midprice": F.col("mid")}), "candle"))
    )
    feed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("source").parquet(path)
    return spark.read.schema(feed.schema).parquet(path).select(*FEED_COLUMNS)
