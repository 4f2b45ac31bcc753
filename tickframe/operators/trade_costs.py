"""Trading costs against the quotes of the moment, from trades and order books."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.sources.book import sized_book
from tickframe.sources.trades import valid_trades

KEYS = ["exchange", "symbol"]
HOUR_US = 3_600_000_000


def with_latest_quote(rows: DataFrame, at: str, quotes: DataFrame, name: str) -> DataFrame:
    """``rows`` with the latest quote at or before the time ``at`` as column ``name`` (NULL if there is none).

    ``quotes`` has one row per exchange, symbol and ``ts_us`` with a struct ``top``. Quotes and rows are merged in
    time order hour by hour; each hour also gets the last quote of the hours before it, so no task holds more
    than an hour of a symbol and a quote still carries over any gap.
    """
    hour = lambda time: F.floor(time / F.lit(HOUR_US)).cast("bigint")
    top_type = quotes.schema["top"].dataType
    seen = quotes.select(*KEYS, hour(F.col("ts_us")).alias("__hour"), F.col("ts_us").alias("__at"), F.col("top").alias(name))
    asked = rows.withColumns({"__hour": hour(F.col(at)), "__at": F.col(at), name: F.lit(None).cast(top_type), "__asked": F.lit(True)})

    last = seen.groupBy(*KEYS, "__hour").agg(F.max_by(name, "__at").alias(name))
    hours = last.unionByName(asked.groupBy(*KEYS, "__hour").agg(F.first(name).alias(name)))
    hours = hours.groupBy(*KEYS, "__hour").agg(F.first(name, ignorenulls=True).alias(name))
    earlier = Window.partitionBy(*KEYS).orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(*KEYS, "__hour", (F.col("__hour") * HOUR_US - 1).alias("__at"), F.last(name, ignorenulls=True).over(earlier).alias(name))

    merged = asked.unionByName(seen, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    order = Window.partitionBy(*KEYS, "__hour").orderBy("__at", F.col("__asked").asc_nulls_first())
    found = merged.withColumn(name, F.last(name, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return found.filter("__asked").drop("__hour", "__at", "__asked")


def trade_cost_analysis(prints: DataFrame, snapshots: DataFrame, later_seconds: float = 5.0) -> DataFrame:
    """Quoted, effective and realised spread and price impact per exchange, symbol and UTC hour.

    In basis points of the mid at the trade, weighted by amount. Only trades with a known side and a quote are
    measured; ``trades`` counts all valid ones.
    """
    order = F.struct("arrival_us", "bids_text", "asks_text")
    quotes = sized_book(snapshots).groupBy(*KEYS, "ts_us").agg(F.max_by(F.struct("best_bid", "best_ask"), order).alias("top"))
    trades = valid_trades(prints).select(*KEYS, F.col("timestamp").alias("trade_us"), "side", "price", "amount")
    now = with_latest_quote(trades, "trade_us", quotes, "now")
    rows = with_latest_quote(now.withColumn("later_us", F.col("trade_us") + int(later_seconds * 1_000_000)), "later_us", quotes, "later")

    sign = F.when(F.col("side") == "buy", 1.0).when(F.col("side") == "sell", -1.0)
    mid = (F.col("now.best_bid") + F.col("now.best_ask")) / 2
    later = (F.col("later.best_bid") + F.col("later.best_ask")) / 2
    unit = F.lit(10_000.0) / mid
    costs = {
        "quoted": unit * (F.col("now.best_ask") - F.col("now.best_bid")),
        "effective": unit * 2 * sign * (F.col("price") - mid),
        "realised": unit * 2 * sign * (F.col("price") - later),
        "impact": unit * 2 * sign * (later - mid),
    }
    measured = sign.isNotNull() & F.col("now").isNotNull()
    weight = F.when(measured, F.col("amount"))
    start = F.timestamp_micros((F.floor(F.col("trade_us") / F.lit(HOUR_US)) * HOUR_US).cast("bigint"))
    return rows.groupBy(*KEYS, start.alias("hour")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(measured).alias("measured"),
        *[(F.sum(weight * cost) / F.sum(weight)).alias(name) for name, cost in costs.items()],
    )
