"""Daily checks of landed trades and order books: damage, outliers and silence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.time import micros_date
from tickframe.sources.book import parse_book
from tickframe.sources.stores import DAY_KEYS
from tickframe.sources.trades import trade_reject_reason


def _trade_days(prints: DataFrame, outlier_share: float) -> DataFrame:
    day = micros_date(F.col("timestamp")).alias("date")
    distinct = prints.groupBy(*prints.columns).agg(F.count(F.lit(1)).alias("n"))
    # One row per price of a day from here on, so that medians and outliers see little data.
    prices = distinct.select("*", day, trade_reject_reason(prints).isNull().alias("valid")).groupBy(*DAY_KEYS, "price", "valid").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("repeats")
    )
    medians = prices.filter("valid").groupBy(*DAY_KEYS).agg(F.percentile("price", F.lit(0.5), F.col("n")).alias("median"))
    off = F.abs(F.col("price") - F.col("median")) > F.lit(outlier_share) * F.col("median")
    return prices.join(medians, on=DAY_KEYS, how="left").groupBy(*DAY_KEYS).agg(
        F.sum("n").alias("trade_rows"),
        F.sum("repeats").alias("trade_repeats"),
        F.sum(F.when(~F.col("valid"), F.col("n"))).alias("invalid_trades"),
        F.sum(F.when(F.col("valid") & off, F.col("n"))).alias("outlier_trades"),
    )


def _book_days(snapshots: DataFrame) -> DataFrame:
    usable = F.col("best_bid").isNotNull() & F.col("bid_size").isNotNull() & F.col("best_ask").isNotNull() & F.col("ask_size").isNotNull()
    # Texts are compared by digest, so the level lists themselves are not shuffled.
    texts = F.sha2(F.to_json(F.struct("bids_text", "asks_text")), 256)
    distinct = parse_book(snapshots).select(
        "exchange", "symbol", micros_date(F.col("ts_us")).alias("date"), "ts_us", "arrival_us", texts.alias("texts"),
        usable.alias("usable"), F.coalesce(usable & (F.col("best_bid") >= F.col("best_ask")), F.lit(False)).alias("crossed"),
    ).groupBy(*DAY_KEYS, "ts_us", "arrival_us", "texts", "usable", "crossed").agg(F.count(F.lit(1)).alias("n"))
    moments = distinct.groupBy(*DAY_KEYS, "ts_us").agg(
        F.sum("n").alias("rows"),
        F.sum(F.col("n") - 1).alias("repeats"),
        F.sum(F.when(~F.col("usable"), F.col("n"))).alias("unusable"),
        F.sum(F.when(F.col("crossed"), F.col("n"))).alias("crossed"),
        F.max(F.when(F.col("usable"), F.col("ts_us"))).alias("usable_us"),
    )
    before = Window.partitionBy(*DAY_KEYS).orderBy("ts_us").rowsBetween(Window.unboundedPreceding, -1)
    gaps = moments.withColumn("gap_us", F.col("usable_us") - F.last("usable_us", ignorenulls=True).over(before))
    return gaps.groupBy(*DAY_KEYS).agg(
        F.sum("rows").alias("book_rows"),
        F.sum("repeats").alias("book_repeats"),
        F.sum("unusable").alias("unusable_books"),
        F.sum("crossed").alias("crossed_books"),
        (F.max("gap_us") / F.lit(1e6)).alias("longest_silence"),
    )


def feed_quality_report(prints: DataFrame, snapshots: DataFrame, outlier_share: float = 0.1) -> DataFrame:
    """One row per exchange, symbol and UTC day found in either feed.

    Counts rows, exact repeats, unusable rows, prices further than ``outlier_share`` from the day's median and
    crossed books, and gives the longest silence of the usable book in seconds. ``replayable`` tells whether the
    day has what replay bars need.
    """
    days = _trade_days(prints, outlier_share).join(_book_days(snapshots), on=DAY_KEYS, how="full")

    def count(name: str) -> F.Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint")

    trades = ["trade_rows", "trade_repeats", "invalid_trades", "outlier_trades"]
    books = ["book_rows", "book_repeats", "unusable_books", "crossed_books"]
    replayable = (count("trade_rows") > count("invalid_trades")) & (count("book_rows") > count("unusable_books"))
    return days.select(*DAY_KEYS, *[count(c).alias(c) for c in trades + books], "longest_silence", replayable.alias("replayable"))
