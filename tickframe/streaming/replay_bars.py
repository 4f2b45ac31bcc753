"""Replay bars kept up to date while trades and order books arrive, however late.

Both feeds are one stream. Each micro-batch (``foreachBatch``):

1. reduces its rows to one summary per bar label: traded amount and value, and the latest snapshot first
   visible there. Summaries of different batches merge by adding up and taking the latest, so the order of
   arrival does not matter. They are stored by date and batch; a batch that is repeated after a restart
   replaces its own and counts nothing twice;
2. reads the summaries of the days it touched and finds the first bar that it can have changed;
3. rebuilds the bars from there on, with the 21 bars before as context, and stores those that differ: bars
   with new trades, bars whose book is a new snapshot, up to 20 bars after these (their returns and
   volatility look back that far), and bars by which the day has grown.

The current bar of a label is the one from the latest batch that stored it.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.functions.time import bucket_end_label, bucket_start, interval_micros, micros_date
from tickframe.operators.bars import BOOK_TOP
from tickframe.operators.daygrid import fill_day_grid
from tickframe.plans.replay import REPLAY_COLUMNS, bars_of_grid
from tickframe.sources.book import parse_book
from tickframe.sources.stores import DAY_KEYS
from tickframe.sources.trades import is_valid_trade

# A bar's volatility looks back on 20 returns, that is on the mid prices of the 20 bars before it.
LOOK_BACK = 20
TRADE = "trade"
SNAPSHOT_ORDER = ["ts_us", "arrival_us", "bids_text", "asks_text"]


def label_summaries(rows: DataFrame, width: int) -> DataFrame:
    """What bars need to know of raw rows of both feeds, told apart by ``feed``: one row per day and label.

    ``amount`` and ``value`` sum up the label's valid trades. ``seen`` is the latest snapshot first visible at the
    label (ties as in the batch bars), ``lo`` and ``hi`` are the first and last bucket that the rows fall in.
    """
    trade = F.col("feed") == TRADE
    # Both feeds go through together, so that a batch is read once.
    usable = rows.where(~trade | is_valid_trade())
    parsed = parse_book(usable, ["feed", "price", "amount"])
    sized = functools.reduce(Column.__and__, (F.col(c).isNotNull() for c in BOOK_TOP))
    parsed = parsed.where(trade | sized)
    bucket = bucket_start(F.col("ts_us"), width)
    label = F.when(trade, bucket).otherwise(bucket_end_label(F.col("ts_us"), width))
    return parsed.groupBy("exchange", "symbol", micros_date(F.col("ts_us")).alias("date"), label.alias("label_us")).agg(
        F.sum(F.when(trade, F.col("amount"))).alias("amount"), F.sum(F.when(trade, F.col("price") * F.col("amount"))).alias("value"),
        F.max(F.when(~trade, F.struct(*SNAPSHOT_ORDER, *BOOK_TOP))).alias("seen"), F.min(bucket).alias("lo"), F.max(bucket).alias("hi"),
    )


def corrected_bars(summaries: DataFrame, batch_id: int, width: int) -> DataFrame:
    """Bars that the summaries of ``batch_id`` add or change, given all summaries of the days they touch."""
    new = F.col("batch") == batch_id
    merged = summaries.repartition(*DAY_KEYS).groupBy(*DAY_KEYS, "label_us").agg(
        F.sum("amount").alias("amount"), F.sum("value").alias("value"), F.max("seen").alias("seen"),
        F.min("lo").alias("__lo"), F.max("hi").alias("__hi"),
        F.max(new).alias("touched"), F.max(new & F.col("seen").isNotNull()).alias("new_book"),
        F.max(F.when(~new, F.col("hi"))).alias("old_hi"),
        F.max(~new & F.col("amount").isNotNull()).alias("old_trade"), F.max(~new & F.col("seen").isNotNull()).alias("old_book"),
    )
    # The texts only decided between snapshots of the same moment; the windows need not carry them.
    merged = merged.withColumn("seen", F.when(F.col("seen").isNotNull(), F.struct(*[F.col(f"seen.{c}").alias(c) for c in BOOK_TOP])))
    day = Window.partitionBy(*DAY_KEYS)
    has = lambda column: F.max(F.col(column).isNotNull()).over(day)
    # A day without trades or without books has no bars yet, so all of them are new.
    had_bars = F.max("old_trade").over(day) & F.max("old_book").over(day)
    first_touched = F.min(F.when(F.col("touched"), F.col("label_us"))).over(day)
    old_end = F.max("old_hi").over(day)
    paired = merged.withColumns({
        "paired": has("amount") & has("seen"), "old_end": F.when(had_bars, old_end),
        "since": F.when(had_bars, F.least(first_touched, old_end + width)),
    }).where("paired")
    # Of what lies before the context only the book then in force matters.
    context = F.col("since") - (LOOK_BACK + 1) * width
    earlier = F.col("label_us") <= context
    in_force = F.max(F.when(earlier & F.col("seen").isNotNull(), F.col("label_us"))).over(day)
    kept = paired.withColumns({"earlier": F.coalesce(earlier, F.lit(False)), "in_force": in_force}).where("NOT earlier OR label_us = in_force")
    start = F.col("since") - (LOOK_BACK + 1) * width
    placed = kept.withColumns({c: F.when(F.col("earlier"), start).otherwise(F.col(c)) for c in ("label_us", "__lo", "__hi")})
    top = F.struct(*[F.col(f"seen.{c}").alias(c) for c in BOOK_TOP], "new_book", "since", "old_end")
    sparse = placed.select(*DAY_KEYS, "label_us", F.when(F.col("seen").isNotNull(), top).alias("__top"), "__lo", "__hi", "amount", "value", "touched")
    dense = fill_day_grid(sparse, DAY_KEYS, width, ["amount", "value", "touched"])
    carried = dense.withColumns({c: F.col(f"__top.{c}") for c in ("new_book", "since", "old_end")})
    bars = bars_of_grid(carried, ["touched", "new_book", "since", "old_end"])
    so_far = Window.partitionBy(*DAY_KEYS).orderBy("label_us").rowsBetween(Window.unboundedPreceding, 0)
    # Every label has a bar, so the distance in time tells how many bars ago a new book was last in force.
    last_new = F.last(F.when(F.col("new_book"), F.col("label_us")), ignorenulls=True).over(so_far)
    looks_back = F.coalesce(F.col("label_us") - last_new <= LOOK_BACK * width, F.lit(False))
    changed = F.coalesce("touched", F.lit(False)) | looks_back | (F.col("label_us") > F.col("old_end"))
    bars = bars.withColumn("changed", F.col("since").isNull() | (F.col("label_us") >= F.col("since")) & changed)
    return bars.where("changed").select(*REPLAY_COLUMNS)


class ReplayBars:
    """``foreachBatch`` handler keeping label summaries and bars below ``root``."""

    def __init__(self, root: str, every: int | str):
        self.width = interval_micros(every)
        self.summaries = os.path.join(root, "summaries")
        self.bars = os.path.join(root, "bars")

    @staticmethod
    def _store(rows: DataFrame, path: str, batch_id: int) -> None:
        placed = rows.withColumn("batch", F.lit(batch_id).cast("bigint")).hint("rebalance", "date")
        placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date", "batch").parquet(path)

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        summaries = label_summaries(rows, self.width)
        self._store(summaries, self.summaries, batch_id)
        schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in summaries.schema)}, batch bigint"
        stored = spark.read.schema(schema).parquet(self.summaries).where(F.col("batch") <= batch_id)
        new = stored.where(F.col("batch") == batch_id)
        # Dates are folders: those that the batch did not touch are not opened, however long the history.
        dates = [r.date for r in new.select("date").distinct().collect()]
        of_days = stored.where(F.col("date").isin(dates)).join(new.select(*DAY_KEYS).distinct(), DAY_KEYS, "left_semi")
        self._store(corrected_bars(of_days, batch_id, self.width), self.bars, batch_id)


def start_replay_bars(prints: DataFrame, snapshots: DataFrame, root: str, every: int | str = "100ms", available_now: bool = True) -> StreamingQuery:
    """Keep the bars below ``root`` up to date from two streams; a restart goes on where the last run stopped."""
    tagged = lambda stream, feed: stream.withColumn("feed", F.lit(feed))
    both = tagged(prints, TRADE).unionByName(tagged(snapshots, "book"), allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(ReplayBars(root, every)).option("checkpointLocation", os.path.join(root, "_checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_live_bars(spark: SparkSession, root: str) -> DataFrame:
    """The current bars: of each label, the version that the latest batch stored."""
    stored = spark.read.parquet(os.path.join(root, "bars"))
    # A batch stores a label at most once, so dates with bars of one batch only have nothing to choose from.
    batches = stored.select("date", "batch").distinct().groupBy("date").count()
    several = F.col("date").isin([r.date for r in batches.where("count > 1").collect()])
    rest = [c for c in REPLAY_COLUMNS if c not in (*DAY_KEYS, "ts")]
    latest = stored.where(several).groupBy(*DAY_KEYS, "ts").agg(F.max_by(F.struct(*rest), "batch").alias("bar"))
    latest = latest.select(*[F.col(c if c in latest.columns else f"bar.{c}").alias(c) for c in REPLAY_COLUMNS])
    return stored.where(~several).select(*REPLAY_COLUMNS).unionByName(latest)
