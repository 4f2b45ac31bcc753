"""Import of a downloaded archive into typed, partitioned stores."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.time import micros_date
from tickframe.plans.replay import build_replay_bars, trade_book_day_pairing, write_replay_bars
from tickframe.sources.archive import DATA_TYPES, FILE, LINE, archive_files, read_archive, unreadable_files
from tickframe.sources.book import BOOK_COLUMNS, parse_book, unparseable_sides
from tickframe.sources.stores import DAY_KEYS, read_store, replace_days
from tickframe.sources.trades import trade_reject_reason, type_trades

ARCHIVE_COLUMNS = [
    "exchange", "symbol", "data_type", "date", "ts", "arrival_ts", "id", "side", "price", "amount", "best_bid", "bid_size", "best_ask", "ask_size",
]
STORES = {"trades": "trades", "book_snapshot_25": "books"}
# What became of a line.
OUTCOME, STORED, REJECTED, BAD_LINE = "outcome", "stored", "rejected", "bad_line"


def _judged_trades(lines: DataFrame) -> DataFrame:
    """Typed trades with what becomes of them and, if they are not stored, why."""
    typed = type_trades(lines.withColumn("reason", trade_reject_reason(lines)), ["reason", FILE, LINE])
    return typed.withColumn(OUTCOME, F.when(F.col("reason").isNull(), STORED).otherwise(REJECTED))


def _judged_books(lines: DataFrame) -> DataFrame:
    """Typed snapshots; one with a side that cannot be parsed is there twice, stored and rejected, its text with the latter."""
    typed = parse_book(lines, [FILE, LINE]).withColumns({"date": micros_date(F.col("ts_us")), "reason": unparseable_sides()})
    outcomes = F.when(F.col("reason").isNull(), F.array(F.lit(STORED))).otherwise(F.array(F.lit(STORED), F.lit(REJECTED)))
    # A line that does not fit the schema is no snapshot and stays single.
    outcomes = F.when(F.col(LINE).isNull(), outcomes).otherwise(F.array(F.lit(BAD_LINE)))
    each = typed.select("*", F.explode(outcomes).alias(OUTCOME))
    only_rejected = {c: F.when(F.col(OUTCOME) == REJECTED, F.col(text)) for c, text in (("bids", "bids_text"), ("asks", "asks_text"), ("reason", "reason"))}
    return each.withColumns(only_rejected).select(*BOOK_COLUMNS, "date", "bids", "asks", "reason", FILE, LINE, OUTCOME)


def _judged(lines: DataFrame, data_type: str) -> DataFrame:
    rows = (_judged_trades if data_type == "trades" else _judged_books)(lines)
    bad = F.col(LINE).isNotNull()
    # What such a line says of its market and day cannot be relied on.
    rows = rows.withColumns({c: F.when(~bad, F.col(c)) for c in DAY_KEYS} | {FILE: F.when(bad, F.col(FILE))})
    return rows.withColumns({OUTCOME: F.when(bad, BAD_LINE).otherwise(F.col(OUTCOME)), "reason": F.when(bad, "does not fit the schema").otherwise(F.col("reason"))})


def import_archive_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Load an archive of trades and order books into typed stores below ``out``; return the rows of both.

    ``trades`` and ``books`` are partitioned by outcome, exchange, symbol and date: ``outcome=stored`` holds the typed
    rows, ``outcome=rejected`` the trades and snapshots that cannot be used, with the reason. Beside them lie the lines
    that do not fit the schema (``bad_lines``), the files that do not unpack (``unreadable``, left out whole) and the
    trade days without a book (``unpaired``). A rerun replaces the dates that the archive covers.
    """
    keys = [OUTCOME, *DAY_KEYS]

    def land(data_type: str) -> DataFrame:
        """The rows of one data type, each file's lines read, typed and sorted out in one go."""
        damaged_path, path = os.path.join(out, "unreadable", data_type), os.path.join(out, STORES[data_type])
        unreadable_files(spark, root, data_type).write.mode("overwrite").parquet(damaged_path)
        damaged = spark.read.parquet(damaged_path).select(FILE)
        rows = _judged(read_archive(spark, root, data_type).join(damaged, on=FILE, how="left_anti"), data_type)
        # Bad lines have no date, and those of an earlier run go even if there are none now.
        covered = rows.select("date").union(spark.range(1).select(F.lit(None).cast("date")))
        # Each file holds one day, so the lines of a day already lie together.
        replace_days(rows, path, covered, keys, spread=False)
        landed = read_store(spark, path, keys, rows.schema)
        bad = landed.filter(F.col(OUTCOME) == BAD_LINE).select(FILE, LINE, "reason")
        bad.write.mode("overwrite").parquet(os.path.join(out, "bad_lines", data_type))
        return landed.filter(F.col(OUTCOME) != BAD_LINE)

    # Side by side, so that the last tasks of one step do not leave the cluster idle.
    with ThreadPoolExecutor(len(DATA_TYPES)) as pool:
        trades, books = pool.map(land, ("trades", "book_snapshot_25"))
    prints, snapshots = (rows.withColumn("timestamp", F.unix_micros("ts")) for rows in (trades, books.filter(F.col(OUTCOME) == STORED)))
    unpaired = trade_book_day_pairing(prints, snapshots).filter(~F.col("has_book"))
    unpaired.write.mode("overwrite").parquet(os.path.join(out, "unpaired"))

    stored = lambda rows, data_type: rows.filter(F.col(OUTCOME) == STORED).withColumn("data_type", F.lit(data_type))
    typed = stored(trades, "trades").unionByName(stored(books, "book_snapshot_25"), allowMissingColumns=True)
    return typed.select(ARCHIVE_COLUMNS)


def archive_replay_job(
    spark: SparkSession, root: str, out: str, exchange: str, symbol: str | None = None,
    start: dt.date | str | None = None, end: dt.date | str | None = None, every: int | str = "100ms",
) -> DataFrame:
    """Build replay bars straight from the archive's files of one exchange, one or all symbols and a range of dates.

    Only these files are opened. The bars are stored below ``out`` by exchange, symbol and date; files that do not
    unpack are left out and listed in ``unreadable``. Returns one row per symbol and date with a trades file:
    ``status`` is ``built``, ``no_book`` (no order-book file) or ``empty``, with figures of the day's bars.
    """
    chosen = {data_type: archive_files(spark, root, data_type, exchange, symbol, start, end) for data_type in DATA_TYPES}
    landed = {}
    for data_type, files in chosen.items():
        damaged_path, lines_path = os.path.join(out, "unreadable", data_type), os.path.join(out, "lines", data_type)
        unreadable_files(spark, root, data_type, files).write.mode("overwrite").parquet(damaged_path)
        lines = read_archive(spark, root, data_type, files).join(spark.read.parquet(damaged_path), FILE, "left_anti")
        lines.filter(F.col(LINE).isNull()).select(DATA_TYPES[data_type].names).write.mode("overwrite").parquet(lines_path)
        landed[data_type] = spark.read.parquet(lines_path)
    bars_path = os.path.join(out, "bars")
    bars = build_replay_bars(landed["trades"], landed["book_snapshot_25"], every, need_sizes=True)
    write_replay_bars(bars, bars_path, landed["trades"].select(micros_date(F.col("timestamp")).alias("date")))

    table = lambda files: spark.createDataFrame([f[:3] for f in files], "exchange string, symbol string, date date").distinct()
    days = table(chosen["trades"]).join(table(chosen["book_snapshot_25"]).withColumn("book", F.lit(True)), ["exchange", "symbol", "date"], "left")
    figures = {
        "first_ts": F.min("ts"), "last_ts": F.max("ts"), "amount": F.sum("amount"), "mean_spread": F.avg("spread"), "mean_volatility": F.avg("volatility"),
    }
    stored = read_store(spark, bars_path, schema=bars.schema)
    by_day = stored.groupBy("exchange", "symbol", "date").agg(F.count("*").alias("bars"), *[c.alias(n) for n, c in figures.items()])
    days = days.join(by_day, ["exchange", "symbol", "date"], "left")
    status = F.when(F.col("bars") > 0, "built").when(F.col("book").isNull(), "no_book").otherwise("empty")
    return days.select("exchange", "symbol", "date", status.alias("status"), F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"), *figures)
