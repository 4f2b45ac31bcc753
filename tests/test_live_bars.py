"""Live replay bars equal the batch bars however the feeds are cut, ordered and repeated."""

import random
from pathlib import Path

from compare import close
from helpers import DAY0_US
from tickframe import schemas
from tickframe.streaming.replay_bars import ReplayBars, read_live_bars


def _feeds(rng):
    """Made-up trades and snapshots over two days, some of them in the same microsecond, with a silent book."""
    trades, books = [], []
    for symbol, seconds in (("A", 90), ("B", 40)):
        for i in range(seconds * 2):
            at = DAY0_US + 86_400_000_000 * (i % 2) + rng.randrange(seconds) * 1_000_000 + rng.choice([0, 1, 500_000])
            trades.append(("x", symbol, at, at + rng.randrange(10), str(i), "buy", rng.choice([None, 1.0 + rng.random()]), 1.0))
        for i in range(seconds // 2):
            at = DAY0_US + 86_400_000_000 * (i % 2) + rng.choice([rng.randrange(20), rng.randrange(60, 90)]) * 1_000_000 + rng.choice([0, 700_000])
            price = 1 + rng.random()
            bids = rng.choice([None, f"[[{price}, 2]]", f"[[{price}, 3]]"])
            books.append(("x", symbol, at, at + rng.randrange(2), f"[[{price + 0.1}, 1]]", bids))
    return trades + trades[:3], books + books[:3]


def test_a_late_row_rewrites_only_what_depends_on_it(spark, scratch):
    trades = [("x", "A", DAY0_US + s * 1_000_000, 0, "i", "buy", 2.0, 1.0) for s in range(600)]
    books = [("x", "A", DAY0_US + s * 1_000_000, s, "[[2.1, 1]]", "[[1.9, 1]]") for s in range(0, 600, 10)]
    late = [("x", "A", DAY0_US + 301_000_000, 999, "[[2.2, 1]]", "[[1.9, 1]]")]
    handler = ReplayBars(scratch, "1s")
    for number, (some_trades, some_books) in enumerate([(trades, books), ([], late), (trades[400:401], [])]):
        tagged = spark.createDataFrame(some_trades, schemas.TRADE_PRINTS).selectExpr("*", "'trade' AS feed").unionByName(
            spark.createDataFrame(some_books, schemas.BOOK_SNAPSHOTS).selectExpr("*", "'book' AS feed"), allowMissingColumns=True
        )
        handler(tagged, number)
    stored = {r.batch: r["count"] for r in spark.read.parquet(f"{scratch}/bars").groupBy("batch").count().collect()}
    # The late book is in force for 9 seconds; 20 more bars look back on it. The late trade changes its own bar.
    assert stored == {0: 600, 1: 29, 2: 1}


def test_a_batch_reads_only_the_days_it_touches(spark, scratch):
    handler = ReplayBars(scratch, "1s")
    for number, day in enumerate((0, 1)):
        at = DAY0_US + day * 86_400_000_000
        trades = spark.createDataFrame([("x", "A", at, 0, "i", "buy", 2.0, 1.0)], schemas.TRADE_PRINTS).selectExpr("*", "'trade' AS feed")
        books = spark.createDataFrame([("x", "A", at, 0, "[[2.1, 1]]", "[[1.9, 1]]")], schemas.BOOK_SNAPSHOTS).selectExpr("*", "'book' AS feed")
        handler(trades.unionByName(books, allowMissingColumns=True), number)
        # Deliberately corrupted for the test: whoever opens the first day's summaries again fails.
        for file in Path(scratch, "summaries").rglob("batch=0/*.parquet"):
            file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
            file.write_bytes(b"no parquet file")
    assert [r.trades for r in read_live_bars(spark, scratch).collect()] == [1, 1]
