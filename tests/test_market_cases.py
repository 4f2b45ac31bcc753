"""Hand-computed cases and laws for trades, book, bars, replay bars, ticks and candles."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import DAY0_US
from tickframe import schemas
from tickframe.plans import candles, ticks
from tickframe.sources import klines

S = 1_000_000


def _prints(spark, rows):
    # Made-up prints: (second offset, price, amount).
    return spark.createDataFrame(
        [("ex", "AAA-USD", DAY0_US + int(sec * S), DAY0_US + int(sec * S) + 10, str(i), "buy", p, a)
         for i, (sec, p, a) in enumerate(rows)],
        schemas.TRADE_PRINTS,
    )


def _book(spark, rows):
    # Made-up snapshots: (second offset, bid, ask, bid size, ask size).
    return spark.createDataFrame(
        [("ex", "AAA-USD", DAY0_US + int(sec * S), DAY0_US + int(sec * S) + 5, f"[[{a}, {asz}]]", f"[[{b}, {bsz}]]")
         for sec, b, a, bsz, asz in rows],
        schemas.BOOK_SNAPSHOTS,
    )


def test_tick_rounding_half_to_even(spark):
    df = spark.createDataFrame([(1.25,), (1.75,)], "x double")
    assert [r.y for r in df.select(ticks.snap(F.col("x"), 0.5).alias("y")).collect()] == [1.0, 2.0]


def test_kline_merge_is_idempotent_and_split_independent(spark, data_dir, scratch):
    from tickframe.sources.tables import read_table

    pages = read_table(spark, f"{data_dir}/sf0.01", "kline_pages")
    whole = klines.kline_ingest(pages)
    ids = sorted(r.page_id for r in pages.select("page_id").collect())
    mid = ids[len(ids) // 2]
    b1, b2 = pages.filter(F.col("page_id") < mid), pages.filter(F.col("page_id") >= mid)
    merged = klines.kline_upsert_job(spark, [("2", b2), ("1", b1), ("1-again", b1)], f"{scratch}/candles")
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0
    bodies = {r.page_id: r.body for r in pages.collect()}
    rejected = {r.page_id for r in klines.rejected_pages(pages).collect()}
    assert rejected == {p for p, body in bodies.items() if not (body or "").lstrip().startswith("[")}


def test_candle_features_drop_warmup(spark, data_dir):
    from tickframe.sources.tables import read_table

    c = klines.kline_ingest(read_table(spark, f"{data_dir}/sf0.01", "kline_pages"))
    f = candles.candle_features(c)
    per_series = c.groupBy("exchange", "symbol").count().collect()
    kept = {(r.exchange, r.symbol): r["count"] for r in f.groupBy("exchange", "symbol").count().collect()}
    for r in per_series:
        assert kept.get((r.exchange, r.symbol), 0) == max(0, r["count"] - 20)
