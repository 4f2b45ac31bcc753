"""Stores after reruns: nothing is lost, left behind or changed in type. All rows are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from helpers import DAY0, DAY0_US
from tickframe import schemas
from tickframe.plans import candles
from tickframe.sources import klines, logs
from tickframe.streaming import sources, volatility

DAY_US = 86_400_000_000


def _frame(spark, schema, rows):
    """Rows given as dictionaries; columns left out are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def _prints(spark, rows):
    """rows: (symbol, day, price, amount)."""
    return _frame(spark, schemas.TABLES["trade_prints"], [
        {"exchange": "kestrel", "symbol": s, "timestamp": DAY0_US + day * DAY_US + i, "id": str(i), "price": p, "amount": a}
        for i, (s, day, p, a) in enumerate(rows)
    ])


def _page(spark, page_id, arrays):
    return _frame(spark, schemas.TABLES["kline_pages"], [
        {"page_id": page_id, "exchange": "kestrel", "symbol": "0700", "bar_interval": "1m", "fetched_at": DAY0.replace(hour=page_id), "body": json.dumps(arrays)}
    ])


def test_candles_applied_twice_and_short_arrays(spark, scratch):
    open_ms = DAY0_US // 1000
    candle = [open_ms, "1", "3", "1", "2", "1000000", open_ms + 59_999, "1", 7, "1", "1", "0"]
    good, short = _page(spark, 1, [candle]), _page(spark, 2, [[open_ms]])
    stored = klines.kline_upsert_job(spark, [("1", good), ("2", short), ("1", good)], scratch).collect()
    assert [(r.symbol, r.close, r.page_id) for r in stored] == [("0700", 2.0, 1)]


def test_busy_candle_is_spread_evenly(spark):
    row = spark.range(1).select(
        F.lit("x").alias("exchange"), F.lit("y").alias("symbol"), F.timestamp_micros(F.lit(DAY0_US)).alias("open_time"), F.lit(1.0).alias("mid"),
        F.lit(1.0).alias("spread"), F.lit(1_000_000.0).alias("volume"), F.lit(1.0).alias("volatility"), F.lit(5).alias("trades"),
    )
    got = [(r.tick_index, r.us) for r in candles.candle_upsample(row).select("tick_index", F.unix_micros("ts").alias("us")).collect()]
    assert sorted(got) == [(i, DAY0_US + i * 6000) for i in range(10_000)]


def test_log_batches_in_different_column_orders(spark, scratch):
    log = spark.createDataFrame([("0042", 1, 2.0)], "run_id string, step int, loss double")
    logs.append_log(log, scratch, "training", "a", ["step", "loss"])
    path = logs.append_log(log, scratch, "training", "b", ["loss", "step"])
    assert [tuple(r) for r in logs.read_log(spark, path, log.schema).collect()] == [("0042", 1, 2.0)] * 2
    with pytest.raises(ValueError):
        logs.append_log(log.drop("loss"), scratch, "training", "c")


def test_evaluation_documents_name_their_agent_and_replace_older_ones(spark, scratch):
    for agents in (["ppo", "0042"], ["ppo"]):
        report = spark.createDataFrame([(a, 1.5) for a in agents], "strategy string, mean_pnl double")
        docs = logs.evaluation_documents(report, "strategy", {"baseline": "fixed_spread"})
        path, _ = logs.write_evaluation_documents(docs, scratch)
        assert sorted(r.agent for r in logs.read_evaluation_documents(spark, path).collect()) == sorted(agents)
    assert json.loads(spark.read.text(path).first()[0])["agent"] == "ppo"


@pytest.mark.parametrize("folder", [True, False])
def test_stream_reads_folder_tables_in_landed_order(spark, scratch, folder):
    rows = [{"symbol": "A", "timestamp": DAY0, "midprice": 9.0}, {"symbol": "A", "timestamp": DAY0, "midprice": 5.0}]
    landed = _frame(spark, schemas.TABLES["quote_ticks"], rows).coalesce(1)
    if folder:
        landed.write.parquet(f"{scratch}/in/quote_ticks.parquet")
    else:
        landed.toPandas().to_parquet(_made(f"{scratch}/in") + "/quote_ticks.parquet", coerce_timestamps="us")
        landed.toPandas().to_parquet(f"{scratch}/in/quote_ticks_old.parquet", coerce_timestamps="us")
    feed = sources.read_stream(spark, f"{scratch}/in", "quote_ticks", with_position=True)
    volatility.start_volatility(feed, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    assert [r.midprice for r in volatility.read_volatility(spark, f"{scratch}/out").collect()] == [9.0]
    assert volatility.read_dropped(spark, f"{scratch}/out").first().dropped == 1


def _made(path):
    import os

    os.makedirs(path)
    return path
