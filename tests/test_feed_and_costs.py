"""Hand-computed cases of attribution, calibrated fills, the unified feed and quotes carried over gaps."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from tickframe.operators.attribution import fill_markouts, pnl_attribution
from tickframe.operators.quotes import calibrated_expected_fills
from tickframe.operators.trade_costs import with_latest_quote
from tickframe.plans.feed import conform_source


def backtest(spark, mids, price):
    """One episode with these mids and a bid of 10 filled on step 1."""
    n = len(mids)
    steps = spark.createDataFrame([("r", i, 0, i, n, "s", "X", m) for i, m in enumerate(mids)],
                                  "run_id string, step bigint, episode bigint, step_in_episode bigint, episode_steps bigint, strategy string, symbol string, mid double")
    fills = spark.createDataFrame([("r", 0, 1, "s", "X", "bid", price, 10.0, mids[1])],
                                  "run_id string, episode bigint, fill_step bigint, strategy string, symbol string, side string, price double, size double, fill_mid double")
    return steps, fills


def test_profit_is_edge_plus_inventory(spark):
    row = pnl_attribution(*backtest(spark, [100.0, 101.0, 103.0], 99.0)).first()
    assert (row.fills, row.edge_pnl, row.inventory_pnl, row.final_pnl) == (1, 20.0, 20.0, 40.0)
    assert row.net_pnl == pytest.approx(40.0 - 0.099)


def test_fill_on_the_last_step_is_never_marked(spark):
    row = pnl_attribution(*backtest(spark, [100.0, 101.0], 99.0)).first()
    assert (row.fills, row.final_pnl, row.fees) == (0, 0.0, 0.0)


def test_markouts_count_only_running_episodes(spark):
    rows = {r.horizon: r for r in fill_markouts(*backtest(spark, [100.0, 100.0, 98.0], 99.0), [1, 5]).collect()}
    assert (rows[1].edge, rows[1].markout, rows[1].adverse, rows[1].adverse_share) == (1.0, -1.0, 2.0, 1.0)
    assert rows[5].fills == 0 and rows[5].edge is None


def test_calibrated_fills_use_the_symbols_curve(spark):
    steps = spark.createDataFrame([("r", 0, "X", 10.0, 0.1, 2, 0, 0), ("r", 1, "Y", 10.0, 0.1, 2, 0, 0)],
                                  "run_id string, step bigint, symbol string, mid double, spread double, action_bid_off int, action_ask_off int, action_size_idx int")
    curves = spark.createDataFrame([("Y", 1.0, 2.0)], "symbol string, alpha double, beta double")
    rows = {r.side: r for r in calibrated_expected_fills(steps, curves).collect()}
    assert rows["bid"].expected_size == pytest.approx(8.5 * (0.8 * math.exp(-0.5) + math.exp(-2.0)))
    assert rows["ask"].expected_size == pytest.approx(8.5 * 1.8) and rows["ask"].quotes == 2


def test_sources_get_defaults_only_for_absent_columns(spark):
    rows = spark.createDataFrame([("X", 1.0, 0.1, None), ("X", float("nan"), 0.1, 5.0), ("X", None, 0.1, 5.0)], "symbol string, midprice double, spread double, bid_size double")
    (row,) = conform_source(rows.withColumn("ts", F.timestamp_micros(F.lit(0))), "crypto", 1000.0).collect()
    assert (row.source, row.exchange, row.bid_size, row.ask_size, row.trades) == ("crypto", None, None, 1000.0, 0)


def test_quotes_carry_over_hours_and_midnight(spark):
    start = int(dt.datetime(2025, 6, 2, 21, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    hour = 3_600_000_000
    quotes = spark.createDataFrame([("e", "X", start, (1.0,)), ("e", "X", start + 2 * hour, (2.0,)), ("e", "Y", start, (9.0,))], "exchange string, symbol string, ts_us bigint, top struct<p: double>")
    asked = spark.createDataFrame([("e", "X", start + t) for t in (-1, 0, hour, 2 * hour - 1, 2 * hour, 9 * hour)] + [("e", "Z", start)], "exchange string, symbol string, at bigint")
    found = [(r.symbol, r.at - start, r.q and r.q.p) for r in with_latest_quote(asked, "at", quotes, "q").orderBy("symbol", "at").collect()]
    assert found == [("X", -1, None), ("X", 0, 1.0), ("X", hour, 1.0), ("X", 2 * hour - 1, 1.0), ("X", 2 * hour, 2.0), ("X", 9 * hour, 2.0), ("Z", 0, None)]
