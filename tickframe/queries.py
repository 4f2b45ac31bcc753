"""Ready-to-run analyses over a folder of landed tables.

Each function takes a session and the folder holding ``<table>.parquet`` files and returns
a DataFrame; the functions that model a storing job write below the session's checkpoint
folder and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe import session as sess
from tickframe.operators import (
    attribution, episodes, feed_quality, fills, ledger, metrics, observations, quotes, sweeps, trade_costs, trajectories,
)
from tickframe.plans import backtest, calibration, candles, episode_windows, feed, online_scaling, ticks, training
from tickframe.functions.time import micros_date
from tickframe.schemas import TRAINING_LOG
from tickframe.sources import klines, logs, stores
from tickframe.sources.tables import read_table

HOUR = "1 hour"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# Market data -------------------------------------------------------------------------


def kline_ingest_query(spark: SparkSession, root: str) -> DataFrame:
    """Store one typed candle per exchange, symbol, interval and open time, and the pages without candles; return the candles."""
    return klines.ingest_pages_job(_t(spark, root, "kline_pages"), sess.scratch_path(spark, "kline_ingest"))


def kline_upsert_query(spark: SparkSession, root: str) -> DataFrame:
    """Apply landed pages day by day (UTC date of fetch) to a stored candle table."""
    pages = _t(spark, root, "kline_pages")
    days = sorted(r[0] for r in pages.select(micros_date(F.unix_micros("fetched_at"))).distinct().collect())

    def fetched_on(day: dt.date) -> DataFrame:
        # A range of the stored column, so the scan skips the other days' row groups.
        start = (day - dt.date(1970, 1, 1)).days * 86_400_000_000
        at = F.col("fetched_at")
        return pages.filter((at >= F.timestamp_micros(F.lit(start))) & (at < F.timestamp_micros(F.lit(start + 86_400_000_000))))

    batches = [(d.isoformat(), fetched_on(d)) for d in days]
    return klines.kline_upsert_job(spark, batches, sess.scratch_path(spark, "kline_upsert"))


def tick_replay_query(spark: SparkSession, root: str) -> DataFrame:
    """Store one-second step tables per symbol and day from tick features, with tick-size rounding; return them."""
    out = sess.scratch_path(spark, "tick_replay")
    ticks.write_tick_replay(ticks.build_tick_replay(_t(spark, root, "quote_ticks"), 1000, 0.01), out)
    return ticks.read_tick_replay(spark, out)


def candle_features_query(spark: SparkSession, root: str) -> DataFrame:
    """Range, returns and 20-candle volatility per candle after the warm-up."""
    return candles.candle_features(klines.kline_ingest(_t(spark, root, "kline_pages")))


def candle_upsample_query(spark: SparkSession, root: str) -> DataFrame:
    """Candles spread into evenly spaced synthetic ticks by volume."""
    rows = candles.candle_feature_rows(klines.kline_ingest(_t(spark, root, "kline_pages")))
    return candles.candle_upsample(rows, 100.0)


def feed_quality_report_query(spark: SparkSession, root: str) -> DataFrame:
    """Damage, outliers and silence of the trade and book feeds per exchange, symbol and day."""
    return feed_quality.feed_quality_report(_t(spark, root, "trade_prints"), _t(spark, root, "book_snapshots"))


def trade_cost_analysis_query(spark: SparkSession, root: str) -> DataFrame:
    """Quoted, effective and realised spread and price impact per exchange, symbol and hour."""
    return trade_costs.trade_cost_analysis(_t(spark, root, "dense_trades"), _t(spark, root, "dense_books"))


# Backtest ledger -----------------------------------------------------------------------


def _trace(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "step_trace")


def _fill_log(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "fill_log")


def _bt(spark: SparkSession, root: str, fee_bps: float = 0.0) -> backtest.Backtest:
    return backtest.rebuild(_trace(spark, root), _fill_log(spark, root), fee_bps)


def episode_split_query(spark: SparkSession, root: str) -> DataFrame:
    """Episode number, position and length of every logged step."""
    s = episodes.episode_split(_trace(spark, root))
    return s.select("run_id", "step", "episode", "step_in_episode", "episode_steps", "complete")


def order_latency_match_query(spark: SparkSession, root: str) -> DataFrame:
    """The step each logged action meets after one step of latency, within its episode."""
    return episodes.order_latency_match(episodes.episode_split(_trace(spark, root)), 1)


def latency_sweep_query(spark: SparkSession, root: str) -> DataFrame:
    """Share of logged actions still executing within their episode at latencies 1, 2, 5 and 10."""
    return episodes.latency_sweep(episodes.episode_split(_trace(spark, root)))


def fill_fees_query(spark: SparkSession, root: str) -> DataFrame:
    """Fills, notional and 1 bp fees per run and side."""
    steps = episodes.episode_split(_trace(spark, root))
    return ledger.fill_fees(ledger.attach_fills(_fill_log(spark, root), steps), 1.0)


def position_ledger_query(spark: SparkSession, root: str) -> DataFrame:
    """Running inventory and cash after each fill, per episode."""
    steps = episodes.episode_split(_trace(spark, root))
    return ledger.position_ledger(ledger.attach_fills(_fill_log(spark, root), steps), 0.0)


def mark_to_market_query(spark: SparkSession, root: str) -> DataFrame:
    """Inventory, cash, PnL and PnL change at every step (1 bp fee)."""
    m = _bt(spark, root, fee_bps=1.0).marked
    return m.select("run_id", "step", "episode", "mid", "q", "cash", "pnl", "delta_pnl", "trade_size")


def step_rewards_query(spark: SparkSession, root: str) -> DataFrame:
    """Training reward per step with its replay and capped variants."""
    r = ledger.step_rewards(_bt(spark, root).marked)
    return r.select("run_id", "step", "reward", "reward_replay", "reward_capped")


def adaptive_rewards_query(spark: SparkSession, root: str) -> DataFrame:
    """Volatility-adaptive reward per step."""
    r = ledger.adaptive_rewards(_bt(spark, root).marked)
    return r.select("run_id", "step", "z", "spread_captured", "reward")


def vol_zscore_query(spark: SparkSession, root: str) -> DataFrame:
    """Rolling z-score of logged volatility per episode."""
    s = episodes.episode_split(_trace(spark, root))
    z = ledger.rolling_zscore(s, F.coalesce(F.col("vol"), F.lit(0.0)), 100, 11)
    return z.select("run_id", "step", "episode", "v", "mean_v", "std_v", "rows_v", "z")


def risk_breaches_query(spark: SparkSession, root: str) -> DataFrame:
    """First standard-limit breach per episode and the steps truncation would drop."""
    return ledger.risk_breaches(_bt(spark, root).marked, "standard")


def pnl_drawdown_query(spark: SparkSession, root: str) -> DataFrame:
    """Running PnL peak, drawdown and largest drawdown per episode."""
    d = ledger.pnl_drawdown(_bt(spark, root).marked.select("run_id", "step", "episode", "pnl", "chunk"))
    return d.select("run_id", "step", "episode", "pnl", "peak", "drawdown", "max_drawdown")


def trace_fill_events_query(spark: SparkSession, root: str) -> DataFrame:
    """Every counted fill with the time, mid and slippage at its fill step."""
    steps = episodes.episode_split(_trace(spark, root))
    return ledger.trace_fill_events(ledger.attach_fills(_fill_log(spark, root), steps))


def state_features_query(spark: SparkSession, root: str) -> DataFrame:
    """Replay and basic observation features at every step."""
    return observations.state_features(_bt(spark, root).marked, 100.0)


def realistic_observations_query(spark: SparkSession, root: str) -> DataFrame:
    """Observations in the realistic layout at every step."""
    return observations.realistic_observations(_bt(spark, root).marked)


def online_observation_scaler_query(spark: SparkSession, root: str) -> DataFrame:
    """Realistic observations standardised by each run's earlier episodes, in two batches that share the stored statistics."""
    marked = stores.computed_once(_bt(spark, root).marked, "marked")
    seen = stores.computed_once(observations.realistic_observations(marked).join(marked.select("run_id", "step", "episode"), ["run_id", "step"]), "observations")
    components = ["r_ret", "r_vol", "r_spread", "r_inv", "r_time_left"]
    half = seen.agg(F.percentile_approx("episode", 0.5)).first()[0] or 0
    out = sess.scratch_path(spark, "online_scaling")
    online_scaling.scale_online_job(spark, seen.where(F.col("episode") <= half), components, out)
    return online_scaling.scale_online_job(spark, seen, components, out)


def pnl_attribution_query(spark: SparkSession, root: str) -> DataFrame:
    """Each episode's profit split into edge at the fills and gain or loss on inventory."""
    steps = episodes.episode_split(_trace(spark, root))
    return attribution.pnl_attribution(steps, ledger.attach_fills(_fill_log(spark, root), steps))


def fill_markouts_query(spark: SparkSession, root: str) -> DataFrame:
    """How the mid moved against fills 1 to 100 steps later, per strategy, symbol and side."""
    steps = episodes.episode_split(_trace(spark, root))
    return attribution.fill_markouts(steps, ledger.attach_fills(_fill_log(spark, root), steps))


# Quotes and fills ----------------------------------------------------------------------


def order_prices_query(spark: SparkSession, root: str) -> DataFrame:
    """Limit prices, size and distance from the touch of every logged action."""
    steps = _trace(spark, root).dropDuplicates(["run_id", "step"])
    p = quotes.order_prices(steps)
    return p.select(
        "run_id", "step", "bid", "ask", "size", "bid_dist_ticks", "ask_dist_ticks", "bid_dist_units", "ask_dist_units"
    )


def fill_probability_query(spark: SparkSession, root: str) -> DataFrame:
    """The four fill-probability models for each quoted side of every step."""
    steps = _trace(spark, root).dropDuplicates(["run_id", "step"])
    p = quotes.fill_probability(quotes.quoted_sides(quotes.order_prices(steps)))
    return p.select("run_id", "step", "side", "d", "p_exponential", "p_linear", "p_volatility", "p_tiered")


def expected_fills_query(spark: SparkSession, root: str) -> DataFrame:
    """Expected filled size per run and side under the exponential and linear models."""
    steps = _trace(spark, root).dropDuplicates(["run_id", "step"])
    return quotes.expected_fills(quotes.fill_probability(quotes.quoted_sides(quotes.order_prices(steps))))


def fixed_spread_quotes_query(spark: SparkSession, root: str) -> DataFrame:
    """What the fixed-spread rule would quote at every step."""
    q = quotes.fixed_spread_quotes(_bt(spark, root).marked)
    return q.select("run_id", "step", "q", "bid_off", "ask_off", "size_idx")


def avellaneda_stoikov_quotes_query(spark: SparkSession, root: str) -> DataFrame:
    """Avellaneda-Stoikov quotes at every step (k = 100)."""
    q = quotes.avellaneda_stoikov_quotes(_bt(spark, root).marked, k=100.0)
    return q.select("run_id", "step", "q", "reservation", "bid", "ask", "bid_off", "ask_off", "size_idx")


def inventory_skew_quotes_query(spark: SparkSession, root: str) -> DataFrame:
    """What the inventory-skew rule would quote at every step."""
    q = quotes.inventory_skew_quotes(_bt(spark, root).marked)
    return q.select("run_id", "step", "q", "bid_off", "ask_off", "size_idx")


def _profile(spark: SparkSession, root: str) -> DataFrame:
    steps = _trace(spark, root).dropDuplicates(["run_id", "step"])
    return fills.fill_distance_profile(fills.order_distances(_fill_log(spark, root), steps))


def fill_distance_profile_query(spark: SparkSession, root: str) -> DataFrame:
    """Filled share of orders per symbol, side and half-unit distance bin, with the hit rate."""
    return _profile(spark, root)


def fill_curve_loglinear_query(spark: SparkSession, root: str) -> DataFrame:
    """Log-linear exponential fill curve per symbol and side."""
    return fills.fit_fill_curve_loglinear(_profile(spark, root))


def fill_model_calibration_query(spark: SparkSession, root: str) -> DataFrame:
    """Store the jointly fitted fill curve per symbol; return the stored parameters."""
    out = sess.scratch_path(spark, "fill_model_calibration")
    return calibration.calibration_job(spark, _trace(spark, root), _fill_log(spark, root), out)


def calibrated_expected_fills_query(spark: SparkSession, root: str) -> DataFrame:
    """Expected filled size per run and side under each symbol's own fitted fill curve."""
    curves = calibration.calibrate(spark, _trace(spark, root), _fill_log(spark, root))
    return quotes.calibrated_expected_fills(_trace(spark, root).dropDuplicates(["run_id", "step"]), curves)


def inventory_control_comparison_query(spark: SparkSession, root: str) -> DataFrame:
    """How well the logged policy and each quoting rule would shed the inventory held."""
    return backtest.inventory_control_comparison(_trace(spark, root), _fill_log(spark, root))


def baseline_quote_scoring_query(spark: SparkSession, root: str) -> DataFrame:
    """The three baseline quoting rules scored on the same steps, per symbol and rule."""
    return backtest.baseline_quote_scoring(_trace(spark, root), _fill_log(spark, root))


# Performance ---------------------------------------------------------------------------


def episode_stats_query(spark: SparkSession, root: str) -> DataFrame:
    """Per-episode PnL, reward, fees, trades, inventory, fill rate and drawdown."""
    return backtest.episode_table(_trace(spark, root), _fill_log(spark, root))[1]


def strategy_summary_query(spark: SparkSession, root: str) -> DataFrame:
    """Eighteen performance metrics per strategy."""
    bt, eps = backtest.episode_table(_trace(spark, root), _fill_log(spark, root))
    return metrics.strategy_summary(eps, bt.marked)


def strategy_leaderboard_query(spark: SparkSession, root: str) -> DataFrame:
    """Best strategy per headline metric and whether the random control beats the rest."""
    return metrics.strategy_leaderboard(strategy_summary_query(spark, root), "random")


def evaluation_report_query(spark: SparkSession, root: str) -> DataFrame:
    """Evaluation per strategy against the fixed-spread baseline, with the target check."""
    return metrics.evaluation_report(episode_stats_query(spark, root), "fixed_spread")


def backtest_report_query(spark: SparkSession, root: str) -> DataFrame:
    """Finished-episode PnL statistics, fill share, inventory variance and drawdown per run."""
    bt, eps = backtest.episode_table(_trace(spark, root), _fill_log(spark, root))
    return metrics.backtest_report(eps, bt.marked, bt.fills)


def inventory_stats_query(spark: SparkSession, root: str) -> DataFrame:
    """Inventory statistics per run."""
    return metrics.inventory_stats(_bt(spark, root).marked, 0)


def fill_stats_query(spark: SparkSession, root: str) -> DataFrame:
    """Orders, fills and fill rate per run."""
    return metrics.fill_stats(_fill_log(spark, root))


def trace_summary_query(spark: SparkSession, root: str) -> DataFrame:
    """Steps, final position, inventory range, fills and reward statistics per run."""
    bt = _bt(spark, root)
    return metrics.trace_summary(ledger.step_rewards(bt.marked), bt.fills)


def quote_vs_market_query(spark: SparkSession, root: str) -> DataFrame:
    """Quoted against market spread, distance behind the touch and fills per strategy."""
    steps = episodes.episode_split(_trace(spark, root))
    f = ledger.attach_fills(_fill_log(spark, root), steps)
    return metrics.quote_vs_market(quotes.order_prices(steps), f)


def mean_pnl_curve_query(spark: SparkSession, root: str) -> DataFrame:
    """Mean, min and max PnL per strategy and step within episode."""
    return metrics.mean_pnl_curve(_bt(spark, root).marked)


def value_histogram_query(spark: SparkSession, root: str) -> DataFrame:
    """Histograms of inventory and bid offset per strategy."""
    m = _bt(spark, root).marked
    values = m.select(
        "strategy",
        F.inline(
            F.array(
                F.struct(F.lit("inventory").alias("variable"), F.col("q").cast("double").alias("value")),
                F.struct(F.lit("bid_offset").alias("variable"), F.col("action_bid_off").cast("double").alias("value")),
            )
        ),
    )
    return metrics.value_histogram(values, "strategy", {"inventory": 50, "bid_offset": 20})


def strategy_evaluation_query(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole evaluation job and return the stored strategy summaries with the metrics each leads."""
    out = sess.scratch_path(spark, "strategy_evaluation")
    paths = backtest.strategy_evaluation_job(_trace(spark, root), _fill_log(spark, root), out)
    summary = spark.read.parquet(paths["strategy_summary"])
    board = spark.read.parquet(paths["leaderboard"])
    wins = board.groupBy(F.col("best_strategy").alias("strategy")).agg(
        F.collect_set("metric").alias("best_at")
    )
    return summary.join(wins, on="strategy", how="left")


def evaluation_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """Write one JSON evaluation document per strategy and read them back."""
    report = evaluation_report_query(spark, root)
    docs = logs.evaluation_documents(report, "strategy", {"baseline": "fixed_spread"})
    per_agent, _ = logs.write_evaluation_documents(docs, sess.scratch_path(spark, "evaluation_documents"))
    return logs.read_evaluation_documents(spark, per_agent)


# Training runs -------------------------------------------------------------------------


def run_sharpe_query(spark: SparkSession, root: str) -> DataFrame:
    """Sharpe ratio of logged episode PnL per training run."""
    return metrics.run_sharpe(_t(spark, root, "episode_log"), 0.0)


def run_log_summary_query(spark: SparkSession, root: str) -> DataFrame:
    """One summary row over all runs' episode logs."""
    return sweeps.run_log_summary(_t(spark, root, "episode_log"))


def run_log_export_query(spark: SparkSession, root: str) -> DataFrame:
    """Export the training and episode logs as CSV folders and read the training log back."""
    out = sess.scratch_path(spark, "run_log_export")
    training_path, _ = logs.export_run_logs(
        _t(spark, root, "training_log"), _t(spark, root, "episode_log"), out, batch_id="export-0"
    )
    return logs.read_log(spark, training_path, TRAINING_LOG)


def seed_summary_query(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample deviation across seeds per sweep cell and metric."""
    return sweeps.seed_summary(_t(spark, root, "sweep_runs"))


def sweep_best_query(spark: SparkSession, root: str) -> DataFrame:
    """Each sweep on the full parameter grid with the best PnL and Sharpe cells marked."""
    return sweeps.sweep_best(_t(spark, root, "sweep_runs"), sweeps.sweep_grid(spark))


def best_checkpoint_query(spark: SparkSession, root: str) -> DataFrame:
    """Early stopping replayed over each run's evaluation log."""
    return sweeps.best_checkpoint(_t(spark, root, "eval_log"), 3)


def gae_advantages_query(spark: SparkSession, root: str) -> DataFrame:
    """Clipped generalised advantages and returns per rollout buffer."""
    return trajectories.gae_advantages(_t(spark, root, "rollouts"))


def feature_scaler_query(spark: SparkSession, root: str) -> DataFrame:
    """Standardised states and normalised advantages per rollout row."""
    r = _t(spark, root, "rollouts")
    return trajectories.feature_scaler(r, trajectories.gae_advantages(r))


def minibatch_sample_query(spark: SparkSession, root: str) -> DataFrame:
    """A seeded minibatch of 64 rows per rollout buffer."""
    return trajectories.sample_minibatch(_t(spark, root, "rollouts"), 64, seed=0)


def policy_scoring_query(spark: SparkSession, root: str) -> DataFrame:
    """Policy network logits, greedy actions and value per rollout row."""
    r = _t(spark, root, "rollouts")
    states = trajectories.standardize_states(r.select("run_id", "update_id", "t", "state"), trajectories.state_stats(r))
    return trajectories.score_policy(states, _t(spark, root, "policy_weights"))


def policy_diagnostics_query(spark: SparkSession, root: str) -> DataFrame:
    """Clipped-objective diagnostics per rollout buffer."""
    r = _t(spark, root, "rollouts")
    adv = stores.computed_once(trajectories.gae_advantages(r), "advantages")
    scaled = trajectories.feature_scaler(r, adv)
    values = trajectories.score_policy(scaled, _t(spark, root, "policy_weights"))
    return trajectories.policy_diagnostics(r, adv, scaled, values)


def training_batch_prep_query(spark: SparkSession, root: str) -> DataFrame:
    """Write shuffled, standardised training minibatches and read them back."""
    out = sess.scratch_path(spark, "training_batch_prep")
    return training.training_batch_job(spark, _t(spark, root, "rollouts"), out, 64, seed=0)


# Streams -------------------------------------------------------------------------------


def stream_trade_bars_query(spark: SparkSession, root: str) -> DataFrame:
    """Run the watermarked one-minute trade bar stream to completion and return the bars."""
    from tickframe.streaming import sources as stream_sources
    from tickframe.streaming import trade_bars as stream_bars

    out = sess.scratch_path(spark, "stream_trade_bars")
    q = stream_bars.start_trade_bars(
        stream_sources.read_stream(spark, root, "trade_prints"), out + "/bars", out + "/_checkpoint"
    )
    q.awaitTermination()
    return stream_bars.read_bars(spark, out + "/bars")


def stream_volatility_query(spark: SparkSession, root: str) -> DataFrame:
    """Run the per-symbol volatility stream to completion and return the applied ticks."""
    from tickframe.streaming import sources as stream_sources
    from tickframe.streaming import volatility as stream_vol

    out = sess.scratch_path(spark, "stream_volatility")
    feed = stream_sources.read_stream(spark, root, "quote_ticks", with_position=True)
    q = stream_vol.start_volatility(feed, out + "/ticks", out + "/_checkpoint")
    q.awaitTermination()
    return stream_vol.read_volatility(spark, out + "/ticks")


def stream_risk_monitor_query(spark: SparkSession, root: str) -> DataFrame:
    """Run the risk monitor stream to completion and return the final state per episode."""
    from tickframe.streaming import risk_monitor
    from tickframe.streaming import sources as stream_sources

    out = sess.scratch_path(spark, "stream_risk_monitor")
    q = risk_monitor.start_risk_monitor(
        stream_sources.read_stream(spark, root, "step_trace"), stream_sources.read_stream(spark, root, "fill_log"), out
    )
    q.awaitTermination()
    return risk_monitor.read_episode_state(spark, out)
