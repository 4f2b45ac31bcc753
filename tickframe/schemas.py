"""Declared schemas of the landed tables. Reading with these avoids schema inference."""

from __future__ import annotations

from pyspark.sql import types as T

TRADE_PRINTS = T.StructType([
    T.StructField("exchange", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("local_timestamp", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("amount", T.DoubleType()),
])

BOOK_SNAPSHOTS = T.StructType([
    T.StructField("exchange", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("local_timestamp", T.LongType()),
    T.StructField("asks", T.StringType()),
    T.StructField("bids", T.StringType()),
])

KLINE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_interval", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

PRINT = T.StructType([T.StructField("size", T.DoubleType()), T.StructField("price", T.DoubleType())])

QUOTE_TICKS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("midprice", T.DoubleType()),
    T.StructField("spread", T.DoubleType()),
    T.StructField("bid_size", T.DoubleType()),
    T.StructField("ask_size", T.DoubleType()),
    T.StructField("trades", T.ArrayType(PRINT)),
    T.StructField("volume", T.DoubleType()),
    T.StructField("volatility", T.DoubleType()),
])

STEP_TRACE = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("step", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("strategy", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("mid", T.DoubleType()),
    T.StructField("spread", T.DoubleType()),
    T.StructField("action_bid_off", T.IntegerType()),
    T.StructField("action_ask_off", T.IntegerType()),
    T.StructField("action_size_idx", T.IntegerType()),
    T.StructField("vol", T.DoubleType()),
    T.StructField("done", T.BooleanType()),
])

FILL_LOG = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("step", T.LongType()),
    T.StructField("side", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.DoubleType()),
    T.StructField("filled", T.BooleanType()),
    T.StructField("fill_step", T.LongType()),
])

EPISODE_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("episode", T.LongType()),
    T.StructField("pnl", T.DoubleType()),
    T.StructField("sharpe", T.DoubleType()),
    T.StructField("inv_var", T.DoubleType()),
    T.StructField("fill_rate", T.DoubleType()),
    T.StructField("max_dd", T.DoubleType()),
    T.StructField("episode_length", T.LongType()),
    T.StructField("mean_inventory", T.DoubleType()),
    T.StructField("std_inventory", T.DoubleType()),
    T.StructField("total_trades", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
])

TRAINING_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("step", T.LongType()),
    T.StructField("episode", T.LongType()),
    T.StructField("reward", T.DoubleType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("entropy", T.DoubleType()),
    T.StructField("value_loss", T.DoubleType()),
    T.StructField("policy_loss", T.DoubleType()),
    T.StructField("explained_variance", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])

EVAL_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("seed", T.IntegerType()),
    T.StructField("timesteps", T.LongType()),
    T.StructField("sharpe", T.DoubleType()),
    T.StructField("mean_pnl", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])

SWEEP_RUNS = T.StructType([
    T.StructField("sweep_id", T.StringType()),
    T.StructField("lambda", T.DoubleType()),
    T.StructField("H", T.IntegerType()),
    T.StructField("seed", T.IntegerType()),
    T.StructField("pnl", T.DoubleType()),
    T.StructField("sharpe", T.DoubleType()),
    T.StructField("inv_var", T.DoubleType()),
    T.StructField("fill_rate", T.DoubleType()),
    T.StructField("max_dd", T.DoubleType()),
    T.StructField("timesteps", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("finished_at", T.TimestampType()),
])

ROLLOUTS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("update_id", T.LongType()),
    T.StructField("t", T.LongType()),
    T.StructField("state", T.ArrayType(T.DoubleType())),
    T.StructField("action", T.ArrayType(T.IntegerType())),
    T.StructField("reward", T.DoubleType()),
    T.StructField("done", T.BooleanType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("log_prob", T.ArrayType(T.DoubleType())),
    T.StructField("logits", T.ArrayType(T.DoubleType())),
])

POLICY_WEIGHTS = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("unit", T.IntegerType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("bias", T.DoubleType()),
])

TABLES = {
    "trade_prints": TRADE_PRINTS,
    "book_snapshots": BOOK_SNAPSHOTS,
    "dense_trades": TRADE_PRINTS,
    "dense_books": BOOK_SNAPSHOTS,
    "kline_pages": KLINE_PAGES,
    "quote_ticks": QUOTE_TICKS,
    "step_trace": STEP_TRACE,
    "fill_log": FILL_LOG,
    "episode_log": EPISODE_LOG,
    "training_log": TRAINING_LOG,
    "eval_log": EVAL_LOG,
    "sweep_runs": SWEEP_RUNS,
    "rollouts": ROLLOUTS,
    "policy_weights": POLICY_WEIGHTS,
}
