"""Rebuild a logged backtest from its step trace and fill log, and the jobs built on it."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.windows import DEFAULT_CHUNK
from tickframe.operators import ledger, metrics, quotes
from tickframe.operators.episodes import episode_split
from tickframe.sources.stores import computed_once


@dataclass
class Backtest:
    """Steps with episodes, the fills that count, and the steps marked to market."""

    steps: DataFrame
    fills: DataFrame
    marked: DataFrame


def rebuild(
    trace: DataFrame, fill_log: DataFrame, fee_bps: float = 0.0, chunk: int = DEFAULT_CHUNK, store: bool = True
) -> Backtest:
    """Episodes, counted fills and the ledger of a log.

    The split steps and the placed fills are each used several times, here and by most callers. With ``store`` they
    are written once to the checkpoint folder instead of being shuffled again for each use; a job that runs for
    ever, such as a stream, turns it off so that no files pile up.
    """
    keep = computed_once if store else lambda df, name: df
    steps = keep(episode_split(trace, chunk), "episode_steps")
    fills = keep(ledger.attach_fills(fill_log, steps), "placed_fills")
    return Backtest(steps, fills, ledger.mark_to_market(steps, fills, fee_bps, chunk))


def episode_table(trace: DataFrame, fill_log: DataFrame, chunk: int = DEFAULT_CHUNK) -> tuple[Backtest, DataFrame]:
    """The rebuilt backtest (fee 0) and its per-episode statistics."""
    bt = rebuild(trace, fill_log, 0.0, chunk)
    rewarded = ledger.step_rewards(bt.marked)
    orders = metrics.episode_orders(fill_log, bt.steps)
    return bt, metrics.episode_stats(rewarded, bt.fills, orders)


STEP_TABLE_COLUMNS = [
    "run_id", "step", "episode", "step_in_episode", "episode_steps", "complete", "strategy", "symbol", "ts", "mid",
    "spread", "q", "cash", "pnl", "delta_pnl", "trade_size", "spread_captured", "reward", "reward_replay", "reward_capped",
]


def strategy_evaluation_job(
    trace: DataFrame, fill_log: DataFrame, out_root: str, control: str = "random", baseline: str = "fixed_spread"
) -> dict[str, str]:
    """Whole evaluation: ledgers, rewards, breaches, episode stats, strategy summaries and leaderboard.

    The rebuilt step table and the counted fills are written first and every later table
    is computed from what was stored, so the ledger is built once and each stage starts
    from a short lineage (a lost executor recomputes one stage, not the whole chain).
    Returns table name to path.
    """
    spark = trace.sparkSession
    paths = {name: os.path.join(out_root, name) for name in (
        "steps", "fills", "risk_breaches", "episode_stats", "strategy_summary", "evaluation_report", "leaderboard",
    )}
    bt = rebuild(trace, fill_log, 0.0)
    rewarded = ledger.step_rewards(bt.marked)
    rewarded.select(*STEP_TABLE_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("strategy").parquet(paths["steps"])
    bt.fills.write.mode("overwrite").parquet(paths["fills"])
    steps = spark.read.parquet(paths["steps"])
    fills = spark.read.parquet(paths["fills"])

    ledger.risk_breaches(steps).write.mode("overwrite").parquet(paths["risk_breaches"])
    orders = metrics.episode_orders(fill_log, steps)
    metrics.episode_stats(steps, fills, orders).write.mode("overwrite").parquet(paths["episode_stats"])
    episodes = spark.read.parquet(paths["episode_stats"])
    metrics.strategy_summary(episodes, steps).write.mode("overwrite").parquet(paths["strategy_summary"])
    metrics.evaluation_report(episodes, baseline).write.mode("overwrite").parquet(paths["evaluation_report"])
    summary = spark.read.parquet(paths["strategy_summary"])
    metrics.strategy_leaderboard(summary, control).write.mode("overwrite").parquet(paths["leaderboard"])
    return paths


RULES = ("fixed_spread", "avellaneda_stoikov", "inventory_skew")
OFFSETS = ["bid_off", "ask_off", "size_idx"]


def quote_rules(k: float) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """The baseline quoting rules by name; ``k`` is the order-arrival decay of Avellaneda-Stoikov."""
    avellaneda_stoikov = lambda marked: quotes.avellaneda_stoikov_quotes(marked, k=k)
    return dict(zip(RULES, (quotes.fixed_spread_quotes, avellaneda_stoikov, quotes.inventory_skew_quotes)))


def spread_over_rules(rows: DataFrame, rules: dict[str, Callable[[DataFrame], DataFrame]], keep: list[str]) -> DataFrame:
    """One row per step and rule: the columns in ``keep``, ``rule`` and the rule's offsets and size index.

    Each step carries one entry per rule and is then spread over them, so the ledger behind ``rows`` runs once.
    """
    for rule, quote in rules.items():
        entry = F.struct(F.lit(rule).alias("rule"), *[F.col(c).cast("int").alias(c) for c in OFFSETS])
        rows = quote(rows).withColumn(f"__{rule}", entry).drop(*OFFSETS, "bid", "ask", "reservation")
    return rows.select(*keep, F.inline(F.array(*[f"__{rule}" for rule in rules])))


def inventory_control_comparison(trace: DataFrame, fill_log: DataFrame, k: float = 1.0) -> DataFrame:
    """How the logged policy and each quoting rule would shed the inventory held, per strategy and rule.

    The shedding side is the ask of a long position and the bid of a short one. ``inventory_skew_reduce`` is the
    inventory-skew rule with its sides exchanged, so that a long position tightens the ask.
    """
    rules = quote_rules(k) | {
        "logged": lambda m: m.withColumns(dict(zip(OFFSETS, map(F.col, ["action_bid_off", "action_ask_off", "action_size_idx"])))),
        "inventory_skew_reduce": lambda m: quotes.inventory_skew_quotes(m).withColumns({"bid_off": F.col("ask_off"), "ask_off": F.col("bid_off")}),
    }
    held = rebuild(trace, fill_log).marked.filter(F.col("q") != 0)
    rows = spread_over_rules(held, rules, ["strategy", "q"])
    long = F.col("q") > 0
    shed, other = F.when(long, F.col("ask_off")).otherwise(F.col("bid_off")), F.when(long, F.col("bid_off")).otherwise(F.col("ask_off"))
    size = F.lit(0.85 * 10) * (F.col("size_idx") + 1)
    return rows.groupBy("strategy", "rule").agg(
        F.count(F.lit(1)).alias("steps"),
        F.avg((shed < other).cast("double")).alias("leaning_share"),
        F.avg(size * (F.exp(-2.0 * shed) - F.exp(-2.0 * other))).alias("mean_shed"),
    )


def baseline_quote_scoring(
    trace: DataFrame, fill_log: DataFrame, offset_unit: float = 0.5, k: float = 100.0
) -> DataFrame:
    """Score the three baseline quoting rules on the same logged steps, summarised per symbol and rule.

    For every step each rule gives offsets and a size index; these are priced like a logged
    action and scored with the exponential and linear fill models.
    """
    cols = ["run_id", "step", "symbol", "mid", "spread", "vol", "q"]
    rules = spread_over_rules(rebuild(trace, fill_log).marked, quote_rules(k), cols)
    cols += ["rule", *OFFSETS]
    as_actions = rules.select(
        *cols,
        F.col("bid_off").alias("action_bid_off"),
        F.col("ask_off").alias("action_ask_off"),
        F.col("size_idx").alias("action_size_idx"),
    )
    priced = quotes.order_prices(as_actions, offset_unit)
    probs = quotes.fill_probability(quotes.quoted_sides(priced))
    e = quotes.expected_fill_sizes(probs)
    return e.groupBy("symbol", "rule").agg(
        # Every scored step contributes exactly one bid and one ask row.
        (F.count(F.lit(1)) / 2).cast("bigint").alias("steps"),
        F.avg(F.when(F.col("side") == "bid", F.col("d"))).alias("mean_bid_off"),
        F.avg(F.when(F.col("side") == "ask", F.col("d"))).alias("mean_ask_off"),
        F.avg(F.when(F.col("side") == "bid", F.col("bid"))).alias("mean_bid"),
        F.avg(F.when(F.col("side") == "ask", F.col("ask"))).alias("mean_ask"),
        F.avg("size").alias("mean_size"),
        F.avg("p_exponential").alias("mean_p_exponential"),
        F.avg("p_linear").alias("mean_p_linear"),
        F.sum("e_exponential").alias("expected_exponential"),
        F.sum("e_linear").alias("expected_linear"),
    )
