"""Fills, positions, marking to market, rewards and risk limits of logged backtests.

Everything here is keyed by (run_id, episode) and ordered by step. Episodes are the unit
of state (position and cash restart at 0). Marking to market and drawdowns also cut each
episode into chunks of steps and carry one summary per chunk onwards, so a run that never
ends its episode still spreads over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.numeric import flag
from tickframe.functions.windows import CHUNK, DEFAULT_CHUNK, chunk_of, in_chunks
from tickframe.sources.stores import computed_once

RUN, EP = "run_id", "episode"


def usable_fills(fill_log: DataFrame) -> DataFrame:
    """Executed orders with a price and a positive size; a repeated order id counts once.

    Rows sharing an order id are copies, so deduplicating on (run, step, order id) is the
    same; that key lets the deduplication reuse the (run, step) shuffle of the join that
    places each order in its episode.
    """
    kept = fill_log.filter(F.col("filled") & F.col("price").isNotNull() & (F.col("size") > 0))
    return kept.repartition(RUN, "step").dropDuplicates([RUN, "step", "order_id"])


def attach_fills(fill_log: DataFrame, steps: DataFrame) -> DataFrame:
    """Usable fills whose fill step lies in the episode of their order step.

    Adds ``episode``, the run's ``strategy`` and ``symbol``, the market at the fill step
    (``fill_ts``, ``fill_mid``), the step on which the fill is first marked (``marked_step``,
    NULL for a fill on the episode's last step) and the episode's ``last_step``.
    """
    fills = usable_fills(fill_log)
    at_order = steps.select(RUN, "step", EP, "strategy", "symbol")
    at_fill = steps.select(
        RUN,
        F.col("step").alias("fill_step"),
        F.col(EP).alias("__fill_episode"),
        F.col("ts").alias("fill_ts"),
        F.col("mid").alias("fill_mid"),
        F.col("next_step").alias("marked_step"),
        "last_step",
    )
    joined = fills.join(at_order, on=[RUN, "step"], how="inner").join(at_fill, on=[RUN, "fill_step"], how="inner")
    return joined.filter(F.col(EP) == F.col("__fill_episode")).drop("__fill_episode")


def signed_size(side: Column, size: Column) -> Column:
    """Inventory change of a fill: a bid fill buys, an ask fill sells."""
    return F.when(side == "bid", size).when(side == "ask", -size).otherwise(F.lit(0.0))


def fee_of(price: Column, size: Column, fee_bps: float) -> Column:
    return price * size * F.lit(fee_bps / 10_000.0)


def cash_flow(side: Column, price: Column, size: Column, fee_bps: float) -> Column:
    """Cash change of a fill: pay price·size on a bid, receive it on an ask, pay the fee on both."""
    notional = price * size
    fee = fee_of(price, size, fee_bps)
    return F.when(side == "bid", -notional - fee).when(side == "ask", notional - fee).otherwise(F.lit(0.0))


def fill_fees(fills: DataFrame, fee_bps: float = 1.0) -> DataFrame:
    """Per run and side: fills, notional and fees at ``fee_bps``."""
    return fills.groupBy(RUN, "side").agg(
        F.count(F.lit(1)).alias("fills"),
        F.sum(F.col("size") * F.col("price")).alias("notional"),
        F.sum(fee_of(F.col("price"), F.col("size"), fee_bps)).alias("fees"),
    )


def position_ledger(fills: DataFrame, fee_bps: float = 0.0) -> DataFrame:
    """Running inventory and cash after each fill, per episode in (fill_step, order_id) order."""
    w = Window.partitionBy(RUN, EP).orderBy("fill_step", "order_id").rowsBetween(Window.unboundedPreceding, 0)
    return fills.select(
        RUN,
        EP,
        "order_id",
        "fill_step",
        "side",
        "price",
        "size",
        fee_of(F.col("price"), F.col("size"), fee_bps).alias("fee"),
        F.sum(signed_size(F.col("side"), F.col("size"))).over(w).alias("inventory"),
        F.sum(cash_flow(F.col("side"), F.col("price"), F.col("size"), fee_bps)).over(w).alias("cash"),
    )


FLOWS = {"__dq": "double", "__dcash": "double", "__size": "double", "__captured": "double", "__n": "bigint", "__q0": "double", "__cash0": "double"}


def _carried_flows(flows: DataFrame, chunk: int) -> DataFrame:
    """Inventory and cash at the start of every chunk that follows a fill of its episode."""
    totals = flows.groupBy(RUN, EP, CHUNK).agg(
        F.sum("__dq").alias("dq"), F.sum("__dcash").alias("dcash"), F.max("last_step").alias("last_step")
    )
    episode = Window.partitionBy(RUN, EP).orderBy(CHUNK)
    so_far = episode.rowsBetween(Window.unboundedPreceding, 0)
    sums = totals.select(
        RUN, EP, CHUNK, F.sum("dq").over(so_far).alias("__q0"), F.sum("dcash").over(so_far).alias("__cash0"),
        F.coalesce(F.lead(CHUNK).over(episode), chunk_of(F.col("last_step"), chunk)).alias("__until"),
    )
    following = F.explode(F.sequence(F.col(CHUNK) + 1, F.col("__until")))
    return sums.filter(F.col("__until") > F.col(CHUNK)).select(RUN, EP, "__q0", "__cash0", following.alias(CHUNK))


def mark_to_market(steps: DataFrame, fills: DataFrame, fee_bps: float = 0.0, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Inventory, cash, PnL and PnL change at every step; a fill is first marked on the next step.

    ``steps`` are those of ``episode_split`` and ``fills`` those of ``attach_fills``. Fills are pre-aggregated into
    one flow row per step on which they are marked, unioned with the steps and summed in one window per episode and
    chunk of steps, so the steps are shuffled once. What the fills of earlier chunks add up to enters each chunk as
    one more row, which comes from the fills alone.
    Adds ``q, cash, pnl, delta_pnl, trade_size, spread_captured, fills_marked`` and ``chunk``.
    """
    # Where steps are missing, a fill still counts from the next logged step on, but not as that step's trade.
    next_step = F.col("marked_step") == F.col("fill_step") + 1
    flows = fills.filter(F.col("marked_step").isNotNull()).groupBy(RUN, EP, F.col("marked_step").alias("step")).agg(
        F.sum(signed_size(F.col("side"), F.col("size"))).alias("__dq"),
        F.sum(cash_flow(F.col("side"), F.col("price"), F.col("size"), fee_bps)).alias("__dcash"),
        F.sum(F.when(next_step, F.col("size"))).alias("__size"),
        F.sum(F.when(next_step, F.col("size") * F.abs(F.col("price") - F.col("fill_mid")))).alias("__captured"),
        F.count_if(next_step).alias("__n"),
        F.max("last_step").alias("last_step"),
    )
    flows = in_chunks(flows, chunk)
    carried = _carried_flows(flows, chunk).withColumns(
        {"step": F.col(CHUNK) * chunk, "__dq": F.col("__q0"), "__dcash": F.col("__cash0"), "__kind": F.lit(-1)}
    )
    rows = in_chunks(steps, chunk).withColumns({"__kind": F.lit(1)} | {c: F.lit(None).cast(t) for c, t in FLOWS.items()})
    both = rows.unionByName(flows.drop("last_step").withColumn("__kind", F.lit(0)), allowMissingColumns=True).unionByName(
        carried, allowMissingColumns=True
    )
    order = Window.partitionBy(RUN, EP, CHUNK).orderBy("step", "__kind")
    cum = order.rowsBetween(Window.unboundedPreceding, 0)
    traded = F.lag("__kind").over(order) == 0
    total = lambda c: F.coalesce(F.sum(c).over(cum), F.lit(0.0))
    m = both.withColumns(
        {
            "q": total("__dq"),
            "cash": total("__dcash"),
            "__q0": total("__q0"),
            "__cash0": total("__cash0"),
            "trade_size": F.coalesce(F.when(traded, F.lag("__size").over(order)), F.lit(0.0)),
            "spread_captured": F.coalesce(F.when(traded, F.lag("__captured").over(order)), F.lit(0.0)),
            "fills_marked": F.when(traded, F.lag("__n").over(order)).otherwise(F.lit(0)),
        }
    )
    m = m.filter(F.col("__kind") == 1).withColumn("pnl", F.col("cash") + F.col("q") * F.col("mid"))
    in_chunk = Window.partitionBy(RUN, EP, CHUNK).orderBy("step")
    # The first step of a chunk follows the last one of the chunk before, whose PnL its own mid and the carried sums give.
    before = (
        F.when(F.col("step_in_episode") == 0, F.lit(0.0))
        .when(F.lag("step").over(in_chunk).isNull(), F.col("__cash0") + F.col("__q0") * F.col("prev_mid"))
        .otherwise(F.lag("pnl").over(in_chunk))
    )
    return m.withColumn("delta_pnl", F.col("pnl") - before).drop("__kind", *FLOWS)


@dataclass(frozen=True)
class RewardParams:
    lam: float = 0.01
    fee: float = 0.0001
    max_inventory: float = 1000.0
    max_loss: float = 1000.0
    kill: float = -5000.0


def step_rewards(marked: DataFrame, p: RewardParams = RewardParams()) -> DataFrame:
    """Training reward per step, plus the replay and capped variants."""
    q, pnl = F.col("q"), F.col("pnl")
    over = F.abs(q) > F.lit(p.max_inventory)
    inv_pen = F.lit(p.lam) * q * q
    fee = F.col("trade_size") * F.col("mid") * F.lit(p.fee)
    limits = (
        F.lit(100.0) * flag(over) + F.lit(1000.0) * flag(pnl < F.lit(p.kill)) + F.lit(500.0) * flag(pnl < F.lit(-p.max_loss))
    )
    return marked.withColumns(
        {
            "reward": F.col("delta_pnl") - inv_pen - fee - limits,
            "reward_replay": F.col("delta_pnl") - F.lit(0.001) * q * q,
            "reward_capped": F.col("delta_pnl") - F.when(over, F.lit(0.0)).otherwise(inv_pen) - fee - limits,
        }
    )


def rolling_zscore(df: DataFrame, value: Column, window: int = 100, min_rows: int = 11) -> DataFrame:
    """Trailing z-score per episode over the last ``window`` steps, 0 before ``min_rows`` steps."""
    frame = Window.partitionBy(RUN, EP).orderBy("step").rowsBetween(1 - window, 0)
    staged = df.withColumn("v", value)
    staged = staged.withColumns(
        {
            "mean_v": F.avg("v").over(frame),
            "std_v": F.stddev_pop("v").over(frame),
            "rows_v": F.count("v").over(frame),
        }
    )
    z = F.when(
        F.col("rows_v") >= F.lit(min_rows), (F.col("v") - F.col("mean_v")) / (F.col("std_v") + F.lit(1e-8))
    ).otherwise(F.lit(0.0))
    return staged.withColumn("z", z)


@dataclass(frozen=True)
class AdaptiveParams:
    lam: float = 0.0025
    H: float = 30.0
    fee: float = 0.0002
    max_inventory: float = 1000.0
    max_loss: float = 1000.0
    kill: float = -5000.0
    vol_alpha: float = 0.3
    kappa_mult: float = 3.0
    tau_mult: float = 0.5
    capture_weight: float = 0.1


def adaptive_rewards(marked: DataFrame, p: AdaptiveParams = AdaptiveParams()) -> DataFrame:
    """Volatility-adaptive reward: spread capture bonus, z-scaled inventory penalty, over-limit terms."""
    z = rolling_zscore(marked, F.coalesce(F.col("vol"), F.lit(0.0)))
    q, pnl = F.col("q"), F.col("pnl")
    o = F.greatest(F.lit(0.0), F.abs(q) - F.lit(p.H))
    reward = (
        F.col("delta_pnl")
        + F.lit(p.capture_weight) * F.col("spread_captured")
        - F.lit(p.lam) * (F.lit(1.0) + F.lit(p.vol_alpha) * F.col("z")) * q * q
        - F.lit(p.kappa_mult * p.lam) * o * o
        - F.lit(p.tau_mult * p.lam) * o
        - F.col("trade_size") * F.col("mid") * F.lit(p.fee)
        - F.lit(200.0) * flag(F.abs(q) > F.lit(p.max_inventory))
        - F.lit(2000.0) * flag(pnl < F.lit(p.kill))
        - F.lit(1000.0) * flag(pnl < F.lit(-p.max_loss))
    )
    return z.withColumn("reward", reward)


def breach_reason(preset: str, max_inventory: float = 100.0, max_loss: float = 1000.0, kill: float = -5000.0) -> Column:
    """Reason of a breach at a step under a limit preset, NULL when within limits."""
    q, pnl = F.col("q"), F.col("pnl")
    if preset == "standard":
        checks = [("inventory", F.abs(q) > max_inventory), ("loss", pnl < -max_loss), ("kill", pnl < kill)]
    elif preset == "replay":
        checks = [("inventory", F.abs(q) > 1.5 * max_inventory), ("loss", pnl < -1000.0)]
    elif preset == "basic":
        checks = [("loss", F.abs(pnl) > max_loss), ("kill", pnl < kill)]
    elif preset == "enhanced":
        checks = [("kill", F.abs(pnl) > abs(kill)), ("loss", pnl < -max_loss)]
    else:
        raise ValueError(f"unknown limit preset {preset!r}")
    expr = None
    for reason, cond in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def risk_breaches(
    marked: DataFrame, preset: str = "standard", max_inventory: float = 100.0, max_loss: float = 1000.0,
    kill: float = -5000.0,
) -> DataFrame:
    """First breach per episode, its reason and how many later steps truncation would drop."""
    reason = breach_reason(preset, max_inventory, max_loss, kill)
    first = marked.groupBy(RUN, EP).agg(
        F.min(F.when(reason.isNotNull(), F.struct("step", reason.alias("reason"), "step_in_episode"))).alias("__b"),
        F.max("episode_steps").alias("__n"),
    )
    return first.select(
        RUN,
        EP,
        F.col("__b.step").alias("breach_step"),
        F.col("__b.reason").alias("reason"),
        F.coalesce(F.col("__n") - 1 - F.col("__b.step_in_episode"), F.lit(0)).cast("bigint").alias("steps_after"),
    )


def truncate_after_breach(marked: DataFrame, breaches: DataFrame) -> DataFrame:
    """Drop the steps after each episode's first breach (the breach step itself stays)."""
    b = breaches.select(RUN, EP, "breach_step")
    return marked.join(b, on=[RUN, EP], how="left").filter(
        F.col("breach_step").isNull() | (F.col("step") <= F.col("breach_step"))
    ).drop("breach_step")


def drawdown_in_chunks(marked: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Running ``peak`` of the PnL and ``drawdown`` from it, each counted from the start of the row's chunk."""
    so_far = Window.partitionBy(RUN, EP, CHUNK).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    peaked = in_chunks(marked, chunk).withColumn("peak", F.max("pnl").over(so_far))
    return peaked.withColumn("drawdown", F.col("peak") - F.col("pnl"))


def carry_drawdown(per_chunk: DataFrame) -> DataFrame:
    """Add the highest PnL of the episode's earlier chunks (``peak_before``) and the largest drawdown up to each chunk's end.

    ``per_chunk`` has one row per episode and chunk with its ``peak``, its lowest PnL ``low`` and its own ``max_drawdown``.
    """
    before = Window.partitionBy(RUN, EP).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.withColumn("peak_before", F.max("peak").over(before))
    return carried.withColumn("max_drawdown", F.greatest("max_drawdown", F.col("peak_before") - F.col("low")))


def pnl_drawdown(marked: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Running peak, drawdown from it and the largest drawdown so far, per episode.

    The rows are stored once in the checkpoint folder, since both they and the summary of their chunks are needed.
    """
    rows = computed_once(drawdown_in_chunks(marked, chunk), "drawdowns")
    per_chunk = rows.groupBy(RUN, EP, CHUNK).agg(
        F.max("peak").alias("peak"), F.min("pnl").alias("low"), F.max("drawdown").alias("max_drawdown")
    )
    before = Window.partitionBy(RUN, EP).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = carry_drawdown(per_chunk).select(RUN, EP, CHUNK, "peak_before", F.max("max_drawdown").over(before).alias("__largest"))
    rows = rows.join(carried, on=[RUN, EP, CHUNK], how="left").withColumn("peak", F.greatest("peak", "peak_before"))
    rows = rows.withColumn("drawdown", F.col("peak") - F.col("pnl"))
    so_far = Window.partitionBy(RUN, EP, CHUNK).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("max_drawdown", F.greatest(F.max("drawdown").over(so_far), "__largest")).drop("peak_before", "__largest")


def trace_fill_events(fills: DataFrame) -> DataFrame:
    """Fills on the market timeline with the mid at the fill step and the slippage from it."""
    slip = F.when(F.col("side") == "ask", F.col("price") - F.col("fill_mid")).otherwise(F.col("fill_mid") - F.col("price"))
    return fills.select(
        "order_id", RUN, "fill_step", F.col("fill_ts").alias("ts"), "side", "price", "size",
        F.col("fill_mid").alias("mid"), slip.alias("slippage"),
    )
