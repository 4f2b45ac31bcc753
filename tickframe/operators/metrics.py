"""Performance aggregations over marked backtest steps, episodes, strategies and runs.

Step-level inputs are large and keyed by hot values (one strategy or run can dominate),
so everything here is a ``groupBy`` with map-side partial aggregation; per-group
statistics are joined back only through :func:`tickframe.functions.joins.join_small`.
Population versus sample deviations follow each metric's definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.joins import join_small
from tickframe.session import checkpoint_root
from tickframe.functions.windows import CHUNK, DEFAULT_CHUNK, chunked_running_max
from tickframe.operators.ledger import carry_drawdown, drawdown_in_chunks

RUN, EP = "run_id", "episode"
SHARPE_EPS = 1e-12


def sharpe(mean: Column, std: Column, n: Column | None = None, min_n: int = 2) -> Column:
    """mean/std, or 0 with fewer than ``min_n`` observations or a deviation below 1e-12."""
    ok = F.coalesce(std, F.lit(0.0)) >= F.lit(SHARPE_EPS)
    if n is not None:
        ok = ok & (n >= F.lit(min_n))
    return F.when(ok, mean / std).otherwise(F.lit(0.0))


def episode_orders(fill_log: DataFrame, steps: DataFrame) -> DataFrame:
    """Every order once, placed in the episode of its step."""
    orders = fill_log.dropDuplicates(["order_id"]).select(RUN, "step", "filled")
    return orders.join(steps.select(RUN, "step", EP), on=[RUN, "step"], how="inner")


def episode_stats(rewarded: DataFrame, fills: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per episode: PnL, length, return, reward, fees, trades, capture, inventory, fill rate, drawdown."""
    # Steps are summed up per chunk of an episode first, so that an episode without end is no single task.
    per_chunk = drawdown_in_chunks(rewarded).groupBy(RUN, EP, CHUNK).agg(
        F.max("strategy").alias("strategy"),
        F.max("symbol").alias("symbol"),
        F.max("complete").alias("complete"),
        F.count(F.lit(1)).alias("length"),
        F.max_by("pnl", "step").alias("final_pnl"),
        F.sum("reward").alias("reward_sum"),
        F.sum("q").alias("__q"),
        F.max("peak").alias("peak"),
        F.min("pnl").alias("low"),
        F.max("drawdown").alias("max_drawdown"),
    )
    steps = carry_drawdown(per_chunk).groupBy(RUN, EP).agg(
        *[F.max(c).alias(c) for c in ("strategy", "symbol", "complete", "max_drawdown")],
        *[F.sum(c).alias(c) for c in ("length", "reward_sum")],
        F.max_by("final_pnl", CHUNK).alias("final_pnl"),
        (F.sum("__q") / F.sum("length")).alias("mean_inventory"),
    )
    fill_agg = fills.groupBy(RUN, EP).agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum(F.col("size") * F.col("price") * F.lit(0.0001)).alias("fees"),
        F.sum(F.col("size") * F.abs(F.col("price") - F.col("fill_mid"))).alias("spread_captured"),
    )
    order_agg = orders.groupBy(RUN, EP).agg(
        F.count(F.lit(1)).alias("__orders"), F.count_if("filled").alias("__filled")
    )
    out = steps.join(fill_agg, on=[RUN, EP], how="left").join(order_agg, on=[RUN, EP], how="left")
    return out.select(
        RUN,
        EP,
        "strategy",
        "symbol",
        "complete",
        "length",
        "final_pnl",
        (F.col("final_pnl") / F.col("length")).alias("ret"),
        "reward_sum",
        F.coalesce("trades", F.lit(0)).cast("bigint").alias("trades"),
        F.coalesce("fees", F.lit(0.0)).alias("fees"),
        F.coalesce("spread_captured", F.lit(0.0)).alias("spread_captured"),
        (F.col("final_pnl") - F.coalesce("fees", F.lit(0.0))).alias("net_pnl"),
        "mean_inventory",
        (F.col("__filled") / F.col("__orders")).alias("fill_rate"),
        F.coalesce("max_drawdown", F.lit(0.0)).alias("max_drawdown"),
    )


def strategy_summary(episodes: DataFrame, marked: DataFrame) -> DataFrame:
    """Eighteen metrics per strategy over its episodes and its pooled steps (population statistics)."""
    ep = episodes.groupBy("strategy").agg(
        F.sum("final_pnl").alias("total_pnl"),
        F.avg("final_pnl").alias("mean_pnl"),
        F.stddev_pop("final_pnl").alias("std_pnl"),
        F.min("final_pnl").alias("min_pnl"),
        F.max("final_pnl").alias("max_pnl"),
        F.avg("ret").alias("mean_return"),
        F.stddev_pop("ret").alias("std_return"),
        F.count(F.lit(1)).alias("__n"),
        F.avg("fill_rate").alias("mean_fill_rate"),
        F.stddev_pop("fill_rate").alias("std_fill_rate"),
        F.avg("max_drawdown").alias("mean_drawdown"),
        F.max("max_drawdown").alias("max_drawdown"),
        F.avg("length").alias("mean_length"),
        F.sum("length").cast("bigint").alias("total_steps"),
    )
    inv = marked.groupBy("strategy").agg(
        F.avg("q").alias("mean_inventory"),
        F.stddev_pop("q").alias("std_inventory"),
        F.var_pop("q").alias("inventory_variance"),
        F.max(F.abs("q")).alias("max_abs_inventory"),
    )
    out = ep.join(inv, on="strategy", how="left")
    return out.select(
        "strategy", "total_pnl", "mean_pnl", "std_pnl", "min_pnl", "max_pnl", "mean_return", "std_return",
        sharpe(F.col("mean_return"), F.col("std_return"), F.col("__n")).alias("sharpe"),
        "mean_inventory", "std_inventory", "inventory_variance", "max_abs_inventory", "mean_fill_rate",
        "std_fill_rate", "mean_drawdown", "max_drawdown", "mean_length", "total_steps",
    )


def run_sharpe(episode_log: DataFrame, risk_free: float = 0.0) -> DataFrame:
    """Unannualised Sharpe ratio of logged episode PnL per training run."""
    eps = episode_log.dropDuplicates([RUN, "episode"])
    agg = eps.groupBy(RUN).agg(
        F.count(F.lit(1)).alias("episodes"),
        F.avg(F.col("pnl") - F.lit(risk_free)).alias("mean_pnl"),
        F.stddev_pop("pnl").alias("std_pnl"),
    )
    return agg.withColumn("sharpe", sharpe(F.col("mean_pnl"), F.col("std_pnl"), F.col("episodes")))


def inventory_stats(marked: DataFrame, ddof: int = 0) -> DataFrame:
    """Inventory statistics per run; deviation and variance use divisor ``steps - ddof``."""
    agg = marked.groupBy(RUN).agg(
        F.count(F.lit(1)).alias("steps"),
        F.avg("q").alias("mean_q"),
        F.var_pop("q").alias("__var_pop"),
        F.min("q").alias("min_q"),
        F.max("q").alias("max_q"),
    )
    n = F.col("steps")
    var = F.when(n - ddof > 0, F.col("__var_pop") * n / (n - F.lit(ddof)))
    if ddof == 0:
        var = F.col("__var_pop")
    return agg.select(
        RUN, "steps", "mean_q", F.sqrt(var).alias("std_q"), var.alias("var_q"), "min_q", "max_q",
        (F.col("max_q") - F.col("min_q")).alias("range_q"),
    )


def fill_stats(fill_log: DataFrame) -> DataFrame:
    """Orders, filled orders, fill rate and unweighted mean size and price of filled orders per run."""
    orders = fill_log.dropDuplicates(["order_id"])
    agg = orders.groupBy(RUN).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("filled").alias("filled"),
        F.avg(F.when(F.col("filled"), F.col("size"))).alias("mean_fill_size"),
        F.avg(F.when(F.col("filled"), F.col("price"))).alias("mean_fill_price"),
    )
    return agg.select(
        RUN, "orders", "filled", (F.col("filled") / F.col("orders")).alias("fill_rate"), "mean_fill_size",
        "mean_fill_price",
    )


def backtest_report(episodes: DataFrame, marked: DataFrame, fills: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Per run: finished-episode PnL statistics, fill share, inventory variance and whole-run drawdown.

    The whole-run drawdown needs a running maximum over the run, across episode resets;
    it is chunked so a long run is not one task.
    """
    fin = episodes.groupBy(RUN).agg(
        F.count_if("complete").alias("finished"),
        F.avg(F.when(F.col("complete"), F.col("final_pnl"))).alias("__mean"),
        F.stddev_pop(F.when(F.col("complete"), F.col("final_pnl"))).alias("__std"),
    )
    peaked = chunked_running_max(marked.select(RUN, "step", "pnl"), [RUN], "step", F.col("pnl"), "__peak", chunk=chunk)
    fill_steps = fills.select(RUN, F.col("fill_step").alias("step")).distinct().withColumn("__filled", F.lit(1))
    with_fills = peaked.join(fill_steps, on=[RUN, "step"], how="left")
    steps = with_fills.groupBy(RUN).agg(
        F.count(F.lit(1)).alias("__steps"),
        F.count("__filled").alias("__fill_steps"),
        F.max_by("pnl", "step").alias("__last_pnl"),
        F.max(F.col("__peak") - F.col("pnl")).alias("max_drawdown"),
    )
    inv = marked.groupBy(RUN).agg(F.var_pop("q").alias("inventory_variance"))
    out = steps.join(fin, on=RUN, how="left").join(inv, on=RUN, how="left")
    finished = F.coalesce(F.col("finished"), F.lit(0))
    return out.select(
        RUN,
        finished.cast("bigint").alias("finished"),
        F.when(finished > 0, F.col("__mean")).otherwise(F.col("__last_pnl")).alias("mean_pnl"),
        F.when(finished > 0, F.col("__std")).otherwise(F.lit(0.0)).alias("std_pnl"),
        F.when(finished > 0, sharpe(F.col("__mean"), F.col("__std"), finished)).otherwise(F.lit(0.0)).alias("sharpe"),
        (F.col("__fill_steps") / F.col("__steps")).alias("fill_share"),
        "inventory_variance",
        "max_drawdown",
    )


def evaluation_report(episodes: DataFrame, baseline: str = "fixed_spread") -> DataFrame:
    """Per strategy: PnL, reward, Sharpe, inventory variance, fill rate, drawdown and target check."""
    agg = episodes.groupBy("strategy").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.sum("final_pnl").alias("total_pnl"),
        F.avg("final_pnl").alias("mean_pnl"),
        F.stddev_pop("final_pnl").alias("std_pnl"),
        F.avg("reward_sum").alias("mean_reward"),
        F.stddev_pop("reward_sum").alias("std_reward"),
        F.var_pop("mean_inventory").alias("inv_var"),
        F.avg("fill_rate").alias("mean_fill_rate"),
        F.max("max_drawdown").alias("worst_drawdown"),
    ).withColumn("sharpe", sharpe(F.col("mean_pnl"), F.col("std_pnl")))
    # A single row (or none): the baseline's mean PnL, attached by a one-row broadcast.
    base = agg.filter(F.col("strategy") == F.lit(baseline)).select(F.col("mean_pnl").alias("baseline_pnl"))
    out = agg.join(F.broadcast(base), how="left")
    meets = (
        (F.col("mean_pnl") >= F.lit(0.9) * F.col("baseline_pnl"))
        & (F.col("sharpe") >= F.lit(2.0))
        & (F.col("inv_var") <= F.lit(6000.0))
    )
    return out.select(
        "strategy", "episodes", "total_pnl", "mean_pnl", "std_pnl", "mean_reward", "std_reward", "sharpe", "inv_var",
        "mean_fill_rate", "worst_drawdown", "baseline_pnl", F.coalesce(meets, F.lit(False)).alias("meets_targets"),
    )


def trace_summary(rewarded: DataFrame, fills: DataFrame) -> DataFrame:
    """Per run: steps, final PnL and inventory, inventory range and sample deviation, fills and reward stats."""
    steps = rewarded.groupBy(RUN).agg(
        F.count(F.lit(1)).alias("steps"),
        F.max_by("pnl", "step").alias("final_pnl"),
        F.max_by("q", "step").alias("final_q"),
        F.min("q").alias("min_q"),
        F.max("q").alias("max_q"),
        F.stddev_samp("q").alias("std_q"),
        F.avg("reward").alias("mean_reward"),
        F.stddev_samp("reward").alias("std_reward"),
    )
    f = fills.groupBy(RUN).agg(F.count(F.lit(1)).alias("fills"))
    out = steps.join(f, on=RUN, how="left").withColumn("fills", F.coalesce("fills", F.lit(0)).cast("bigint"))
    return out.select(
        RUN, "steps", "final_pnl", "final_q", "min_q", "max_q", "std_q", "fills",
        (F.col("fills") / F.col("steps")).alias("fill_ratio"), "mean_reward", "std_reward",
    )


def quote_vs_market(priced: DataFrame, fills: DataFrame) -> DataFrame:
    """Per strategy: quoted versus market spread, distance behind the touch, quote ranges, fills per side."""
    best_bid = F.col("mid") - F.col("spread") / 2
    best_ask = F.col("mid") + F.col("spread") / 2
    q = priced.groupBy("strategy").agg(
        F.count(F.lit(1)).alias("steps"),
        F.avg(F.col("ask") - F.col("bid")).alias("mean_quoted_spread"),
        F.avg("spread").alias("mean_market_spread"),
        F.avg(best_bid - F.col("bid")).alias("mean_bid_gap"),
        F.avg(F.col("ask") - best_ask).alias("mean_ask_gap"),
        F.min("bid").alias("min_bid"),
        F.max("bid").alias("max_bid"),
        F.avg("bid").alias("mean_bid"),
        F.min("ask").alias("min_ask"),
        F.max("ask").alias("max_ask"),
        F.avg("ask").alias("mean_ask"),
    )
    f = fills.groupBy("strategy").agg(
        F.count_if(F.col("side") == "bid").alias("bid_fills"), F.count_if(F.col("side") == "ask").alias("ask_fills")
    )
    out = q.join(f, on="strategy", how="left")
    return out.withColumns(
        {
            "bid_fills": F.coalesce("bid_fills", F.lit(0)).cast("bigint"),
            "ask_fills": F.coalesce("ask_fills", F.lit(0)).cast("bigint"),
        }
    )


def mean_pnl_curve(marked: DataFrame) -> DataFrame:
    """Mean, min and max PnL per strategy and step within episode, across the episodes reaching it."""
    return marked.groupBy("strategy", "step_in_episode").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.avg("pnl").alias("mean_pnl"),
        F.min("pnl").alias("min_pnl"),
        F.max("pnl").alias("max_pnl"),
    )


def value_histogram(values: DataFrame, group: str, bins: dict[str, int]) -> DataFrame:
    """Equal-width histograms per (group, variable) with empty bins, counts and densities.

    ``values`` has columns ``group, variable, value``; ``bins`` maps a variable to its bin
    count. Values are first reduced to counts per distinct value, so the join with the
    per-group ranges works on a reduced table.
    """
    nbins = F.element_at(F.create_map(*[x for k, b in bins.items() for x in (F.lit(k), F.lit(b))]), F.col("variable"))
    counts = values.groupBy(group, "variable", "value").agg(F.count(F.lit(1)).alias("__k"))
    # The reduced counts feed both the ranges and the binning: store them once in the
    # shared checkpoint folder instead of recomputing the upstream plan twice.
    checkpoint_root(values.sparkSession)
    counts = counts.checkpoint(eager=True)
    stats = counts.groupBy(group, "variable").agg(
        F.min("value").alias("__lo0"), F.max("value").alias("__hi0"), F.sum("__k").alias("__n")
    )
    same = F.col("__lo0") == F.col("__hi0")
    stats = stats.select(
        group,
        "variable",
        "__n",
        nbins.alias("__b"),
        F.when(same, F.col("__lo0") - 0.5).otherwise(F.col("__lo0")).alias("__lo"),
        F.when(same, F.col("__hi0") + 0.5).otherwise(F.col("__hi0")).alias("__hi"),
    ).withColumn("__w", (F.col("__hi") - F.col("__lo")) / F.col("__b"))
    j = join_small(counts, stats, on=[group, "variable"])
    guess = F.floor((F.col("value") - F.col("__lo")) / F.col("__w")).cast("int")
    j = j.withColumn("__g", F.least(F.greatest(guess, F.lit(0)), F.col("__b") - 1))
    # Snap to the bin whose edges lo + i·width actually contain the value.
    lo_edge = F.col("__lo") + F.col("__g") * F.col("__w")
    hi_edge = F.col("__lo") + (F.col("__g") + 1) * F.col("__w")
    fixed = (
        F.when((F.col("value") < lo_edge) & (F.col("__g") > 0), F.col("__g") - 1)
        .when((F.col("value") >= hi_edge) & (F.col("__g") < F.col("__b") - 1), F.col("__g") + 1)
        .otherwise(F.col("__g"))
    )
    binned = j.withColumn("bin", fixed).groupBy(group, "variable", "bin").agg(F.sum("__k").alias("count"))
    grid = stats.select(group, "variable", "__n", "__lo", "__w", F.explode(F.sequence(F.lit(0), F.col("__b") - 1)).alias("bin"))
    out = grid.join(binned, on=[group, "variable", "bin"], how="left")
    return out.select(
        group,
        "variable",
        F.col("bin").cast("int").alias("bin"),
        (F.col("__lo") + F.col("bin") * F.col("__w")).alias("bin_lo"),
        (F.col("__lo") + (F.col("bin") + 1) * F.col("__w")).alias("bin_hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        (F.coalesce("count", F.lit(0)) / (F.col("__n") * F.col("__w"))).alias("density"),
    )


LEADERBOARD_METRICS = ["total_pnl", "mean_pnl", "sharpe", "mean_fill_rate"]


def strategy_leaderboard(summary: DataFrame, control: str = "random", metrics: list[str] = LEADERBOARD_METRICS) -> DataFrame:
    """Best strategy per headline metric (ties to the smaller name) and whether the control beats all others."""
    long = summary.select(
        "strategy",
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])),
    )
    w = Window.partitionBy("metric").orderBy(F.col("value").desc_nulls_last(), F.col("strategy").asc())
    ranked = long.withColumn("__r", F.row_number().over(w))
    is_ctrl = F.col("strategy") == F.lit(control)
    agg = ranked.groupBy("metric").agg(
        F.max(F.when((F.col("__r") == 1) & F.col("value").isNotNull(), F.col("strategy"))).alias("best_strategy"),
        F.max(F.when((F.col("__r") == 1) & F.col("value").isNotNull(), F.col("value"))).alias("best_value"),
        F.max(F.when(is_ctrl, F.col("value"))).alias("control_value"),
        F.max(F.when(~is_ctrl, F.col("value"))).alias("__others"),
    )
    beats = F.col("control_value").isNotNull() & (
        F.col("__others").isNull() | (F.col("control_value") > F.col("__others"))
    )
    return agg.select("metric", "best_strategy", "best_value", "control_value", beats.alias("control_beats_all"))


def dataset_profile(bars: DataFrame) -> DataFrame:
    """Per exchange and symbol: bar count, time and price ranges, mean spread and volatility, spread in bps."""
    agg = bars.groupBy("exchange", "symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("midprice").alias("min_mid"),
        F.max("midprice").alias("max_mid"),
        F.avg("spread").alias("mean_spread"),
        F.avg("volatility").alias("mean_volatility"),
        F.avg("midprice").alias("__mean_mid"),
    )
    return agg.withColumn("spread_bps", F.lit(10_000.0) * F.col("mean_spread") / F.col("__mean_mid")).drop("__mean_mid")
