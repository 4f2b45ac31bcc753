"""Quote scoring: turn logged actions into prices, and score what baseline rules would quote.

The scoring rules read logged steps with the rebuilt inventory; their output never feeds
back into that inventory. All of it is row-wise column arithmetic (no shuffle).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_OFFSET = 9


def order_prices(steps: DataFrame, offset_unit: float = 0.5, tick_size: float = 0.01) -> DataFrame:
    """Bid and ask limit prices, order size and distance from the touch of each logged action."""
    half = F.col("spread") / 2
    return steps.withColumns(
        {
            "bid": F.col("mid") - half - F.lit(offset_unit) * F.col("action_bid_off"),
            "ask": F.col("mid") + half + F.lit(offset_unit) * F.col("action_ask_off"),
            "size": (F.lit(10.0) * (F.col("action_size_idx") + 1)).cast("double"),
            "bid_dist_ticks": F.lit(offset_unit) * F.col("action_bid_off") / F.lit(tick_size),
            "ask_dist_ticks": F.lit(offset_unit) * F.col("action_ask_off") / F.lit(tick_size),
            "bid_dist_units": F.col("action_bid_off").cast("int"),
            "ask_dist_units": F.col("action_ask_off").cast("int"),
        }
    )


def fixed_spread_quotes(marked: DataFrame, spread_ticks: int = 2, inventory_cap: float = 50.0) -> DataFrame:
    """Fixed offsets unless inventory is beyond the cap, then the widest quotes at the smallest size."""
    over = F.abs(F.col("q")) > F.lit(inventory_cap)
    return marked.withColumns(
        {
            "bid_off": F.when(over, F.lit(MAX_OFFSET)).otherwise(F.lit(spread_ticks)).cast("int"),
            "ask_off": F.when(over, F.lit(MAX_OFFSET)).otherwise(F.lit(spread_ticks)).cast("int"),
            "size_idx": F.when(over, F.lit(0)).otherwise(F.lit(2)).cast("int"),
        }
    )


def _offset(quote: Column) -> Column:
    # Distance in quarter-spreads, capped; a zero spread gives the cap.
    ratio = F.try_divide(F.lit(4.0) * F.abs(quote - F.col("mid")), F.col("spread"))
    return F.least(F.coalesce(F.floor(ratio), F.lit(MAX_OFFSET)), F.lit(MAX_OFFSET)).cast("int")


def avellaneda_stoikov_quotes(
    marked: DataFrame,
    gamma: float = 0.1,
    sigma: float = 0.2,
    horizon: float = 1.0,
    k: float = 1.0,
    max_inventory: float = 100.0,
) -> DataFrame:
    """Reservation price and optimal half-width of Avellaneda and Stoikov (2008), with time left as tau."""
    tau = F.lit(horizon) * (F.col("episode_steps") - F.col("step_in_episode")) / F.col("episode_steps")
    g_s2 = gamma * sigma * sigma
    reservation = F.col("mid") - F.lit(g_s2) * F.col("q") * tau
    width = F.lit(g_s2) * tau + F.lit((2.0 / gamma) * math.log(1.0 + gamma / k))
    ratio = F.abs(F.col("q")) / F.lit(max_inventory)
    staged = marked.withColumns({"reservation": reservation, "__width": width})
    staged = staged.withColumns(
        {"bid": F.col("reservation") - F.col("__width") / 2, "ask": F.col("reservation") + F.col("__width") / 2}
    )
    return staged.withColumns(
        {
            "bid_off": _offset(F.col("bid")),
            "ask_off": _offset(F.col("ask")),
            "size_idx": F.when(ratio < 0.2, 4).when(ratio < 0.5, 3).when(ratio < 0.8, 2).otherwise(1).cast("int"),
        }
    ).drop("__width")


def inventory_skew_quotes(
    marked: DataFrame, base: int = 2, sensitivity: float = 0.5, max_inventory: float = 100.0
) -> DataFrame:
    """Offsets skewed by inventory, with the rule's side convention as written (long tightens the bid)."""
    d = F.floor(F.abs(F.col("q")) * F.lit(sensitivity))
    tight = F.greatest(F.lit(0), F.lit(base) - d)
    wide = F.least(F.lit(MAX_OFFSET), F.lit(base) + d)
    long = F.col("q") > 0
    ratio = F.abs(F.col("q")) / F.lit(max_inventory)
    return marked.withColumns(
        {
            "bid_off": F.when(long, tight).otherwise(wide).cast("int"),
            "ask_off": F.when(long, wide).otherwise(tight).cast("int"),
            "size_idx": F.when(ratio > 0.8, 0).when(ratio > 0.5, 1).otherwise(2).cast("int"),
        }
    )


def quoted_sides(priced: DataFrame) -> DataFrame:
    """One row per quoted side of each step with its unscaled offset ``d`` and order size."""
    sides = F.array(
        F.struct(F.lit("bid").alias("side"), F.col("bid_dist_units").alias("d")),
        F.struct(F.lit("ask").alias("side"), F.col("ask_dist_units").alias("d")),
    )
    return priced.select("*", F.inline(sides))


def fill_probability(sides: DataFrame, touch_prob: float | None = None) -> DataFrame:
    """The four fill-probability models for each quoted side; all are non-increasing in ``d``."""
    d = F.col("d").cast("double")
    vol = F.col("vol")
    probs = {
        "p_exponential": F.least(F.exp(-2.0 * d), F.lit(1.0)),
        "p_linear": F.greatest(F.lit(0.0), F.lit(1.0) - d / 10.0),
        "p_volatility": F.when(
            vol.isNotNull(),
            F.least(F.greatest(F.lit(0.7) * F.exp(-3.0 * d) * F.exp(F.lit(-0.75) * vol), F.lit(0.0)), F.lit(1.0)),
        ),
        "p_tiered": F.when(d == 0, 0.15).when(d <= 1, 0.05).when(d <= 2, 0.02).otherwise(0.01),
    }
    if touch_prob is not None:
        probs = {k: F.when(d == 0, F.lit(float(touch_prob))).otherwise(v) for k, v in probs.items()}
    return sides.withColumns(probs)


def expected_fill_sizes(probs: DataFrame) -> DataFrame:
    """Expected filled size per quoted side under the exponential and linear models (no random draw)."""
    d = F.col("d").cast("double")
    return probs.withColumns(
        {
            # 70% of fills are full and the rest fill 20-80% (mean 50%): 0.7 + 0.3 * 0.5 = 0.85.
            "e_exponential": F.lit(0.85) * F.col("p_exponential") * F.col("size"),
            "e_linear": F.col("p_linear") * F.col("size") * F.greatest(F.lit(0.1), F.lit(1.0) - d / 10.0),
        }
    )


def expected_fills(probs: DataFrame) -> DataFrame:
    """Expected filled size summed per run and side."""
    e = expected_fill_sizes(probs)
    return e.groupBy("run_id", "side").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.sum("size").alias("size_total"),
        F.sum("e_exponential").alias("expected_exponential"),
        F.sum("e_linear").alias("expected_linear"),
    )


def calibrated_expected_fills(steps: DataFrame, curves: DataFrame, offset_unit: float = 0.5, alpha: float = 0.8, beta: float = 0.5) -> DataFrame:
    """Expected filled size per run and side under each symbol's fitted curve (``symbol, alpha, beta``).

    Symbols without a curve get ``alpha`` and ``beta``. Quotes are counted per run, offset and size before they
    meet the curves, so only a few rows per run are joined.
    """
    sides = quoted_sides(order_prices(steps, offset_unit)).groupBy("run_id", "symbol", "side", "d", "size").agg(F.count(F.lit(1)).alias("n"))
    fitted = curves.select("symbol", F.col("alpha").alias("__alpha"), F.col("beta").alias("__beta"))
    a, b = F.coalesce("__alpha", F.lit(alpha)), F.coalesce("__beta", F.lit(beta))
    filled = F.least(a * F.exp(-b * F.lit(offset_unit) * F.col("d")), F.lit(1.0))
    return sides.join(fitted, on="symbol", how="left").groupBy("run_id", "side").agg(
        F.sum("n").alias("quotes"),
        F.sum(F.col("n") * F.col("size")).alias("size_total"),
        F.sum(F.lit(0.85) * filled * F.col("size") * F.col("n")).alias("expected_size"),
    )
