"""Where a backtest's profit came from: the edge earned at each fill, and what the market did afterwards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.operators.ledger import EP, RUN, fee_of, signed_size

HORIZONS = (1, 5, 10, 50, 100)


def _direction() -> Column:
    return signed_size(F.col("side"), F.lit(1.0))


def pnl_attribution(steps: DataFrame, fills: DataFrame, fee_bps: float = 1.0) -> DataFrame:
    """Per episode: profit earned at the fills, profit of the inventory held afterwards, and fees.

    ``steps`` are those of ``episode_split`` and ``fills`` those of ``attach_fills``. A fill on the episode's last
    step is never marked and does not count. Episodes without fills have zeros.
    """
    ends = steps.filter(F.col("step_in_episode") == F.col("episode_steps") - 1).select(
        RUN, EP, "strategy", "symbol", F.col("step").alias("last_step"), F.col("mid").alias("last_mid")
    )
    marked = fills.select(RUN, EP, "fill_step", "side", "price", "size", "fill_mid")
    rows = ends.join(marked, on=[RUN, EP], how="left")
    counted = F.col("fill_step") < F.col("last_step")
    position = signed_size(F.col("side"), F.col("size"))

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(counted, value)), F.lit(0.0))

    sums = rows.groupBy(RUN, EP, "strategy", "symbol").agg(
        F.count_if(counted).alias("fills"),
        total(position * (F.col("fill_mid") - F.col("price"))).alias("edge_pnl"),
        total(position * (F.col("last_mid") - F.col("fill_mid"))).alias("inventory_pnl"),
        total(position * (F.col("last_mid") - F.col("price"))).alias("final_pnl"),
        total(fee_of(F.col("price"), F.col("size"), fee_bps)).alias("fees"),
    )
    return sums.withColumn("net_pnl", F.col("final_pnl") - F.col("fees"))


def fill_markouts(steps: DataFrame, fills: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Adverse selection per strategy, symbol, side and horizon: the edge at the fill and what is left of it later.

    A fill counts at a horizon only if its episode is still running that many steps later. All horizons share one
    join on (run, step). Measures are NULL where no fill counts.
    """
    ahead = fills.select(
        RUN, EP, "strategy", "symbol", "side", "price", "size", "fill_mid", "fill_step",
        F.explode(F.array(*[F.lit(int(h)) for h in horizons])).alias("horizon"),
    ).withColumn("step", F.col("fill_step") + F.col("horizon"))
    later = steps.select(RUN, "step", EP, F.col("mid").alias("later_mid"), F.lit(True).alias("running"))
    rows = ahead.join(later, on=[RUN, "step", EP], how="left")
    size = F.when(F.col("running"), F.col("size"))

    def weighted(value: Column) -> Column:
        return F.sum(size * _direction() * value) / F.sum(size)

    moved_against = _direction() * (F.col("later_mid") - F.col("fill_mid")) < 0
    return rows.groupBy("strategy", "symbol", "side", "horizon").agg(
        F.count("running").alias("fills"),
        weighted(F.col("fill_mid") - F.col("price")).alias("edge"),
        weighted(F.col("later_mid") - F.col("price")).alias("markout"),
        F.avg(F.when(F.col("running"), moved_against.cast("double"))).alias("adverse_share"),
    ).select(
        "strategy", "symbol", "side", "horizon", "fills", "edge", "markout", (F.col("edge") - F.col("markout")).alias("adverse"), "adverse_share"
    )
