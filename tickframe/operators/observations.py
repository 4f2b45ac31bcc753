"""Observation features a policy sees at each logged step, in the replay, basic and realistic layouts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUN, EP = "run_id", "episode"


def state_features(marked: DataFrame, max_inventory: float = 100.0) -> DataFrame:
    """Replay layout (``f_*``) and basic layout (``b_*``) features per step, within each episode."""
    w = Window.partitionBy(RUN, EP).orderBy("step")
    k = F.col("step_in_episode").cast("double")
    n = F.col("episode_steps").cast("double")
    prev = F.lag("mid").over(w)
    staged = marked.withColumns(
        {
            "__ret": F.try_divide(F.col("mid"), prev) - 1,
            "__diff": F.col("mid") - prev,
        }
    )
    vol = F.stddev_pop("__diff").over(w.rowsBetween(-18, 0))
    return staged.select(
        RUN,
        "step",
        (F.col("mid") / F.lit(100.0)).alias("f_mid"),
        (F.col("spread") / F.lit(0.01)).alias("f_spread"),
        (F.col("q") / F.lit(max_inventory)).alias("f_inv"),
        (F.col("pnl") / F.lit(1000.0)).alias("f_pnl"),
        (k / n).alias("f_time"),
        F.coalesce(F.col("__ret"), F.lit(0.0)).alias("b_ret"),
        F.when(k < 1, F.lit(0.0)).otherwise(F.coalesce(vol, F.lit(0.0))).alias("b_vol"),
        F.try_divide(F.col("spread"), F.col("mid")).alias("b_spread"),
        (F.col("q") / F.lit(max_inventory)).alias("b_inv"),
        ((n - k) / n).alias("b_time_left"),
    )


def realistic_observations(marked: DataFrame, max_inventory: float = 300.0, episode_length: int = 1000, window: int = 20) -> DataFrame:
    """Realistic layout (``r_*``): return, annualised volatility of the last ``window`` mids, spread, inventory, time left.

    Volatility is 0 until the episode has half a window of mids. Time left refers to the fixed ``episode_length``,
    since a policy cannot know how long its episode will last.
    """
    w = Window.partitionBy(RUN, EP).orderBy("step")
    k = F.col("step_in_episode")
    staged = marked.withColumn("__ratio", F.try_divide(F.col("mid"), F.lag("mid").over(w)))
    vol = F.stddev_pop(F.log("__ratio")).over(w.rowsBetween(2 - window, 0)) * F.lit(math.sqrt(252))
    return staged.select(
        RUN,
        "step",
        F.coalesce(F.col("__ratio") - 1, F.lit(0.0)).alias("r_ret"),
        F.when(k + 1 >= window // 2, F.coalesce(vol, F.lit(0.0))).otherwise(F.lit(0.0)).alias("r_vol"),
        F.col("spread").alias("r_spread"),
        (F.col("q") / F.lit(max_inventory)).alias("r_inv"),
        (F.lit(1.0) - k / F.lit(episode_length)).alias("r_time_left"),
    )
