"""Pre-training job: standardised states, advantages and shuffled minibatches for a trainer."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.operators import trajectories as tr
from tickframe.plans.episode_windows import keyed_uniform
from tickframe.sources.stores import computed_once, read_store


def training_batches(rollouts: DataFrame, minibatch_size: int = 64, seed: int = 0) -> DataFrame:
    """Every rollout row with ``z``, ``advantage``, ``ret``, ``adv_norm`` and a shuffled minibatch id.

    Rows of each buffer are put in a seeded random order and cut into consecutive
    minibatches of ``minibatch_size`` (the last one may be short).
    """
    adv = computed_once(tr.gae_advantages(rollouts), "advantages")
    scaled = tr.feature_scaler(rollouts, adv)
    rows = (
        rollouts.select(*tr.BUFFER, "t", "action", "log_prob", "value", "done")
        .join(scaled.select(*tr.BUFFER, "t", "z", "adv_norm"), on=[*tr.BUFFER, "t"])
        .join(adv.select(*tr.BUFFER, "t", "advantage", "ret"), on=[*tr.BUFFER, "t"])
    )
    u = keyed_uniform(F.lit(seed), F.col("run_id"), F.col("update_id"), F.col("t"))
    w = Window.partitionBy(*tr.BUFFER).orderBy(u, F.col("t"))
    pos = F.row_number().over(w) - 1
    return rows.withColumn("position", pos).withColumn(
        "minibatch", F.floor(F.col("position") / F.lit(minibatch_size)).cast("int")
    )


def training_batch_job(spark: SparkSession, rollouts: DataFrame, out_path: str, minibatch_size: int = 64, seed: int = 0) -> DataFrame:
    """Write the prepared rows partitioned by run, sorted by buffer, minibatch and position."""
    batches = training_batches(rollouts, minibatch_size, seed)
    (
        batches.hint("rebalance", "run_id", "update_id")
        .sortWithinPartitions("update_id", "minibatch", "position")
        .write.mode("overwrite").option("partitionOverwriteMode", "static")
        .partitionBy("run_id")
        .parquet(out_path)
    )
    return read_store(spark, out_path, ["run_id"], batches.schema).select(*batches.columns)
