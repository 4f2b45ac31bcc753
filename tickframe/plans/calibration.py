"""Fill-model calibration job: profile logged orders, fit per symbol, store the parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import fills


def calibrate(spark: SparkSession, trace: DataFrame, fill_log: DataFrame) -> DataFrame:
    """Fitted (alpha, beta, loss, fitted) per symbol from the fill-distance profile."""
    steps = trace.dropDuplicates(["run_id", "step"])
    profile = fills.fill_distance_profile(fills.order_distances(fill_log, steps))
    return fills.fit_fill_curve(profile, fills.beta_grid(spark))


def calibration_job(spark: SparkSession, trace: DataFrame, fill_log: DataFrame, out_root: str) -> DataFrame:
    """Write the parameters per symbol and, separately, the symbols that fell back to the defaults."""
    params = calibrate(spark, trace, fill_log)
    path = os.path.join(out_root, "fill_model")
    params.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    stored.filter(~F.col("fitted")).select("symbol", F.lit("orders on one side only").alias("reason")).write.mode(
        "overwrite"
    ).parquet(os.path.join(out_root, "fallbacks"))
    return stored
