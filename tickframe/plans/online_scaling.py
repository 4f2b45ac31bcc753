"""Observations standardised as a running system must: by what was known before the episode began.

Statistics are kept per run as count, mean and squared deviation of each component. Those of two sets of rows
merge exactly, shift of the means included, so a new episode needs the stored figures and its own rows only.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.sources.stores import path_exists

RUN, EP = "run_id", "episode"
STATE = f"{RUN} string, {EP} bigint, n bigint, mean array<double>, m2 array<double>, batch bigint"


def episode_moments(observations: DataFrame, components: list[str]) -> DataFrame:
    """Count, mean and sum of squared deviations of each component, per episode."""
    count = F.count(F.lit(1))
    return observations.groupBy(RUN, EP).agg(
        count.alias("n"), F.array(*[F.avg(c) for c in components]).alias("mean"), F.array(*[F.var_pop(c) * count for c in components]).alias("m2")
    )


def merge_in_order(episodes: DataFrame, opening: DataFrame, size: int) -> DataFrame:
    """For each episode the moments of all rows before it (``seen, mean, m2``) and up to its end (``n, ...`` with ``after_``).

    ``opening`` has the stored moments of each run, to which the episodes are added in their order.
    """
    stored = opening.select(RUN, F.col("n").alias("n0"), F.col("mean").alias("mean0"), F.col("m2").alias("m20"))
    rows = episodes.join(stored, RUN, "left")
    series = Window.partitionBy(RUN).orderBy(EP)
    before, upto = series.rowsBetween(Window.unboundedPreceding, -1), series.rowsBetween(Window.unboundedPreceding, 0)
    # Deviations are added up around a mean that is known from the start, so that large values do not cancel.
    rows = rows.withColumn("centre", F.coalesce("mean0", F.first("mean").over(upto)))

    def moments(frame: Window) -> tuple[Column, Column, Column]:
        total = F.coalesce(F.col("n0"), F.lit(0)) + F.coalesce(F.sum("n").over(frame), F.lit(0))
        means, squares = [], []
        for i in range(size):
            shift = F.get("mean", i) - F.get("centre", i)
            first = F.coalesce(F.sum(F.col("n") * shift).over(frame), F.lit(0.0))
            second = F.coalesce(F.sum(F.get("m2", i) + F.col("n") * shift * shift).over(frame), F.lit(0.0)) + F.coalesce(F.get("m20", i), F.lit(0.0))
            means.append(F.get("centre", i) + F.try_divide(first, total))
            squares.append(F.greatest(second - F.try_divide(first * first, total), F.lit(0.0)))
        return total, F.array(*means), F.array(*squares)

    seen, mean, m2 = moments(before)
    after, after_mean, after_m2 = moments(upto)
    return rows.select(
        RUN, EP, seen.alias("seen"), mean.alias("mean"), m2.alias("m2"), after.alias("after_n"), after_mean.alias("after_mean"), after_m2.alias("after_m2")
    )


def scale_online_job(spark: SparkSession, observations: DataFrame, components: list[str], root: str) -> DataFrame:
    """Standardise new episodes by the statistics of their run's earlier ones, and bring the stored statistics up to date.

    ``observations`` has ``run_id, step, episode`` and ``components``; episodes come whole, in any number at a time, and
    after the stored ones. Those that are stored already are left out, so a repeated call adds nothing. All rows so far
    are returned: ``seen`` counts the earlier steps, ``z`` holds the observations as they are while there are none.
    """
    states, rows_path = os.path.join(root, "statistics"), os.path.join(root, "rows")
    earlier = spark.read.schema(STATE).parquet(states) if path_exists(spark, states) else spark.createDataFrame([], STATE)
    batch = (earlier.agg(F.max("batch")).first()[0] or 0) + 1
    opening = earlier.groupBy(RUN).agg(F.max_by(F.struct(EP, "n", "mean", "m2"), EP).alias("last")).select(RUN, "last.*")
    done = opening.select(RUN, F.col(EP).alias("done"))
    new = observations.join(done, RUN, "left").where(F.col("done").isNull() | (F.col(EP) > F.col("done"))).drop("done")
    merged = merge_in_order(episode_moments(new, components), opening, len(components))

    x = F.array(*[F.col(c).cast("double") for c in components])
    scaled = F.transform(x, lambda v, i: (v - F.get("mean", i)) / F.sqrt(F.get("m2", i) / F.col("seen") + F.lit(1e-8)))
    rows = new.join(merged, [RUN, EP]).select(RUN, "step", EP, "seen", F.when(F.col("seen") > 0, scaled).otherwise(x).alias("z"))
    # The rows go first: if the job stops in between, the same batch is written again.
    rows.withColumn("batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(rows_path)
    last = F.max_by(F.struct(F.col(EP), F.col("after_n").alias("n"), F.col("after_mean").alias("mean"), F.col("after_m2").alias("m2")), EP)
    closing = merged.groupBy(RUN).agg(last.alias("last")).select(RUN, "last.*")
    closing.withColumn("batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(states)
    return spark.read.schema(rows.schema).parquet(rows_path).select(rows.columns)
