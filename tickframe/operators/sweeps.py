"""Training-run analytics: parameter sweeps, seeds, early stopping and run-log summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELL = ["sweep_id", "lambda", "H", "seed"]
SWEEP_METRICS = ["pnl", "sharpe", "fill_rate", "inv_var", "max_dd"]

# The risk-parameter grid every sweep runs: inventory penalty lambda, horizon H and seed.
SWEEP_LAMBDAS = [0.0025, 0.003, 0.0035]
SWEEP_HORIZONS = [25, 30, 40]
SWEEP_SEEDS = [11, 23]


def two_decimals(x: Column) -> Column:
    """Text of ``x`` correctly rounded to 2 decimals (half-even on the exact binary value, no grouping)."""
    return F.regexp_replace(F.format_number(x, 2), ",", "")


def latest_cells(sweep_runs: DataFrame) -> DataFrame:
    """One row per sweep cell: the run that finished last (a re-run replaces the earlier result)."""
    payload = [c for c in sweep_runs.columns if c not in CELL]
    best = sweep_runs.groupBy(*CELL).agg(F.max_by(F.struct(*payload), "finished_at").alias("__r"))
    return best.select(*CELL, *[F.col(f"__r.{c}").alias(c) for c in payload])


def seed_summary(sweep_runs: DataFrame) -> DataFrame:
    """Mean and sample deviation across seeds per sweep cell and metric, with 'mean ± std' labels."""
    ok = latest_cells(sweep_runs).filter(F.col("error").isNull())
    long = ok.select(
        "sweep_id", "lambda", "H",
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in SWEEP_METRICS])),
    )
    agg = long.groupBy("sweep_id", "lambda", "H", "metric").agg(
        F.count(F.lit(1)).alias("seeds"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std")
    )
    label = F.when(F.col("std").isNotNull(), F.concat_ws(" ± ", two_decimals(F.col("mean")), two_decimals(F.col("std"))))
    return agg.withColumn("label", label)


def sweep_grid(spark: SparkSession) -> DataFrame:
    rows = [(lam, h, s) for lam in SWEEP_LAMBDAS for h in SWEEP_HORIZONS for s in SWEEP_SEEDS]
    return spark.createDataFrame(rows, "lambda double, H int, seed int")


def sweep_best(sweep_runs: DataFrame, grid: DataFrame) -> DataFrame:
    """Each sweep on the full grid: missing and failed cells zeroed, best PnL and Sharpe cells marked."""
    cells = latest_cells(sweep_runs)
    sweeps = sweep_runs.select("sweep_id").distinct()
    # The grid has a fixed number of cells, so the cross product grows only with sweeps.
    full = sweeps.crossJoin(F.broadcast(grid))
    j = full.join(cells, on=CELL, how="left")
    missing = F.col("finished_at").isNull()
    failed = F.col("error").isNotNull()
    zeroed = {m: F.when(missing | failed, F.lit(0.0)).otherwise(F.col(m)) for m in SWEEP_METRICS}
    j = j.withColumns(zeroed).withColumn("error", F.when(missing, F.lit("missing")).otherwise(F.col("error")))
    eligible = (F.col("pnl") > 0) & F.col("error").isNull()
    order = [F.col("lambda").asc(), F.col("H").asc(), F.col("seed").asc()]
    w_pnl = Window.partitionBy("sweep_id").orderBy(F.when(eligible, F.col("pnl")).desc_nulls_last(), *order)
    w_sh = Window.partitionBy("sweep_id").orderBy(F.when(eligible, F.col("sharpe")).desc_nulls_last(), *order)
    j = j.withColumns(
        {
            "is_best_pnl": eligible & (F.row_number().over(w_pnl) == 1),
            "is_best_sharpe": eligible & (F.row_number().over(w_sh) == 1),
        }
    )
    return j.select(*CELL, *SWEEP_METRICS, "error", "is_best_pnl", "is_best_sharpe")


def best_checkpoint(eval_log: DataFrame, patience: int = 3) -> DataFrame:
    """Replay early stopping per run: strict running best Sharpe, stop point and the kept checkpoint."""
    ev = eval_log.dropDuplicates(["run_id", "timesteps"])
    w = Window.partitionBy("run_id").orderBy("timesteps")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    ev = ev.withColumns({"__rn": F.row_number().over(w), "__prev_best": F.max("sharpe").over(before)})
    ev = ev.withColumn("__is_best", F.col("__prev_best").isNull() | (F.col("sharpe") > F.col("__prev_best")))
    ev = ev.withColumn("__last_best", F.max(F.when(F.col("__is_best"), F.col("__rn"))).over(upto))
    ev = ev.withColumn("__since", F.col("__rn") - F.col("__last_best"))
    ev = ev.withColumn(
        "__stop_rn", F.min(F.when(F.col("__since") >= F.lit(patience), F.col("__rn"))).over(Window.partitionBy("run_id"))
    )
    kept = ev.filter(F.col("__stop_rn").isNull() | (F.col("__rn") <= F.col("__stop_rn")))
    agg = kept.groupBy("run_id").agg(
        F.max("seed").alias("seed"),
        F.count(F.lit(1)).alias("evaluations"),
        F.max(F.col("__stop_rn").isNotNull()).alias("stopped"),
        F.max(F.when(F.col("__rn") == F.col("__stop_rn"), F.col("timesteps"))).alias("stop_timesteps"),
        F.max_by(F.struct("timesteps", "sharpe"), F.when(F.col("__is_best"), F.col("__rn"))).alias("__best"),
    )
    return agg.select(
        "run_id", "seed", "evaluations", "stopped", "stop_timesteps",
        F.col("__best.timesteps").alias("best_timesteps"), F.col("__best.sharpe").alias("best_sharpe"),
    )


def run_log_summary(episode_log: DataFrame) -> DataFrame:
    """One row over all runs' episode logs (restart repeats counted once)."""
    eps = episode_log.dropDuplicates(["run_id", "episode"])
    return eps.agg(
        F.countDistinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("total_episodes"),
        F.sum("episode_length").cast("bigint").alias("total_steps"),
        F.avg("pnl").alias("mean_pnl"),
        F.stddev_samp("pnl").alias("std_pnl"),
        F.max("pnl").alias("best_episode_pnl"),
        F.min("pnl").alias("worst_episode_pnl"),
        F.avg("sharpe").alias("mean_sharpe"),
        F.avg("fill_rate").alias("mean_fill_rate"),
        F.avg("max_dd").alias("mean_max_drawdown"),
        F.avg("inv_var").alias("mean_inv_var"),
    )
