"""Live risk monitor over streamed marks (step trace) and fills.

Both feeds are unioned into one stream. Each micro-batch (``foreachBatch``):

1. lands its raw rows in a store partitioned by run, in a folder named after the batch id,
   so replaying a batch after a restart overwrites instead of duplicating;
2. recomputes the runs it touched with the batch ledger (so streaming equals batch exactly,
   whatever the arrival order), keeping per episode the last step's inventory, cash and
   PnL and the first breach;
3. appends an alert for every breach not alerted in an earlier batch.

The episode state table is the latest recomputation per (run, episode).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickframe.operators import ledger
from tickframe.plans.backtest import rebuild
from tickframe.schemas import FILL_LOG, STEP_TRACE
from tickframe.sources.stores import path_exists, read_store

STATE_COLUMNS = ["run_id", "episode", "last_step", "q", "cash", "pnl", "breach_step", "reason"]
RAW_KEYS = ["run_id", "batch"]


def episode_state(trace: DataFrame, fill_log: DataFrame, max_inventory: float = 100.0) -> DataFrame:
    """Batch definition: last-step position and first standard-preset breach per episode (fee 0)."""
    m = rebuild(trace, fill_log, 0.0, store=False).marked
    last = m.groupBy("run_id", "episode").agg(
        F.max_by(F.struct("step", "q", "cash", "pnl"), "step").alias("__l")
    )
    breaches = ledger.risk_breaches(m, "standard", max_inventory=max_inventory)
    j = last.join(breaches, on=["run_id", "episode"], how="left")
    return j.select(
        "run_id", "episode", F.col("__l.step").alias("last_step"), F.col("__l.q").alias("q"),
        F.col("__l.cash").alias("cash"), F.col("__l.pnl").alias("pnl"), "breach_step", "reason",
    )


def _tagged(stream: DataFrame, kind: str) -> DataFrame:
    return stream.withColumn("kind", F.lit(kind))


def monitor_stream(steps: DataFrame, fills: DataFrame) -> DataFrame:
    """One stream of both feeds, told apart by ``kind``."""
    return _tagged(steps, "step").unionByName(
        _tagged(fills.withColumnRenamed("step", "order_step"), "fill"), allowMissingColumns=True
    )


class RiskMonitor:
    """``foreachBatch`` handler keeping the raw store, episode states and alerts under ``root``."""

    def __init__(self, root: str, max_inventory: float = 100.0):
        self.root = root
        self.max_inventory = max_inventory
        self.raw_steps = os.path.join(root, "raw_steps")
        self.raw_fills = os.path.join(root, "raw_fills")
        self.states = os.path.join(root, "episode_state")
        self.alerts = os.path.join(root, "alerts")

    @staticmethod
    def _read_runs(spark: SparkSession, path: str, schema: T.StructType, runs: DataFrame) -> DataFrame:
        """Landed rows of ``runs``; none if nothing has landed yet. A failed read fails the batch."""
        if not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        return read_store(spark, path, RAW_KEYS, schema).join(runs, "run_id", "left_semi").select(*schema.names)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        steps = batch.filter(F.col("kind") == "step").select(*STEP_TRACE.fieldNames())
        fills = batch.filter(F.col("kind") == "fill").select(
            *[F.col("order_step").alias("step") if c == "step" else F.col(c) for c in FILL_LOG.fieldNames()]
        )
        for df, path in ((steps, self.raw_steps), (fills, self.raw_fills)):
            df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("run_id", "batch").parquet(path)
        # The runs of one micro-batch are few; joining the run partitions with them prunes
        # the raw store to the touched runs instead of scanning all history.
        touched = batch.select("run_id").distinct()
        all_steps = self._read_runs(spark, self.raw_steps, STEP_TRACE, touched)
        all_fills = self._read_runs(spark, self.raw_fills, FILL_LOG, touched)
        state = episode_state(all_steps, all_fills, self.max_inventory).withColumn("batch", F.lit(batch_id))
        state.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.states)
        fresh = spark.read.parquet(self.states).filter(F.col("batch") == batch_id).filter(F.col("breach_step").isNotNull())
        alerts = fresh.select("run_id", "episode", "breach_step", "reason", F.current_timestamp().alias("alerted_at"), F.lit(batch_id).alias("batch"))
        if path_exists(spark, self.alerts):
            earlier = spark.read.schema(alerts.schema).parquet(self.alerts).filter(F.col("batch") < batch_id)
            alerts = alerts.join(earlier.select("run_id", "episode"), on=["run_id", "episode"], how="left_anti")
        alerts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.alerts)


def start_risk_monitor(
    steps: DataFrame, fills: DataFrame, root: str, max_inventory: float = 100.0, available_now: bool = True
) -> StreamingQuery:
    writer = monitor_stream(steps, fills).writeStream.foreachBatch(RiskMonitor(root, max_inventory)).option(
        "checkpointLocation", os.path.join(root, "_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_episode_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest state per (run, episode) across the batches that recomputed it."""
    s = spark.read.parquet(os.path.join(root, "episode_state"))
    latest = s.groupBy("run_id", "episode").agg(F.max_by(F.struct(*STATE_COLUMNS[2:]), "batch").alias("__s"))
    return latest.select("run_id", "episode", *[F.col(f"__s.{c}").alias(c) for c in STATE_COLUMNS[2:]])


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "alerts"))
