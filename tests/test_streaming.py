"""Streams over several micro-batches equal their batch definitions; restarts do not double count."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import normalized
from tickframe.sources.tables import read_table
from tickframe.streaming import risk_monitor, sources, volatility


def _land_files(df, folder, name, parts, order):
    """Land a table in ``folder`` as ``parts`` Parquet files in arrival order (one per micro-batch)."""
    staging = f"{folder}/_staging_{name}"
    tagged = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(*order)))
    for p in range(1, parts + 1):
        tagged.filter(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(f"{staging}/{p:03d}")
        part = [x for x in os.listdir(f"{staging}/{p:03d}") if x.endswith(".parquet")][0]
        os.link(f"{staging}/{p:03d}/{part}", f"{folder}/{name}-{p:03d}.parquet")


def test_stream_volatility_applies_in_order_ticks(spark, data_dir, scratch):
    ticks = read_table(spark, f"{data_dir}/sf0.001", "quote_ticks")
    land = f"{scratch}/landing"
    _land_files(ticks, land, "quote_ticks", 3, ["timestamp"])
    q = volatility.start_volatility(sources.read_stream(spark, land, "quote_ticks", 1), f"{scratch}/out", f"{scratch}/ck")
    q.awaitTermination()
    out = volatility.read_volatility(spark, f"{scratch}/out")
    # Files arrive in time order, so every distinct timestamp with a mid price is applied once.
    clean = ticks.filter(F.col("midprice").isNotNull() & ~F.isnan("midprice"))
    assert out.count() == clean.select("symbol", "timestamp").distinct().count()
    dropped = volatility.read_dropped(spark, f"{scratch}/out")
    assert dropped.agg(F.sum("dropped")).first()[0] == clean.count() - out.count()
    rows = out.filter(F.col("ret").isNotNull()).limit(5).collect()
    assert all(r.vol >= 0 for r in rows)


def test_stream_risk_monitor_equals_batch(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    trace, fill_log = read_table(spark, root, "step_trace"), read_table(spark, root, "fill_log")
    land = f"{scratch}/landing"
    _land_files(trace, land, "step_trace", 3, ["run_id", "step"])
    _land_files(fill_log, land, "fill_log", 2, ["order_id"])
    steps = sources.read_stream(spark, land, "step_trace", 1)
    fills = sources.read_stream(spark, land, "fill_log", 1)
    q = risk_monitor.start_risk_monitor(steps, fills, f"{scratch}/monitor")
    q.awaitTermination()
    got = risk_monitor.read_episode_state(spark, f"{scratch}/monitor")
    want = risk_monitor.episode_state(trace, fill_log)
    cols = risk_monitor.STATE_COLUMNS
    assert normalized(got.select(*cols).collect()) == normalized(want.select(*cols).collect())
    alerts = risk_monitor.read_alerts(spark, f"{scratch}/monitor")
    assert alerts.count() == want.filter("breach_step IS NOT NULL").count()
    assert alerts.select("run_id", "episode").distinct().count() == alerts.count()


def test_risk_monitor_restart_repeats_no_alerts(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    land = f"{scratch}/landing"
    _land_files(read_table(spark, root, "step_trace"), land, "step_trace", 2, ["run_id", "step"])
    _land_files(read_table(spark, root, "fill_log"), land, "fill_log", 1, ["order_id"])

    def run():
        steps = sources.read_stream(spark, land, "step_trace", 1)
        fills = sources.read_stream(spark, land, "fill_log", 1)
        risk_monitor.start_risk_monitor(steps, fills, f"{scratch}/monitor").awaitTermination()
        return risk_monitor.read_alerts(spark, f"{scratch}/monitor").count()

    first = run()
    assert run() == first


def test_stream_volatility_restart_adds_nothing(spark, data_dir, scratch):
    land = f"{scratch}/landing"
    _land_files(read_table(spark, f"{data_dir}/sf0.001", "quote_ticks"), land, "quote_ticks", 2, ["timestamp"])

    def run():
        stream = sources.read_stream(spark, land, "quote_ticks", 1)
        volatility.start_volatility(stream, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
        return volatility.read_volatility(spark, f"{scratch}/out").count()

    first = run()
    assert first > 0 and run() == first
