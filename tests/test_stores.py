"""Partitioned stores: written tables read back equal to what was computed; reruns replace."""

from pyspark.sql import functions as F

from tickframe.plans import ticks
from tickframe.sources.tables import read_table


def test_tick_replay_store_round_trip(spark, data_dir, scratch):
    raw = read_table(spark, f"{data_dir}/odd", "quote_ticks")
    steps = ticks.build_tick_replay(raw)
    ticks.write_tick_replay(steps, f"{scratch}/ticks")
    back = ticks.read_tick_replay(spark, f"{scratch}/ticks")
    assert back.exceptAll(steps).count() == 0 and steps.exceptAll(back).count() == 0
    # Rewriting one day leaves the other days as they were.
    first_day = steps.agg(F.min("date")).first()[0]
    ticks.write_tick_replay(steps.filter(F.col("date") == F.lit(first_day)), f"{scratch}/ticks")
    assert ticks.read_tick_replay(spark, f"{scratch}/ticks").count() == steps.count()
