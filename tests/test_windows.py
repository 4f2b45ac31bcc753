"""Chunked window helpers equal their single-partition definitions."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tickframe.functions.windows import chunked_prefix_sum, chunked_running_max, with_halo


def _series(spark, seed=7):
    # Made-up series: two keys, irregular times, some chunks with fewer rows than the halo.
    rnd = random.Random(seed)
    rows = []
    for key in ("a", "b"):
        t = 0
        for _ in range(200):
            t += rnd.choice([1, 1, 2, 7, 15])
            rows.append((key, t, rnd.uniform(-5, 5)))
    return spark.createDataFrame(rows, "k string, t bigint, x double")


def test_halo_windows_equal_whole_series_windows(spark):
    df = _series(spark)
    halo = 4
    plain_w = Window.partitionBy("k").orderBy("t")
    want = df.select(
        "k", "t", F.lag("x").over(plain_w).alias("prev"), F.sum("x").over(plain_w.rowsBetween(1 - halo, 0)).alias("s")
    )
    rows = with_halo(df, ["k"], "t", F.floor(F.col("t") / 10), halo)
    w = Window.partitionBy("k", "__chunk").orderBy("t")
    got = rows.select(
        "k", "t", "__halo", F.lag("x").over(w).alias("prev"), F.sum("x").over(w.rowsBetween(1 - halo, 0)).alias("s")
    ).filter(~F.col("__halo")).drop("__halo")
    assert got.count() == df.count()
    a = {(r.k, r.t): (r.prev, round(r.s, 9)) for r in got.collect()}
    b = {(r.k, r.t): (r.prev, round(r.s, 9)) for r in want.collect()}
    assert a == b


def test_chunked_prefix_sum_and_running_max(spark):
    df = _series(spark).withColumn("step", F.row_number().over(Window.partitionBy("k").orderBy("t")))
    w = Window.partitionBy("k").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    want = {(r.k, r.step): (round(r.s, 9), r.m) for r in
            df.select("k", "step", F.sum("x").over(w).alias("s"), F.max("x").over(w).alias("m")).collect()}
    s = chunked_prefix_sum(df, ["k"], "step", F.col("x"), "s", chunk=9)
    m = chunked_running_max(s, ["k"], "step", F.col("x"), "m", chunk=13)
    got = {(r.k, r.step): (round(r.s, 9), r.m) for r in m.collect()}
    assert got == want


def test_join_small_falls_back_to_a_shuffle_join(spark):
    from tickframe.functions.joins import join_small

    big = spark.range(1000).withColumn("k", F.col("id") % 7)
    small = spark.range(7).withColumnRenamed("id", "k").withColumn("w", F.col("k") * 10)
    a = join_small(big, small, ["k"], max_rows=100)
    b = join_small(big, small, ["k"], max_rows=1)
    assert sorted(a.collect()) == sorted(b.collect()) and a.count() == 1000


def test_label_grid_spans_blocks(spark):
    from tickframe.operators.grid import label_grid

    ranges = spark.createDataFrame([("a", 100, 100 + 10 * 25), ("b", 5, 5)], "k string, lo bigint, hi bigint")
    got = sorted((r.k, r.label_us) for r in label_grid(ranges, ["k"], "lo", "hi", 10, block=4).collect())
    want = [("a", 100 + 10 * i) for i in range(26)] + [("b", 5)]
    assert got == sorted(want)
