"""Fill-distance profiles and fill-curve calibration from logged orders.

The calibration searches beta on a fixed grid (0.10 to 2.00) and solves alpha in closed
form for each beta: the loss is quadratic in alpha, so its clamped minimiser is exact.
The beta grid has a fixed size, independent of the data, so crossing it with the
per-symbol profile is cheap and bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BINS = 19
BIN_WIDTH = 0.5
DEFAULT_ALPHA, DEFAULT_BETA = 0.8, 0.5


def order_distances(fill_log: DataFrame, steps: DataFrame) -> DataFrame:
    """Orders (each order id once, with a price) with their distance behind the touch."""
    orders = fill_log.filter(F.col("price").isNotNull()).dropDuplicates(["order_id"])
    market = steps.select("run_id", "step", "symbol", "mid", "spread")
    o = orders.join(market, on=["run_id", "step"], how="inner")
    touch = F.when(F.col("side") == "bid", F.col("mid") - F.col("spread") / 2).otherwise(F.col("mid") + F.col("spread") / 2)
    raw = F.when(F.col("side") == "bid", touch - F.col("price")).otherwise(F.col("price") - touch)
    return o.withColumn("dist", F.round(F.greatest(F.lit(0.0), raw), 6))


def fill_distance_profile(distances: DataFrame) -> DataFrame:
    """Per symbol, side and half-unit bin: filled share of all orders, and the hit rate at the touch."""
    bin_idx = F.floor(F.col("dist") / F.lit(BIN_WIDTH))
    counts = [F.count_if(F.col("filled") & (bin_idx == i)).alias(f"b{i}") for i in range(BINS)]
    agg = distances.groupBy("symbol", "side").agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if(F.col("filled") & (F.col("dist") == 0)).alias("__hit"),
        *counts,
    )
    cells = F.array(*[F.struct(F.lit(i).alias("bin"), F.col(f"b{i}").alias("__k")) for i in range(BINS)])
    exploded = agg.select("symbol", "side", "__n", "__hit", F.inline(cells))
    return exploded.select(
        "symbol",
        "side",
        F.col("bin").cast("int").alias("bin"),
        (F.col("bin") * F.lit(BIN_WIDTH)).alias("bin_left"),
        (F.col("__k") / F.col("__n")).alias("rate"),
        (F.col("__hit") / F.col("__n")).alias("hit_rate"),
    )


def fit_fill_curve_loglinear(profile: DataFrame) -> DataFrame:
    """Least squares of ln(max(rate, 1e-6)) on distance per symbol and side; alpha·exp(-beta·d)."""
    y = F.log(F.greatest(F.col("rate"), F.lit(1e-6)))
    fit = profile.groupBy("symbol", "side").agg(
        F.regr_slope(y, F.col("bin_left")).alias("__slope"),
        F.regr_intercept(y, F.col("bin_left")).alias("__icpt"),
        F.count(F.lit(1)).alias("points"),
    )
    return fit.select(
        "symbol",
        "side",
        F.exp("__icpt").alias("alpha"),
        # Adding 0.0 turns a -0.0 slope into 0.0.
        (F.lit(0.0) - F.col("__slope") + F.lit(0.0)).alias("beta"),
        F.col("points").cast("int").alias("points"),
    )


def beta_grid(spark: SparkSession, lo_hundredths: int = 10, hi_hundredths: int = 200) -> DataFrame:
    """Candidate betas lo..hi in steps of 0.01, as exact decimals turned into doubles."""
    return spark.range(lo_hundredths, hi_hundredths + 1).select((F.col("id") / F.lit(100.0)).alias("beta"))


def fit_fill_curve(profile: DataFrame, betas: DataFrame) -> DataFrame:
    """One exponential fill curve per symbol fitted jointly to both sides and the bid hit rate.

    loss(alpha, beta) = mean((alpha·e - rate_bid)²) + mean((alpha·e - rate_ask)²) + (alpha - hit_bid)²
    with e = exp(-beta·bin_left). For fixed beta the minimiser is
    alpha = (mean(e·(rate_bid + rate_ask)) + hit_bid) / (2·mean(e²) + 1), clamped to [0.1, 1].
    """
    sides = profile.groupBy("symbol").agg(F.countDistinct("side").alias("__sides"))
    per_bin = profile.groupBy("symbol", "bin", "bin_left").agg(
        F.max(F.when(F.col("side") == "bid", F.col("rate"))).alias("rb"),
        F.max(F.when(F.col("side") == "ask", F.col("rate"))).alias("ra"),
        F.max(F.when(F.col("side") == "bid", F.col("hit_rate"))).alias("h"),
    )
    fitted_syms = sides.filter(F.col("__sides") == 2).select("symbol")
    pts = per_bin.join(fitted_syms, on="symbol", how="left_semi")
    # The grid has a fixed number of rows, so broadcasting it is bounded.
    e = F.exp(-F.col("beta") * F.col("bin_left"))
    cand = pts.crossJoin(F.broadcast(betas)).groupBy("symbol", "beta").agg(
        F.avg(e * e).alias("m_e2"),
        F.avg(e * (F.col("rb") + F.col("ra"))).alias("m_er"),
        F.avg(F.col("rb") * F.col("rb") + F.col("ra") * F.col("ra")).alias("m_r2"),
        F.max("h").alias("h"),
    )
    alpha = (F.col("m_er") + F.col("h")) / (F.lit(2.0) * F.col("m_e2") + F.lit(1.0))
    cand = cand.withColumn("alpha", F.least(F.greatest(alpha, F.lit(0.1)), F.lit(1.0)))
    a = F.col("alpha")
    loss = a * a * F.lit(2.0) * F.col("m_e2") - F.lit(2.0) * a * F.col("m_er") + F.col("m_r2") + (a - F.col("h")) * (a - F.col("h"))
    cand = cand.withColumn("loss", loss)
    best = cand.groupBy("symbol").agg(
        F.min_by(F.struct("alpha", "beta", "loss"), F.struct("loss", "beta")).alias("__b")
    )
    fitted = best.select("symbol", "__b.alpha", "__b.beta", "__b.loss", F.lit(True).alias("fitted"))
    fallback = sides.filter(F.col("__sides") != 2).select(
        "symbol",
        F.lit(DEFAULT_ALPHA).alias("alpha"),
        F.lit(DEFAULT_BETA).alias("beta"),
        F.lit(None).cast("double").alias("loss"),
        F.lit(False).alias("fitted"),
    )
    return fitted.unionByName(fallback)
