"""Trajectory preparation around an external trainer: advantages, scaling, sampling, scoring.

Rollout buffers are the unit of work. Advantages are computed in chunks of a buffer, whatever its length;
the other per-buffer computations group by (run_id, update_id).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.joins import join_small
from tickframe.functions.recursion import CHUNK, backward_recursion
from tickframe.plans.episode_windows import keyed_uniform

BUFFER = ["run_id", "update_id"]
STATE_DIM = 5
HEADS = [("bid", 0, 10), ("ask", 10, 10), ("size", 20, 5)]


def gae_advantages(
    rollouts: DataFrame, gamma: float = 0.99, lam: float = 0.95, bootstrap: float = 0.0, clip: float = 1000.0, chunk: int = CHUNK
) -> DataFrame:
    """Clipped GAE and returns per rollout buffer, resetting at episode ends.

    The clip makes the recursion non-linear, so it is not a window sum. Buffers are cut into chunks of
    ``chunk`` positions, which are solved side by side, however long a buffer is.
    """
    rows = rollouts.select(*BUFFER, "t", "reward", "value", "done")
    longest = rows.agg(F.max("t")).first()[0] or 0
    part = F.floor(F.col("t") / chunk)
    in_part = Window.partitionBy(*BUFFER, "part").orderBy("t")
    rows = rows.withColumn("part", part).withColumn("next_value", F.lead("value").over(in_part))
    if longest >= chunk:  # a chunk's last row looks at the first of the next chunk
        firsts = rows.groupBy(*BUFFER, "part").agg(F.min_by("value", "t").alias("first_value"))
        following = F.lead("first_value").over(Window.partitionBy(*BUFFER).orderBy("part"))
        rows = rows.join(firsts.select(*BUFFER, "part", following.alias("later_value")), [*BUFFER, "part"])
        rows = rows.withColumn("next_value", F.coalesce("next_value", "later_value"))
    live = F.when(F.col("done"), 0.0).otherwise(1.0)
    delta = F.col("reward") + gamma * F.coalesce("next_value", F.lit(bootstrap)) * live - F.col("value")
    step = F.struct((gamma * lam * live).alias("slope"), delta.alias("offset"), F.lit(-float(clip)).alias("low"), F.lit(float(clip)).alias("high"))
    kept = F.struct("value", delta.alias("delta"))
    solved = backward_recursion(rows.select(*BUFFER, F.col("t").alias("pos"), step.alias("step"), kept.alias("kept")), BUFFER, longest, chunk)
    return solved.select(*BUFFER, F.col("pos").alias("t"), "kept.delta", F.col("x").alias("advantage"), (F.col("x") + F.col("kept.value")).alias("ret"))


def state_stats(rollouts: DataFrame) -> DataFrame:
    """Per run: row count and the mean and population variance of each state component."""
    aggs = []
    for i in range(STATE_DIM):
        x = F.get(F.col("state"), i)
        aggs += [F.avg(x).alias(f"m{i}"), F.var_pop(x).alias(f"v{i}")]
    stats = rollouts.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), *aggs)
    return stats.select(
        "run_id",
        "n",
        F.array(*[F.col(f"m{i}") for i in range(STATE_DIM)]).alias("mean"),
        F.array(*[F.col(f"v{i}") for i in range(STATE_DIM)]).alias("var"),
    )


def standardize_states(rollouts: DataFrame, stats: DataFrame) -> DataFrame:
    """``z = (state - mean) / sqrt(var + 1e-8)`` per component, with the run's statistics."""
    j = join_small(rollouts, stats, on=["run_id"])
    z = F.transform(
        F.col("state"), lambda x, i: (x - F.get(F.col("mean"), i)) / F.sqrt(F.get(F.col("var"), i) + F.lit(1e-8))
    )
    return j.withColumn("z", z)


def normalize_advantages(adv: DataFrame) -> DataFrame:
    """``(A - mean) / (std + 1e-8)`` per buffer (population deviation)."""
    w = Window.partitionBy(*BUFFER)
    return adv.withColumn(
        "adv_norm",
        (F.col("advantage") - F.avg("advantage").over(w)) / (F.stddev_pop("advantage").over(w) + F.lit(1e-8)),
    )


def feature_scaler(rollouts: DataFrame, advantages: DataFrame) -> DataFrame:
    """Standardised states with the run's statistics and advantages normalised per buffer."""
    z = standardize_states(rollouts.select("run_id", "update_id", "t", "state"), state_stats(rollouts))
    a = normalize_advantages(advantages).select(*BUFFER, "t", "adv_norm")
    return z.join(a, on=[*BUFFER, "t"], how="inner").select(*BUFFER, "t", "n", "mean", "var", "z", "adv_norm")


def sample_minibatch(rollouts: DataFrame, n: int = 64, seed: int = 0) -> DataFrame:
    """Exactly ``min(n, rows)`` rows per buffer, uniformly without replacement.

    Rows are ranked by a keyed hash of (seed, buffer, t): a random permutation that does
    not depend on partitioning, so the same seed always draws the same rows.
    """
    u = keyed_uniform(F.lit(seed), F.col("run_id"), F.col("update_id"), F.col("t"))
    w = Window.partitionBy(*BUFFER).orderBy(u, F.col("t"))
    return rollouts.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= n).drop("__r")


def network_arrays(weights_rows: list) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Weight matrices and bias vectors per layer from ``(layer, unit, weights, bias)`` rows."""
    by_layer: dict[str, list] = {}
    for r in weights_rows:
        by_layer.setdefault(r["layer"], []).append(r)
    out = {}
    for layer, rows in by_layer.items():
        rows = sorted(rows, key=lambda r: r["unit"])
        out[layer] = (np.array([r["weights"] for r in rows], dtype=float), np.array([r["bias"] for r in rows], dtype=float))
    return out


SCORE_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("update_id", T.LongType()),
    T.StructField("t", T.LongType()),
    T.StructField("bid_logits", T.ArrayType(T.DoubleType())),
    T.StructField("ask_logits", T.ArrayType(T.DoubleType())),
    T.StructField("size_logits", T.ArrayType(T.DoubleType())),
    T.StructField("value", T.DoubleType()),
    T.StructField("bid_action", T.IntegerType()),
    T.StructField("ask_action", T.IntegerType()),
    T.StructField("size_action", T.IntegerType()),
])

MAX_WEIGHT_ROWS = 10_000


def score_policy(features: DataFrame, policy_weights: DataFrame) -> DataFrame:
    """Batch inference of the stored policy network on standardised states ``z``.

    The network has a fixed size (a few hundred rows of weights), so it is checked,
    collected once and broadcast; rows are scored in Arrow batches with NumPy matrix
    products (``mapInPandas``), never one row at a time.
    """
    spark = features.sparkSession
    n_rows = policy_weights.count()
    if n_rows > MAX_WEIGHT_ROWS:
        raise ValueError(f"policy has {n_rows} weight rows; expected a small fixed network")
    net = spark.sparkContext.broadcast(network_arrays(policy_weights.collect()))

    def score(batches):
        layers = net.value
        w1, b1 = layers["shared_1"]
        w2, b2 = layers["shared_2"]
        heads = {name: layers[f"{name}_head"] for name in ("bid", "ask", "size", "value")}
        for pdf in batches:
            if pdf.empty:
                continue
            z = np.stack(pdf["z"].to_numpy()).astype(float)
            h = np.tanh(z @ w1.T + b1)
            h = np.tanh(h @ w2.T + b2)
            out = {c: pdf[c].to_numpy() for c in ("run_id", "update_id", "t")}
            for name in ("bid", "ask", "size"):
                w, b = heads[name]
                logits = h @ w.T + b
                out[f"{name}_logits"] = list(logits)
                out[f"{name}_action"] = logits.argmax(axis=1).astype("int32")
            w, b = heads["value"]
            out["value"] = (h @ w.T + b)[:, 0]
            yield pd.DataFrame(out)[SCORE_SCHEMA.fieldNames()]

    return features.select("run_id", "update_id", "t", "z").mapInPandas(score, schema=SCORE_SCHEMA)


def _log_softmax_at(logits: Column, start: int, size: int, action: Column) -> Column:
    head = F.slice(logits, start + 1, size)
    top = F.array_max(head)
    lse = top + F.log(F.aggregate(head, F.lit(0.0), lambda acc, x: acc + F.exp(x - top)))
    return F.get(head, action) - lse


def _head_entropy(logits: Column, start: int, size: int) -> Column:
    head = F.slice(logits, start + 1, size)
    top = F.array_max(head)
    total = F.aggregate(head, F.lit(0.0), lambda acc, x: acc + F.exp(x - top))
    probs = F.transform(head, lambda x: F.exp(x - top) / total)
    return -F.aggregate(probs, F.lit(0.0), lambda acc, p: acc + p * F.log(p + F.lit(1e-8)))


def policy_diagnostics(
    rollouts: DataFrame,
    returns: DataFrame,
    adv_norm: DataFrame,
    values: DataFrame,
    clip: float = 0.2,
    vf_coef: float = 0.5,
    ent_coef: float = 0.01,
) -> DataFrame:
    """Clipped-objective diagnostics per buffer from logged log-probabilities and current logits.

    All per-row terms are Spark higher-order functions over the logits array; nothing
    leaves the JVM.
    """
    rows = (
        rollouts.select(*BUFFER, "t", "action", "log_prob", "logits")
        .join(returns.select(*BUFFER, "t", "ret"), on=[*BUFFER, "t"])
        .join(adv_norm.select(*BUFFER, "t", "adv_norm"), on=[*BUFFER, "t"])
        .join(values.select(*BUFFER, "t", F.col("value").alias("v_pred")), on=[*BUFFER, "t"])
    )
    new = sum(
        (_log_softmax_at(F.col("logits"), start, size, F.get(F.col("action"), k)) for k, (_, start, size) in enumerate(HEADS)),
        F.lit(0.0),
    )
    old = F.aggregate(F.col("log_prob"), F.lit(0.0), lambda acc, x: acc + x)
    entropy = sum((_head_entropy(F.col("logits"), start, size) for _, start, size in HEADS), F.lit(0.0))
    rows = rows.withColumns({"__new": new, "__old": old, "__ent": entropy})
    rows = rows.withColumn("__ratio", F.exp(F.col("__new") - F.col("__old")))
    a = F.col("adv_norm")
    clipped = F.least(F.greatest(F.col("__ratio"), F.lit(1.0 - clip)), F.lit(1.0 + clip))
    surrogate = F.least(F.col("__ratio") * a, clipped * a)
    agg = rows.groupBy(*BUFFER).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("__old") - F.col("__new")).alias("kl"),
        (-F.avg(surrogate)).alias("actor_loss"),
        F.avg((F.col("v_pred") - F.col("ret")) * (F.col("v_pred") - F.col("ret"))).alias("value_loss"),
        F.avg("__ent").alias("entropy"),
        F.avg("__ratio").alias("mean_ratio"),
    )
    total = F.col("actor_loss") + F.lit(vf_coef) * F.col("value_loss") - F.lit(ent_coef) * F.col("entropy")
    return agg.select(*BUFFER, "rows", "kl", "actor_loss", "value_loss", "entropy", total.alias("total_loss"), "mean_ratio")
