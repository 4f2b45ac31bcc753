"""Fill curves, quote rules, sweeps, early stopping and trajectory preparation."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe import queries as Q
from tickframe.operators import fills, quotes, sweeps, trajectories
from tickframe.schemas import EVAL_LOG, ROLLOUTS, SWEEP_RUNS


def _profile(spark, alpha, beta, hit, sides=("bid", "ask")):
    rows = [("S", side, i, 0.5 * i, alpha * math.exp(-beta * 0.5 * i), hit) for side in sides for i in range(19)]
    return spark.createDataFrame(rows, "symbol string, side string, bin int, bin_left double, rate double, hit_rate double")


def test_loglinear_fit_recovers_planted_curve(spark):
    fit = fills.fit_fill_curve_loglinear(_profile(spark, 0.8, 0.5, 0.8)).collect()
    for r in fit:
        assert r.alpha == pytest.approx(0.8) and r.beta == pytest.approx(0.5) and r.points == 19


def test_loglinear_fit_of_empty_profile(spark):
    r = fills.fit_fill_curve_loglinear(_profile(spark, 0.0, 0.0, 0.0)).first()
    assert r.alpha == pytest.approx(1e-6) and r.beta == 0.0 and math.copysign(1, r.beta) == 1


def test_joint_calibration_recovers_planted_curve_and_falls_back(spark):
    got = fills.fit_fill_curve(_profile(spark, 0.8, 0.5, 0.8), fills.beta_grid(spark)).first()
    assert got.fitted and got.alpha == pytest.approx(0.8) and got.beta == pytest.approx(0.5)
    assert got.loss == pytest.approx(0.0, abs=1e-12)
    one_side = fills.fit_fill_curve(_profile(spark, 0.8, 0.5, 0.8, ("bid",)), fills.beta_grid(spark)).first()
    assert (one_side.alpha, one_side.beta, one_side.loss, one_side.fitted) == (0.8, 0.5, None, False)


def test_fill_probabilities_never_increase_with_distance(spark):
    df = spark.createDataFrame([(d, 0.3) for d in range(11)], "d int, vol double")
    rows = quotes.fill_probability(df).orderBy("d").collect()
    for col in ["p_exponential", "p_linear", "p_volatility", "p_tiered"]:
        vals = [r[col] for r in rows]
        assert all(a >= b for a, b in zip(vals, vals[1:])), col
    touched = quotes.fill_probability(df, touch_prob=0.8).filter("d = 0").first()
    assert touched.p_linear == 0.8 and touched.p_tiered == 0.8


def test_seed_summary_label_example(spark):
    rows = [("s", 0.003, 30, seed, pnl, 1.0, 1.0, 0.8, 1.0, 1, None, None) for seed, pnl in
            [(11, 796.76), (23, 2536.61), (37, 888.90)]]
    import datetime as dt

    rows = [r[:11] + (dt.datetime(2025, 6, 3, i),) for i, r in enumerate(rows)]
    out = sweeps.seed_summary(spark.createDataFrame(rows, SWEEP_RUNS)).filter("metric = 'pnl'").first()
    assert out.label == "1407.42 ± 978.99" and out.seeds == 3


def test_sweep_best_covers_the_grid(spark, data_dir):
    out = Q.sweep_best_query(spark, f"{data_dir}/sf0.01")
    per_sweep = out.groupBy("sweep_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("is_best_pnl").cast("int")).alias("b"))
    for r in per_sweep.collect():
        assert r.n == 18 and r.b <= 1


def test_best_checkpoint_stops_after_patience(spark):
    import datetime as dt

    sharpes = [0.1, 0.3, 0.2, 0.3, 0.25, 0.5]
    rows = [("r", 11, (i + 1) * 1000, s, 0.0, dt.datetime(2025, 6, 3, i)) for i, s in enumerate(sharpes)]
    out = sweeps.best_checkpoint(spark.createDataFrame(rows, EVAL_LOG), 3).first()
    # Bests at evaluations 1 and 2; 0.2, 0.3 (not strictly better) and 0.25 count 1, 2, 3: stop at the fifth.
    assert (out.evaluations, out.stopped, out.stop_timesteps, out.best_timesteps, out.best_sharpe) == (5, True, 5000, 2000, 0.3)


def _rollout(spark, rewards, values, dones):
    return spark.createDataFrame(
        [("r", 0, t, [0.0] * 5, [0, 0, 0], float(rw), bool(d), float(v), [0.0] * 3, [0.0] * 25)
         for t, (rw, v, d) in enumerate(zip(rewards, values, dones))],
        ROLLOUTS,
    )


def test_gae_examples(spark):
    a = trajectories.gae_advantages(_rollout(spark, [1, 1, 1], [0, 0, 0], [0, 0, 1])).orderBy("t").collect()
    assert [x.advantage for x in a] == pytest.approx([2.82504025, 1.9405, 1.0])
    b = trajectories.gae_advantages(_rollout(spark, [-500, 2000], [0, 0], [0, 1])).orderBy("t").collect()
    assert [x.advantage for x in b] == pytest.approx([440.5, 1000.0])


def test_advantages_of_long_buffers_equal_the_plain_loop(spark):
    rng = random.Random(31)
    rows, expected = [], {}
    for update, n in enumerate((1, 2, 5, 64, 65, 700)):
        reward = [rng.choice([rng.uniform(-3, 3), rng.uniform(-2500, 2500)]) for _ in range(n)]
        value, done = [rng.uniform(-5, 5) for _ in range(n)], [rng.random() < 0.1 for _ in range(n)]
        running = 0.0
        for t in reversed(range(n)):
            live = 0.0 if done[t] else 1.0
            delta = reward[t] + 0.99 * (value[t + 1] if t + 1 < n else 0.5) * live - value[t]
            running = min(max(delta + 0.99 * 0.95 * live * running, -1000.0), 1000.0)
            expected[update, t] = (delta, running, running + value[t])
        rows += [("r", update, t, reward[t], value[t], done[t]) for t in range(n)]
    table = spark.createDataFrame(rows, "run_id string, update_id bigint, t bigint, reward double, value double, done boolean")
    # Chunks of four rows need five levels for the longest buffer.
    for chunk in (4, 1024):
        found = trajectories.gae_advantages(table, bootstrap=0.5, chunk=chunk).collect()
        assert len(found) == len(expected)
        for r in found:
            assert (r.delta, r.advantage, r.ret) == pytest.approx(expected[r.update_id, r.t], rel=1e-9, abs=1e-9)


def test_minibatch_is_exact_seeded_and_without_replacement(spark, data_dir):
    from tickframe.sources.tables import read_table

    r = read_table(spark, f"{data_dir}/sf0.01", "rollouts")
    a = trajectories.sample_minibatch(r, 64, seed=1)
    sizes = {(x.run_id, x.update_id): x["count"] for x in r.groupBy("run_id", "update_id").count().collect()}
    got = {(x.run_id, x.update_id): x["count"] for x in a.groupBy("run_id", "update_id").count().collect()}
    assert got == {k: min(64, n) for k, n in sizes.items()}
    assert a.select("run_id", "update_id", "t").distinct().count() == a.count()
    keys = lambda df: sorted((x.run_id, x.update_id, x.t) for x in df.select("run_id", "update_id", "t").collect())
    assert keys(a) == keys(trajectories.sample_minibatch(r, 64, seed=1))
    assert keys(a) != keys(trajectories.sample_minibatch(r, 64, seed=2))


def test_minibatch_draws_are_roughly_uniform(spark):
    # 20 rows, 5 drawn, 200 seeds: each row should be picked about 50 times.
    r = _rollout(spark, [0.0] * 20, [0.0] * 20, [0] * 20)
    draws = None
    for seed in range(200):
        d = trajectories.sample_minibatch(r, 5, seed=seed).select("t")
        draws = d if draws is None else draws.unionByName(d)
    counts = [x["count"] for x in draws.groupBy("t").count().collect()]
    assert len(counts) == 20 and min(counts) > 25 and max(counts) < 80


def test_policy_scoring_matches_numpy(spark, data_dir):
    from tickframe.sources.tables import read_table

    root = f"{data_dir}/sf0.001"
    scaled = Q.feature_scaler_query(spark, root)
    scored = {(r.run_id, r.update_id, r.t): r for r in Q.policy_scoring_query(spark, root).collect()}
    net = trajectories.network_arrays(read_table(spark, root, "policy_weights").collect())
    for row in scaled.limit(20).collect():
        h = np.tanh(net["shared_1"][0] @ np.array(row.z) + net["shared_1"][1])
        h = np.tanh(net["shared_2"][0] @ h + net["shared_2"][1])
        bid = net["bid_head"][0] @ h + net["bid_head"][1]
        got = scored[(row.run_id, row.update_id, row.t)]
        assert got.bid_logits == pytest.approx(list(bid)) and got.bid_action == int(np.argmax(bid))
