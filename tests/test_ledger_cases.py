"""Hand-computed cases for episodes, latency, fills, marking, rewards and risk."""

import pytest
from pyspark.sql import functions as F

from helpers import fills_frame, steps_frame
from tickframe.operators import episodes, ledger
from tickframe.plans.backtest import rebuild


def test_mark_to_market_example_with_one_basis_point(spark):
    steps = steps_frame(spark, [("r", 0, 100, 0), ("r", 1, 101, 0), ("r", 2, 101, 0), ("r", 3, 102, 1)])
    fills = fills_frame(spark, [(1, "r", 0, "bid", 99.5, 10, True, 0), (2, "r", 1, "ask", 101.5, 20, True, 2)])
    m = rebuild(steps, fills, fee_bps=1.0).marked.orderBy("step").collect()
    assert [r.q for r in m] == [0.0, 10.0, 10.0, -10.0]
    assert [round(r.pnl, 6) for r in m] == [0.0, 14.9005, 14.9005, 14.6975]
    assert sum(r.delta_pnl for r in m) == pytest.approx(m[-1].pnl)
    for r in m:
        assert r.pnl == pytest.approx(r.cash + r.q * r.mid)


def test_fill_on_last_step_is_never_marked_and_next_episode_restarts(spark):
    steps = steps_frame(spark, [("r", 0, 100, 0), ("r", 1, 100, 1), ("r", 2, 100, 0), ("r", 3, 100, 0)])
    fills = fills_frame(spark, [(1, "r", 0, "bid", 99.0, 5, True, 1)])
    m = rebuild(steps, fills).marked.orderBy("step").collect()
    assert [r.episode for r in m] == [0, 0, 1, 1]
    assert [r.q for r in m] == [0.0, 0.0, 0.0, 0.0]


def test_episode_split_done_row_closes_its_episode(spark):
    steps = steps_frame(spark, [("r", 0, 1, 0), ("r", 1, 1, 1), ("r", 2, 1, 0), ("r", 2, 1, 0), ("r", 3, 1, 0)])
    s = episodes.episode_split(steps).orderBy("step").collect()
    assert [(r.step, r.episode, r.step_in_episode, r.episode_steps, r.complete) for r in s] == [
        (0, 0, 0, 2, True), (1, 0, 1, 2, True), (2, 1, 0, 2, False), (3, 1, 1, 2, False)
    ]


def test_chunked_episode_split_equals_single_chunk(spark, data_dir):
    from tickframe.sources.tables import read_table

    trace = read_table(spark, f"{data_dir}/sf0.01", "step_trace")
    cols = ["run_id", "step", "episode", "step_in_episode", "episode_steps", "complete"]
    small = episodes.episode_split(trace, chunk=7).select(*cols)
    whole = episodes.episode_split(trace, chunk=1 << 40).select(*cols)
    assert small.exceptAll(whole).count() == 0 and whole.exceptAll(small).count() == 0


def test_latency_three_meets_step_four(spark):
    steps = episodes.episode_split(steps_frame(spark, [("r", s, 100 + s, 0) for s in range(6)]))
    row = episodes.order_latency_match(steps, 3).filter("step = 0").first()
    assert row.due_step == 4 and row.executes and row.due_mid == 104.0
    late = episodes.order_latency_match(steps, 3).filter("step = 2").first()
    assert not late.executes and late.due_mid is None


def test_latency_sweep_never_increases(spark, data_dir):
    from tickframe import queries as Q

    rows = Q.latency_sweep_query(spark, f"{data_dir}/sf0.01").collect()
    by_run = {}
    for r in rows:
        by_run.setdefault(r.run_id, {})[r.latency] = r.executed
    for lat in by_run.values():
        assert lat[1] >= lat[2] >= lat[5] >= lat[10]


def test_fill_fees_example(spark):
    steps = episodes.episode_split(steps_frame(spark, [("r", s, 50, 0) for s in range(4)]))
    fills = fills_frame(
        spark,
        [(1, "r", 0, "bid", 50.0, 100, True, 1), (2, "r", 0, "bid", 60.0, 200, True, 2),
         (3, "r", 1, "bid", 40.0, 50, True, 3), (3, "r", 1, "bid", 40.0, 50, True, 3),
         (4, "r", 1, "bid", None, 50, True, 3), (5, "r", 1, "bid", 40.0, 0, True, 3), (6, "r", 1, "bid", 40.0, 5, False, None)],
    )
    f = ledger.fill_fees(ledger.attach_fills(fills, steps), 1.0).first()
    assert f.fills == 3 and f.fees == pytest.approx(1.9)


def _marked(spark, rows):
    # Made-up marked steps: (step, q, pnl, delta_pnl, trade_size, mid).
    return spark.createDataFrame(
        [("r", 0, s, float(q), float(p), float(d), float(t), float(m)) for s, q, p, d, t, m in rows],
        "run_id string, episode bigint, step bigint, q double, pnl double, delta_pnl double, trade_size double, mid double",
    )


def test_reward_examples(spark):
    m = _marked(spark, [(0, 0, 0, 100, 0, 100), (1, 10, 0, 0, 0, 100), (2, 0, 0, 0, 100, 100),
                        (3, 150, 0, 0, 0, 100), (4, 0, -6000, 0, 0, 100)])
    r = ledger.step_rewards(m, ledger.RewardParams(max_inventory=100)).orderBy("step").collect()
    assert [round(x.reward, 9) for x in r] == [100.0, -1.0, -1.0, -325.0, -1500.0]
    assert r[3].reward_capped == pytest.approx(-100.0)
    assert r[1].reward_replay == pytest.approx(-0.1)


def test_basic_preset_reasons(spark):
    # The basic preset checks |pnl| > max_loss before the kill switch, so -6000 breaches as a loss.
    m = _marked(spark, [(0, 0, 0, 0, 0, 1), (1, 0, -1500, 0, 0, 1), (2, 0, -6000, 0, 0, 1)])
    got = [r.reason for r in m.select(ledger.breach_reason("basic").alias("reason")).collect()]
    assert got == [None, "loss", "loss"]
    enhanced = [r.reason for r in m.select(ledger.breach_reason("enhanced").alias("reason")).collect()]
    assert enhanced == [None, "loss", "kill"]


def test_first_breach_and_steps_after(spark):
    m = _marked(spark, [(0, 0, 0, 0, 0, 1), (1, 120, 0, 0, 0, 1), (2, 0, -2000, 0, 0, 1), (3, 0, 0, 0, 0, 1)])
    m = m.withColumns({"step_in_episode": F.col("step"), "episode_steps": F.lit(4)})
    b = ledger.risk_breaches(m, "standard").first()
    assert (b.breach_step, b.reason, b.steps_after) == (1, "inventory", 2)


def test_drawdown_example(spark):
    m = _marked(spark, [(i, 0, p, 0, 0, 1) for i, p in enumerate([0, 5, 2, 7, 1])])
    d = ledger.pnl_drawdown(m).orderBy("step").collect()
    assert [r.drawdown for r in d] == [0, 0, 3, 0, 6]
    assert d[-1].max_drawdown == 6


def test_truncation_keeps_steps_up_to_the_breach(spark):
    m = _marked(spark, [(0, 0, 0, 0, 0, 1), (1, 120, 0, 0, 0, 1), (2, 0, 0, 0, 0, 1), (3, 0, 0, 0, 0, 1)])
    m = m.withColumns({"step_in_episode": F.col("step"), "episode_steps": F.lit(4)})
    b = ledger.risk_breaches(m, "standard")
    kept = ledger.truncate_after_breach(m, b).orderBy("step").collect()
    assert [r.step for r in kept] == [0, 1] and b.first().steps_after == 2
