"""Episodes that span many chunks of steps give the same ledger as those that fit into one."""

import random

import pytest

from compare import close, normalized
from helpers import fills_frame, steps_frame
from tickframe.operators import ledger
from tickframe.plans.backtest import episode_table, rebuild


@pytest.fixture(scope="module")
def backtest(spark):
    """Made-up log: one run that never ends its episode, one with short episodes, one whose steps have gaps."""
    rng = random.Random(3)
    logged = {"endless": range(60), "short": range(60), "gaps": sorted(rng.sample(range(120), 50))}
    steps = [
        (run, s, 100 + rng.randrange(-8, 9), run == "short" and rng.random() < 0.2 or run == "gaps" and rng.random() < 0.05)
        for run, numbers in logged.items() for s in numbers
    ]
    fills = []
    for run, numbers in logged.items():
        for _ in range(40):
            at, filled = sorted(rng.choices(list(numbers), k=2))
            filled = min(filled, at + 9)
            fills.append((len(fills), run, at, rng.choice(["bid", "ask"]), 100 + rng.randrange(-5, 6), rng.randrange(1, 9), True, filled))
    return steps, fills, steps_frame(spark, steps), fills_frame(spark, fills)


def same(a, b):
    rows = [normalized(df.select(*sorted(df.columns)).collect()) for df in (a, b)]
    return len(rows[0]) == len(rows[1]) and all(all(map(close, x, y)) for x, y in zip(*rows))


@pytest.mark.parametrize("chunk", [1, 11])
def test_ledger_does_not_depend_on_the_chunk(backtest, chunk):
    *_, trace, fills = backtest
    small, whole = rebuild(trace, fills, 1.0, chunk), rebuild(trace, fills, 1.0, 1 << 40)
    assert same(small.steps, whole.steps)
    assert same(small.marked.drop("chunk"), whole.marked.drop("chunk"))
    assert same(ledger.pnl_drawdown(small.marked).drop("chunk"), ledger.pnl_drawdown(whole.marked).drop("chunk"))
    assert same(episode_table(trace, fills, chunk)[1], episode_table(trace, fills, 1 << 40)[1])


def test_chunked_ledger_equals_a_plain_loop(backtest):
    steps, fills, trace, fill_log = backtest
    episode, members = {}, {}
    for run in ("endless", "short", "gaps"):
        number = 0
        for _, s, mid, done in (r for r in steps if r[0] == run):
            episode[run, s] = number
            members.setdefault((run, number), []).append((s, mid))
            number += done
    expected = {}
    for (run, number), rows in members.items():
        before = peak = largest = None
        for s, mid in rows:
            counted = [f for f in fills if f[1] == run and f[7] < s and episode.get((run, f[7])) == number == episode[run, f[2]]]
            q = sum(f[5] if f[3] == "bid" else -f[5] for f in counted)
            pnl = sum((mid - f[4]) * (f[5] if f[3] == "bid" else -f[5]) for f in counted)
            peak = pnl if peak is None else max(peak, pnl)
            largest = max(largest or 0, peak - pnl)
            traded = sum(f[5] for f in counted if f[7] == s - 1)
            expected[run, s] = (number, len(rows), q, pnl, pnl - (before or 0), traded, peak, largest)
            before = pnl
    found = ledger.pnl_drawdown(rebuild(trace, fill_log, 0.0, 7).marked).collect()
    assert len(found) == len(expected)
    for r in found:
        row = (r.episode, r.episode_steps, r.q, r.pnl, r.delta_pnl, r.trade_size, r.peak, r.max_drawdown)
        assert row == pytest.approx(expected[r.run_id, r.step]), (r.run_id, r.step)
