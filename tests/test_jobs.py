"""Laws for the queries whose output is not fixed: episode windows, baseline scoring, jobs."""

import os

from compare import normalized
from tickframe import queries as Q
from tickframe.plans import backtest, training
from tickframe.sources.tables import read_table


def test_baseline_quote_scoring_summarises_three_rules(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = backtest.baseline_quote_scoring(read_table(spark, root, "step_trace"), read_table(spark, root, "fill_log"))
    rows = out.collect()
    symbols = {r.symbol for r in read_table(spark, root, "step_trace").select("symbol").distinct().collect()}
    assert {(r.symbol, r.rule) for r in rows} == {(s, rule) for s in symbols for rule in backtest.RULES}
    n_steps = read_table(spark, root, "step_trace").select("run_id", "step").distinct().count()
    for rule in backtest.RULES:
        assert sum(r.steps for r in rows if r.rule == rule) == n_steps
    for r in rows:
        assert 0 <= r.mean_p_exponential <= 1 and 0 <= r.mean_p_linear <= 1 and r.expected_exponential >= 0


def test_training_batches_cover_every_row_once(spark, data_dir, scratch):
    rollouts = read_table(spark, f"{data_dir}/sf0.01", "rollouts")
    out = training.training_batch_job(spark, rollouts, f"{scratch}/batches", minibatch_size=64, seed=5)
    assert out.count() == rollouts.count()
    assert out.select("run_id", "update_id", "t").distinct().count() == rollouts.count()
    sizes = out.groupBy("run_id", "update_id", "minibatch").count().collect()
    assert max(r["count"] for r in sizes) <= 64


def test_strategy_evaluation_job_writes_consistent_tables(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    paths = backtest.strategy_evaluation_job(read_table(spark, root, "step_trace"), read_table(spark, root, "fill_log"),
                                             f"{scratch}/eval")
    assert all(os.path.isdir(p) for p in paths.values())
    stored = spark.read.parquet(paths["strategy_summary"])
    direct = Q.strategy_summary_query(spark, root)
    cols = direct.columns
    assert normalized(stored.select(*cols).collect()) == normalized(direct.collect())
    board = spark.read.parquet(paths["leaderboard"])
    assert board.count() == 4
