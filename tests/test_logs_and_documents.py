"""Run-log export and evaluation documents: write, read back, restart."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe import queries as Q
from tickframe.schemas import TRAINING_LOG
from tickframe.sources import logs
from tickframe.sources.tables import read_table


def test_log_export_round_trip_and_restart(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    training, episodes = read_table(spark, root, "training_log"), read_table(spark, root, "episode_log")
    t_path, e_path = logs.export_run_logs(training, episodes, scratch, "b1")
    back = logs.read_log(spark, t_path, TRAINING_LOG)
    assert back.exceptAll(training).count() == 0 and training.exceptAll(back).count() == 0
    # Re-running the same batch replaces it; a new batch appends.
    logs.export_run_logs(training, episodes, scratch, "b1")
    assert logs.read_log(spark, t_path, TRAINING_LOG).count() == training.count()
    logs.export_run_logs(training, episodes, scratch, "b2")
    assert logs.read_log(spark, t_path, TRAINING_LOG).count() == 2 * training.count()


def test_log_export_keeps_caller_column_order(spark, data_dir, scratch):
    training = read_table(spark, f"{data_dir}/sf0.001", "training_log")
    order = ["step", "loss", "reward", "episode", "learning_rate", "entropy", "value_loss", "policy_loss",
             "explained_variance", "logged_at"]
    path = logs.append_log(training, scratch, "training", "b1", order)
    assert [c for c in spark.read.option("header", True).csv(path).columns if c not in ("run_id", "batch")] == order
    back = logs.read_log(spark, path, TRAINING_LOG)
    assert back.exceptAll(training).count() == 0


def test_evaluation_documents_round_trip(spark, data_dir):
    report = Q.evaluation_report_query(spark, f"{data_dir}/sf0.01")
    docs = Q.evaluation_documents_query(spark, f"{data_dir}/sf0.01")
    assert docs.count() == report.count()
    by_agent = {r.agent: r for r in docs.collect()}
    for r in report.collect():
        m = by_agent[r.strategy].metrics
        assert m["episodes"] == r.episodes and abs(m["mean_pnl"] - r.mean_pnl) < 1e-9
        assert all(v is not None for v in m.values())
        assert by_agent[r.strategy].config["baseline"] == "fixed_spread"


def test_logs_with_different_headers_are_united_by_name(spark, scratch):
    files = {  # made up for the test
        "run_id=007/a.csv": "episode,pnl,note\n1,2.5,\"a, b\"\n1,2.5,\"a, b\"\n", "run_id=007/b.csv": "sharpe,episode,pnl\n,2,4.5\n0.5,3,0.1\n",
        "run_id=x y/c.csv": "pnl,episode\n", "run_id=x y/d.csv": "pnl,max_dd,fill_rate,episode\n-1,9,0.25,1\n\n",
    }
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/in/{name}"), exist_ok=True)
        with open(f"{scratch}/in/{name}", "w") as file:
            file.write(text)
    schema = T.StructType.fromDDL("run_id string, episode bigint, pnl double, sharpe double, fill_rate double, max_dd double, note string")
    rows = logs.import_run_folder(spark, f"{scratch}/in", schema, f"{scratch}/summary").orderBy("run_id", "episode")
    assert [tuple(r) for r in rows.collect()] == [
        ("007", 1, 2.5, None, None, None, "a, b"), ("007", 2, 4.5, None, None, None, None), ("007", 3, 0.1, 0.5, None, None, None), ("x y", 1, -1.0, None, 0.25, 9.0, None),
    ]
    summary = spark.read.json(f"{scratch}/summary").first()
    assert (summary.episodes, summary.best_pnl, summary.worst_pnl, summary.mean_sharpe, summary.mean_max_dd) == (4, 4.5, -1.0, 0.5, 9.0)


def test_comparison_document_reads_back(spark, scratch):
    report = spark.createDataFrame([("a", 1.5, None), ("b", 2.0, 3)], "strategy string, pnl double, trades int")
    _, comparison = logs.write_evaluation_documents(logs.evaluation_documents(report, "strategy", {}), scratch)
    assert {tuple(r) for r in logs.read_comparison(spark, comparison).collect()} == {("a", "pnl", 1.5), ("b", "pnl", 2.0), ("b", "trades", 3.0)}
