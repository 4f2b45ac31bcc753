-- Unannualised Sharpe of logged episode PnL per training run (restart repeats once).
SELECT run_id, count(*) AS episodes, avg(pnl) AS mean_pnl, stddev_pop(pnl) AS std_pnl,
       CASE WHEN count(*) >= 2 AND stddev_pop(pnl) >= 1e-12 THEN avg(pnl) / stddev_pop(pnl) ELSE 0.0 END AS sharpe
FROM (SELECT DISTINCT * FROM episode_log) GROUP BY run_id
