-- One summary row over all runs' episode logs (restart repeats once).
SELECT count(DISTINCT run_id) AS runs, count(*) AS total_episodes, CAST(sum(episode_length) AS BIGINT) AS total_steps,
       avg(pnl) AS mean_pnl, stddev_samp(pnl) AS std_pnl, max(pnl) AS best_episode_pnl, min(pnl) AS worst_episode_pnl,
       avg(sharpe) AS mean_sharpe, avg(fill_rate) AS mean_fill_rate, avg(max_dd) AS mean_max_drawdown,
       avg(inv_var) AS mean_inv_var
FROM (SELECT DISTINCT * FROM episode_log)
