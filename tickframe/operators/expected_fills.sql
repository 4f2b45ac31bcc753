-- Expected filled size per run and side under the exponential and linear models.
WITH steps AS (SELECT DISTINCT * FROM step_trace), sides AS (
    SELECT run_id, step, vol, 'bid' AS side, action_bid_off AS d, CAST(10 * (action_size_idx + 1) AS DOUBLE) AS size FROM steps
    UNION ALL
    SELECT run_id, step, vol, 'ask', action_ask_off, CAST(10 * (action_size_idx + 1) AS DOUBLE) FROM steps
), probs AS (
    SELECT run_id, step, side, d, size,
           least(exp(-2.0 * d), 1.0) AS p_exponential,
           greatest(0.0, 1.0 - d / 10.0) AS p_linear,
           CASE WHEN vol IS NOT NULL THEN least(greatest(0.7 * exp(-3.0 * d) * exp(-0.75 * vol), 0.0), 1.0) END AS p_volatility,
           CASE WHEN d = 0 THEN 0.15 WHEN d <= 1 THEN 0.05 WHEN d <= 2 THEN 0.02 ELSE 0.01 END AS p_tiered
    FROM sides
)
SELECT run_id, side, count(*) AS quotes, sum(size) AS size_total,
       sum(0.85 * p_exponential * size) AS expected_exponential,
       sum(p_linear * size * greatest(0.1, 1.0 - d / 10.0)) AS expected_linear
FROM probs GROUP BY run_id, side
