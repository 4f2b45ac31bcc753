-- Early stopping replayed per run with patience 3 over the evaluation log ordered by timesteps.
WITH ev AS (
    SELECT DISTINCT * FROM eval_log
), a AS (
    SELECT *, row_number() OVER w AS rn,
           max(sharpe) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best
    FROM ev WINDOW w AS (PARTITION BY run_id ORDER BY timesteps)
), b AS (
    SELECT *, prev_best IS NULL OR sharpe > prev_best AS is_best FROM a
), c AS (
    SELECT *, rn - max(CASE WHEN is_best THEN rn END) OVER (PARTITION BY run_id ORDER BY rn
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS since
    FROM b
), stops AS (
    SELECT run_id, min(rn) FILTER (WHERE since >= 3) AS stop_rn FROM c GROUP BY run_id
), kept AS (
    SELECT c.*, s.stop_rn FROM c JOIN stops s USING (run_id) WHERE s.stop_rn IS NULL OR c.rn <= s.stop_rn
)
SELECT run_id, max(seed) AS seed, count(*) AS evaluations, bool_or(stop_rn IS NOT NULL) AS stopped,
       max(CASE WHEN rn = stop_rn THEN timesteps END) AS stop_timesteps,
       arg_max(timesteps, rn) FILTER (WHERE is_best) AS best_timesteps,
       arg_max(sharpe, rn) FILTER (WHERE is_best) AS best_sharpe
FROM kept GROUP BY run_id
