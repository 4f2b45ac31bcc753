-- Every sweep on the full lambda x H x seed grid with missing and failed cells zeroed and the best cells marked.
WITH cells AS (
    SELECT * FROM sweep_runs
    QUALIFY row_number() OVER (PARTITION BY sweep_id, "lambda", H, seed ORDER BY finished_at DESC) = 1
), grid AS (
    SELECT s.sweep_id, l.lambda, h.H, d.seed
    FROM (SELECT DISTINCT sweep_id FROM sweep_runs) s
    CROSS JOIN (VALUES (0.0025::DOUBLE), (0.003::DOUBLE), (0.0035::DOUBLE)) l("lambda")
    CROSS JOIN (VALUES (25), (30), (40)) h(H)
    CROSS JOIN (VALUES (11), (23)) d(seed)
), j AS (
    SELECT g.sweep_id, g.lambda, CAST(g.H AS INTEGER) AS H, CAST(g.seed AS INTEGER) AS seed,
           CASE WHEN c.finished_at IS NULL OR c.error IS NOT NULL THEN 0.0 ELSE c.pnl END AS pnl,
           CASE WHEN c.finished_at IS NULL OR c.error IS NOT NULL THEN 0.0 ELSE c.sharpe END AS sharpe,
           CASE WHEN c.finished_at IS NULL OR c.error IS NOT NULL THEN 0.0 ELSE c.fill_rate END AS fill_rate,
           CASE WHEN c.finished_at IS NULL OR c.error IS NOT NULL THEN 0.0 ELSE c.inv_var END AS inv_var,
           CASE WHEN c.finished_at IS NULL OR c.error IS NOT NULL THEN 0.0 ELSE c.max_dd END AS max_dd,
           CASE WHEN c.finished_at IS NULL THEN 'missing' ELSE c.error END AS error
    FROM grid g LEFT JOIN cells c
      ON c.sweep_id = g.sweep_id AND c.lambda = g.lambda AND c.H = g.H AND c.seed = g.seed
), e AS (
    SELECT *, pnl > 0 AND error IS NULL AS eligible FROM j
)
SELECT sweep_id, "lambda", H, seed, pnl, sharpe, fill_rate, inv_var, max_dd, error,
       eligible AND row_number() OVER (PARTITION BY sweep_id ORDER BY CASE WHEN eligible THEN pnl END DESC NULLS LAST,
                                        "lambda", H, seed) = 1 AS is_best_pnl,
       eligible AND row_number() OVER (PARTITION BY sweep_id ORDER BY CASE WHEN eligible THEN sharpe END DESC NULLS LAST,
                                        "lambda", H, seed) = 1 AS is_best_sharpe
FROM e
