-- Mean and sample deviation across seeds per sweep cell and metric, labelled 'mean ± std'.
WITH cells AS (
    SELECT * FROM sweep_runs
    QUALIFY row_number() OVER (PARTITION BY sweep_id, "lambda", H, seed ORDER BY finished_at DESC) = 1
), ok AS (
    SELECT * FROM cells WHERE error IS NULL
), long AS (
    SELECT sweep_id, "lambda", H, 'pnl' AS metric, pnl AS value FROM ok
    UNION ALL SELECT sweep_id, "lambda", H, 'sharpe', sharpe FROM ok
    UNION ALL SELECT sweep_id, "lambda", H, 'fill_rate', fill_rate FROM ok
    UNION ALL SELECT sweep_id, "lambda", H, 'inv_var', inv_var FROM ok
    UNION ALL SELECT sweep_id, "lambda", H, 'max_dd', max_dd FROM ok
), agg AS (
    SELECT sweep_id, "lambda", H, metric, count(*) AS seeds, avg(value) AS mean, stddev_samp(value) AS std
    FROM long GROUP BY ALL
)
SELECT *, CASE WHEN std IS NOT NULL THEN printf('%.2f ± %.2f', mean, std) END AS label FROM agg
