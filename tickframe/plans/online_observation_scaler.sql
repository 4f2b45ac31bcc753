-- Observations standardised by the statistics of the run's earlier episodes.
WITH steps AS (
    SELECT DISTINCT * FROM step_trace
), ep AS (
    SELECT *, coalesce(sum(CAST(done AS INTEGER)) OVER (PARTITION BY run_id ORDER BY step
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS episode
    FROM steps
), split AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, episode ORDER BY step) - 1 AS step_in_episode,
           count(*) OVER (PARTITION BY run_id, episode) AS episode_steps,
           bool_or(done) OVER (PARTITION BY run_id, episode) AS complete
    FROM ep
), fills AS (
    SELECT f.order_id, f.run_id, f.step, f.side, f.price, f.size, f.fill_step, o.episode, o.strategy, o.symbol,
           x.ts AS fill_ts, x.mid AS fill_mid
    FROM (SELECT DISTINCT * FROM fill_log WHERE filled AND price IS NOT NULL AND size > 0) f
    JOIN split o ON o.run_id = f.run_id AND o.step = f.step
    JOIN split x ON x.run_id = f.run_id AND x.step = f.fill_step AND x.episode = o.episode
), flows AS (
    SELECT run_id, episode, fill_step + 1 AS step,
           sum(CASE side WHEN 'bid' THEN size WHEN 'ask' THEN -size ELSE 0.0 END) AS dq,
           sum(CASE side WHEN 'bid' THEN -(price * size)
                         WHEN 'ask' THEN price * size ELSE 0.0 END) AS dcash,
           sum(size) AS size_total, sum(size * abs(price - fill_mid)) AS captured
    FROM fills GROUP BY ALL
), marked AS (
    SELECT s.*, coalesce(sum(fl.dq) OVER w, 0.0) AS q, coalesce(sum(fl.dcash) OVER w, 0.0) AS cash,
           coalesce(fl.size_total, 0.0) AS trade_size, coalesce(fl.captured, 0.0) AS spread_captured
    FROM split s LEFT JOIN flows fl USING (run_id, episode, step)
    WINDOW w AS (PARTITION BY run_id, episode ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), marked_pnl AS (
    SELECT *, cash + q * mid AS pnl FROM marked
), mtm AS (
    SELECT *, pnl - coalesce(lag(pnl) OVER (PARTITION BY run_id, episode ORDER BY step), 0.0) AS delta_pnl
    FROM marked_pnl
), ratios AS (
    SELECT *, mid / lag(mid) OVER (PARTITION BY run_id, episode ORDER BY step) AS ratio FROM mtm
), obs AS (
    SELECT run_id, step, episode, coalesce(ratio - 1, 0.0) AS r_ret,
           CASE WHEN step_in_episode < 9 THEN 0.0
                ELSE coalesce(stddev_pop(ln(ratio)) OVER (PARTITION BY run_id, episode ORDER BY step
                              ROWS BETWEEN 18 PRECEDING AND CURRENT ROW), 0.0) * sqrt(252.0) END AS r_vol,
           spread AS r_spread, q / 300.0 AS r_inv, 1.0 - step_in_episode / 1000.0 AS r_time_left
FROM ratios
)
SELECT run_id, step, episode, count(*) OVER w AS seen, CASE WHEN count(*) OVER w = 0 THEN [r_ret, r_vol, r_spread, r_inv, r_time_left] ELSE [
    (r_ret - avg(r_ret) OVER w) / sqrt(var_pop(r_ret) OVER w + 1e-8),
    (r_vol - avg(r_vol) OVER w) / sqrt(var_pop(r_vol) OVER w + 1e-8),
    (r_spread - avg(r_spread) OVER w) / sqrt(var_pop(r_spread) OVER w + 1e-8),
    (r_inv - avg(r_inv) OVER w) / sqrt(var_pop(r_inv) OVER w + 1e-8),
    (r_time_left - avg(r_time_left) OVER w) / sqrt(var_pop(r_time_left) OVER w + 1e-8)
] END AS z
FROM obs
WINDOW w AS (PARTITION BY run_id ORDER BY episode RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
