-- Volatility-adaptive reward per step.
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
           sum(CASE side WHEN 'bid' THEN -(price * size) - price * size * 0.0
                         WHEN 'ask' THEN price * size - price * size * 0.0 ELSE 0.0 END) AS dcash,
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
), rewarded AS (
    SELECT *, delta_pnl - 0.01 * q * q - trade_size * mid * 0.0001
              - 100.0 * CASE WHEN abs(q) > 1000.0 THEN 1 ELSE 0 END
              - 1000.0 * CASE WHEN pnl < -5000.0 THEN 1 ELSE 0 END
              - 500.0 * CASE WHEN pnl < -1000.0 THEN 1 ELSE 0 END AS reward
    FROM mtm
), orders AS (
    SELECT o.order_id, o.run_id, o.filled, s.episode
    FROM (SELECT DISTINCT * FROM fill_log) o JOIN split s ON s.run_id = o.run_id AND s.step = o.step
), dd AS (
    SELECT *, max(pnl) OVER (PARTITION BY run_id, episode ORDER BY step
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - pnl AS drawdown
    FROM rewarded
), episodes AS (
    SELECT s.run_id, s.episode, max(strategy) AS strategy, max(symbol) AS symbol, bool_or(complete) AS complete,
           count(*) AS length, arg_max(pnl, step) AS final_pnl, sum(reward) AS reward_sum, avg(q) AS mean_inventory,
           coalesce(max(drawdown), 0.0) AS max_drawdown
    FROM dd s GROUP BY s.run_id, s.episode
), episode_fills AS (
    SELECT run_id, episode, count(*) AS trades, sum(size * price * 0.0001) AS fees,
           sum(size * abs(price - fill_mid)) AS spread_captured
    FROM fills GROUP BY ALL
), episode_orders AS (
    SELECT run_id, episode, count(*) AS n_orders, count(*) FILTER (WHERE filled) AS n_filled FROM orders GROUP BY ALL
), episode_stats AS (
    SELECT e.run_id, e.episode, e.strategy, e.symbol, e.complete, e.length, e.final_pnl,
           e.final_pnl / e.length AS ret, e.reward_sum, coalesce(f.trades, 0) AS trades,
           coalesce(f.fees, 0.0) AS fees, coalesce(f.spread_captured, 0.0) AS spread_captured,
           e.final_pnl - coalesce(f.fees, 0.0) AS net_pnl, e.mean_inventory,
           o.n_filled / o.n_orders AS fill_rate, e.max_drawdown
    FROM episodes e LEFT JOIN episode_fills f USING (run_id, episode) LEFT JOIN episode_orders o USING (run_id, episode)
), z AS (
    SELECT *, CASE WHEN count(coalesce(vol, 0.0)) OVER w >= 11
                   THEN (coalesce(vol, 0.0) - avg(coalesce(vol, 0.0)) OVER w) / (stddev_pop(coalesce(vol, 0.0)) OVER w + 1e-8)
                   ELSE 0.0 END AS z,
           greatest(0.0, abs(q) - 30.0) AS o
    FROM mtm
    WINDOW w AS (PARTITION BY run_id, episode ORDER BY step ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)
)
SELECT run_id, step, z, spread_captured,
       delta_pnl + 0.1 * spread_captured - 0.0025 * (1 + 0.3 * z) * q * q - 3 * 0.0025 * o * o - 0.5 * 0.0025 * o
       - trade_size * mid * 0.0002
       - 200.0 * CASE WHEN abs(q) > 1000.0 THEN 1 ELSE 0 END
       - 2000.0 * CASE WHEN pnl < -5000.0 THEN 1 ELSE 0 END
       - 1000.0 * CASE WHEN pnl < -1000.0 THEN 1 ELSE 0 END AS reward
FROM z
