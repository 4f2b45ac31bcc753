-- Profit per episode as marked at its last step, and its parts: edge at the fills, and the move of held inventory.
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
), last_steps AS (
    SELECT run_id, episode, strategy, symbol, step AS last_step, mid AS last_mid, pnl AS final_pnl
    FROM mtm QUALIFY row_number() OVER (PARTITION BY run_id, episode ORDER BY step DESC) = 1
), parts AS (
    SELECT l.run_id, l.episode, count(*) AS fills, sum(g * size * (fill_mid - price)) AS edge_pnl,
           sum(g * size * (last_mid - fill_mid)) AS inventory_pnl, sum(size * price * 0.0001) AS fees
    FROM last_steps l JOIN (SELECT *, CASE side WHEN 'bid' THEN 1.0 ELSE -1.0 END AS g FROM fills) f
      ON f.run_id = l.run_id AND f.episode = l.episode AND f.fill_step < l.last_step
    GROUP BY ALL
)
SELECT run_id, CAST(episode AS BIGINT) AS episode, strategy, symbol, coalesce(fills, 0) AS fills, coalesce(edge_pnl, 0.0) AS edge_pnl,
       coalesce(inventory_pnl, 0.0) AS inventory_pnl, final_pnl, coalesce(fees, 0.0) AS fees,
       final_pnl - coalesce(fees, 0.0) AS net_pnl
FROM last_steps LEFT JOIN parts USING (run_id, episode)
