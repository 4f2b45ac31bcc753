-- Share of steps on which each rule quotes the shedding side tighter, and by how much more it would fill.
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
), held AS (
    SELECT *, abs(q) AS size_held, floor(abs(q) * 0.5) AS d,
           mid - 0.004 * q * (episode_steps - step_in_episode) / episode_steps AS reservation,
           (0.004 * (episode_steps - step_in_episode) / episode_steps + 20.0 * ln(1.1)) / 2 AS half_width
    FROM mtm WHERE q <> 0
), skewed AS (
    SELECT *, CASE WHEN q > 0 THEN greatest(0, 2 - d) ELSE least(9, 2 + d) END AS skew_bid,
           CASE WHEN q > 0 THEN least(9, 2 + d) ELSE greatest(0, 2 - d) END AS skew_ask,
           CASE WHEN size_held > 80 THEN 0 WHEN size_held > 50 THEN 1 ELSE 2 END AS skew_size
    FROM held
), rules AS (
    SELECT strategy, q, 'logged' AS rule, action_bid_off AS b, action_ask_off AS a, action_size_idx AS s FROM skewed
    UNION ALL
    SELECT strategy, q, 'fixed_spread', CASE WHEN size_held > 50 THEN 9 ELSE 2 END, CASE WHEN size_held > 50 THEN 9 ELSE 2 END,
           CASE WHEN size_held > 50 THEN 0 ELSE 2 END FROM skewed
    UNION ALL
    SELECT strategy, q, 'avellaneda_stoikov',
           CASE WHEN spread = 0 THEN 9 ELSE least(9, floor(4 * abs(reservation - half_width - mid) / spread)) END,
           CASE WHEN spread = 0 THEN 9 ELSE least(9, floor(4 * abs(reservation + half_width - mid) / spread)) END,
           CASE WHEN size_held < 20 THEN 4 WHEN size_held < 50 THEN 3 WHEN size_held < 80 THEN 2 ELSE 1 END FROM skewed
    UNION ALL
    SELECT strategy, q, 'inventory_skew', skew_bid, skew_ask, skew_size FROM skewed
    UNION ALL
    SELECT strategy, q, 'inventory_skew_reduce', skew_ask, skew_bid, skew_size FROM skewed
), sides AS (
    SELECT *, CASE WHEN q > 0 THEN a ELSE b END AS shed, CASE WHEN q > 0 THEN b ELSE a END AS other FROM rules
)
SELECT strategy, rule, count(*) AS steps, avg(CASE WHEN shed < other THEN 1.0 ELSE 0.0 END) AS leaning_share,
       avg(0.85 * 10 * (s + 1) * (exp(-2.0 * shed) - exp(-2.0 * other))) AS mean_shed
FROM sides GROUP BY ALL
