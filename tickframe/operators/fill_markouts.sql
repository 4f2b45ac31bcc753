-- Edge of fills at the fill step and 1 to 100 steps later, while the episode lasts.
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
), ahead AS (
    SELECT f.*, h.horizon, CASE side WHEN 'bid' THEN 1.0 ELSE -1.0 END AS g, s.mid AS later_mid
    FROM fills f CROSS JOIN (SELECT unnest([1, 5, 10, 50, 100]) AS horizon) h
    LEFT JOIN split s ON s.run_id = f.run_id AND s.episode = f.episode AND s.step = f.fill_step + h.horizon
)
SELECT strategy, symbol, side, horizon, count(later_mid) AS fills,
       sum(size * g * (fill_mid - price)) FILTER (later_mid IS NOT NULL) / sum(size) FILTER (later_mid IS NOT NULL) AS edge,
       sum(size * g * (later_mid - price)) / sum(size) FILTER (later_mid IS NOT NULL) AS markout,
       sum(size * g * (fill_mid - later_mid)) / sum(size) FILTER (later_mid IS NOT NULL) AS adverse,
       avg(CASE WHEN later_mid IS NULL THEN NULL WHEN g * (later_mid - fill_mid) < 0 THEN 1.0 ELSE 0.0 END) AS adverse_share
FROM ahead GROUP BY ALL
