-- Limit prices, size and distance from the touch of each logged action (offset unit 0.5, tick 0.01).
WITH steps AS (SELECT DISTINCT * FROM step_trace)
SELECT run_id, step, mid - spread / 2 - 0.5 * action_bid_off AS bid, mid + spread / 2 + 0.5 * action_ask_off AS ask,
       CAST(10 * (action_size_idx + 1) AS DOUBLE) AS size,
       0.5 * action_bid_off / 0.01 AS bid_dist_ticks, 0.5 * action_ask_off / 0.01 AS ask_dist_ticks,
       action_bid_off AS bid_dist_units, action_ask_off AS ask_dist_units
FROM steps
