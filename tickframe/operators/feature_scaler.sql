-- Per-run state statistics, standardised states and per-buffer normalised advantages.
WITH RECURSIVE ordered AS (
    SELECT run_id, update_id, t, reward, value, done,
           coalesce(lead(value) OVER (PARTITION BY run_id, update_id ORDER BY t), 0.0) AS next_value,
           row_number() OVER (PARTITION BY run_id, update_id ORDER BY t DESC) AS k
    FROM rollouts
), d AS (
    SELECT *, reward + 0.99 * next_value * (1 - CAST(done AS INTEGER)) - value AS delta FROM ordered
), rec AS (
    SELECT run_id, update_id, t, k, delta, value, least(greatest(delta, -1000.0), 1000.0) AS adv FROM d WHERE k = 1
    UNION ALL
    SELECT d.run_id, d.update_id, d.t, d.k, d.delta, d.value,
           least(greatest(d.delta + 0.99 * 0.95 * (1 - CAST(d.done AS INTEGER)) * rec.adv, -1000.0), 1000.0)
    FROM d JOIN rec ON d.run_id = rec.run_id AND d.update_id = rec.update_id AND d.k = rec.k + 1
), gae AS (
    SELECT run_id, update_id, t, delta, adv AS advantage, adv + value AS ret FROM rec
), stats AS (
    SELECT run_id, count(*) AS n,
           [avg(state[1]), avg(state[2]), avg(state[3]), avg(state[4]), avg(state[5])] AS mean,
           [var_pop(state[1]), var_pop(state[2]), var_pop(state[3]), var_pop(state[4]), var_pop(state[5])] AS var
    FROM rollouts GROUP BY run_id
), scaled AS (
    SELECT r.run_id, r.update_id, r.t, s.n, s.mean, s.var,
           [(r.state[1] - s.mean[1]) / sqrt(s.var[1] + 1e-8), (r.state[2] - s.mean[2]) / sqrt(s.var[2] + 1e-8),
            (r.state[3] - s.mean[3]) / sqrt(s.var[3] + 1e-8), (r.state[4] - s.mean[4]) / sqrt(s.var[4] + 1e-8),
            (r.state[5] - s.mean[5]) / sqrt(s.var[5] + 1e-8)] AS z,
           (g.advantage - avg(g.advantage) OVER b) / (stddev_pop(g.advantage) OVER b + 1e-8) AS adv_norm
    FROM rollouts r JOIN stats s USING (run_id) JOIN gae g USING (run_id, update_id, t)
    WINDOW b AS (PARTITION BY r.run_id, r.update_id)
)
SELECT * FROM scaled
