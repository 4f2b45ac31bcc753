-- Clipped generalised advantage estimates per rollout buffer, folded backwards by recursion.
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
)
SELECT * FROM gae
