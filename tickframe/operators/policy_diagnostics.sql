-- Clipped-objective diagnostics per rollout buffer from logged log-probabilities and current logits.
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
), l1 AS (
    SELECT s.run_id, s.update_id, s.t,
           list(tanh(w.bias + list_dot_product(w.weights, s.z)) ORDER BY w.unit) AS h
    FROM scaled s CROSS JOIN policy_weights w WHERE w.layer = 'shared_1' GROUP BY ALL
), l2 AS (
    SELECT s.run_id, s.update_id, s.t,
           list(tanh(w.bias + list_dot_product(w.weights, s.h)) ORDER BY w.unit) AS h
    FROM l1 s CROSS JOIN policy_weights w WHERE w.layer = 'shared_2' GROUP BY ALL
), heads AS (
    SELECT s.run_id, s.update_id, s.t,
           list(w.bias + list_dot_product(w.weights, s.h) ORDER BY w.unit) FILTER (WHERE w.layer = 'bid_head') AS bid_logits,
           list(w.bias + list_dot_product(w.weights, s.h) ORDER BY w.unit) FILTER (WHERE w.layer = 'ask_head') AS ask_logits,
           list(w.bias + list_dot_product(w.weights, s.h) ORDER BY w.unit) FILTER (WHERE w.layer = 'size_head') AS size_logits,
           max(w.bias + list_dot_product(w.weights, s.h)) FILTER (WHERE w.layer = 'value_head') AS value
    FROM l2 s CROSS JOIN policy_weights w
    WHERE w.layer IN ('bid_head', 'ask_head', 'size_head', 'value_head') GROUP BY ALL
), scored AS (
    SELECT run_id, update_id, t, bid_logits, ask_logits, size_logits, value,
           CAST(list_position(bid_logits, list_max(bid_logits)) - 1 AS INTEGER) AS bid_action,
           CAST(list_position(ask_logits, list_max(ask_logits)) - 1 AS INTEGER) AS ask_action,
           CAST(list_position(size_logits, list_max(size_logits)) - 1 AS INTEGER) AS size_action
    FROM heads
), cells AS (
    SELECT run_id, update_id, t, action, log_prob, unnest(logits) AS x, generate_subscripts(logits, 1) AS i FROM rollouts
), per_head AS (
    SELECT run_id, update_id, t, CASE WHEN i <= 10 THEN 0 WHEN i <= 20 THEN 1 ELSE 2 END AS head,
           CASE WHEN i <= 10 THEN i - 1 WHEN i <= 20 THEN i - 11 ELSE i - 21 END AS pos, x, action, log_prob
    FROM cells
), lse AS (
    SELECT run_id, update_id, t, head, max(x) + ln(sum(exp(x - max_x))) AS lse
    FROM (SELECT *, max(x) OVER (PARTITION BY run_id, update_id, t, head) AS max_x FROM per_head) GROUP BY ALL
), head_terms AS (
    SELECT p.run_id, p.update_id, p.t, p.head,
           max(CASE WHEN p.pos = p.action[p.head + 1] THEN p.x - l.lse END) AS logp,
           -sum(exp(p.x - l.lse) * ln(exp(p.x - l.lse) + 1e-8)) AS ent
    FROM per_head p JOIN lse l USING (run_id, update_id, t, head) GROUP BY ALL
), rows AS (
    SELECT h.run_id, h.update_id, h.t, sum(h.logp) AS new_lp, sum(h.ent) AS ent FROM head_terms h GROUP BY ALL
), joined AS (
    SELECT r.run_id, r.update_id, r.t, r.new_lp,
           list_sum(o.log_prob) AS old_lp, r.ent, g.ret, s.adv_norm AS a, sc.value AS v_pred,
           exp(r.new_lp - list_sum(o.log_prob)) AS ratio
    FROM rows r JOIN rollouts o USING (run_id, update_id, t) JOIN gae g USING (run_id, update_id, t)
    JOIN scaled s USING (run_id, update_id, t) JOIN scored sc USING (run_id, update_id, t)
)
SELECT run_id, update_id, count(*) AS rows, avg(old_lp - new_lp) AS kl,
       -avg(least(ratio * a, least(greatest(ratio, 0.8), 1.2) * a)) AS actor_loss,
       avg((v_pred - ret) * (v_pred - ret)) AS value_loss, avg(ent) AS entropy,
       -avg(least(ratio * a, least(greatest(ratio, 0.8), 1.2) * a)) + 0.5 * avg((v_pred - ret) * (v_pred - ret))
         - 0.01 * avg(ent) AS total_loss,
       avg(ratio) AS mean_ratio
FROM joined GROUP BY run_id, update_id
