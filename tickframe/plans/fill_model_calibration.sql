-- Joint exponential fill curve per symbol: beta on a 0.01 grid, alpha exact and clamped, loss evaluated directly.
WITH steps AS (SELECT DISTINCT * FROM step_trace), o AS (
    SELECT f.*, s.symbol, s.mid, s.spread
    FROM (SELECT DISTINCT * FROM fill_log WHERE price IS NOT NULL) f JOIN steps s USING (run_id, step)
), d AS (
    SELECT symbol, side, filled,
           round(greatest(0.0, CASE WHEN side = 'bid' THEN (mid - spread / 2) - price
                                    ELSE price - (mid + spread / 2) END), 6) AS dist
    FROM o
), n AS (
    SELECT symbol, side, count(*) AS n, count(*) FILTER (WHERE filled AND dist = 0) AS hit FROM d GROUP BY ALL
), binned AS (
    SELECT symbol, side, CAST(floor(dist / 0.5) AS BIGINT) AS bin, count(*) AS k
    FROM d WHERE filled GROUP BY ALL
), profile AS (
    SELECT n.symbol, n.side, CAST(g.bin AS INTEGER) AS bin, CAST(g.bin AS DOUBLE) * 0.5 AS bin_left,
           coalesce(b.k, 0) / n.n AS rate, n.hit / n.n AS hit_rate
    FROM n CROSS JOIN range(19) g(bin)
    LEFT JOIN binned b ON b.symbol = n.symbol AND b.side = n.side AND b.bin = g.bin
), pts AS (
    SELECT symbol, bin_left, max(rate) FILTER (WHERE side = 'bid') AS rb, max(rate) FILTER (WHERE side = 'ask') AS ra,
           max(hit_rate) FILTER (WHERE side = 'bid') AS h
    FROM profile GROUP BY symbol, bin_left
), sides AS (
    SELECT symbol, count(DISTINCT side) AS ns FROM profile GROUP BY symbol
), betas AS (
    SELECT CAST(i AS DOUBLE) / 100.0 AS beta FROM range(10, 201) t(i)
), a AS (
    SELECT p.symbol, b.beta,
           least(greatest((avg(exp(-b.beta * p.bin_left) * (p.rb + p.ra)) + max(p.h))
                          / (2.0 * avg(exp(-b.beta * p.bin_left) * exp(-b.beta * p.bin_left)) + 1.0), 0.1), 1.0) AS alpha
    FROM pts p JOIN sides s ON s.symbol = p.symbol AND s.ns = 2 CROSS JOIN betas b
    GROUP BY p.symbol, b.beta
), l AS (
    SELECT a.symbol, a.alpha, a.beta,
           avg(power(a.alpha * exp(-a.beta * p.bin_left) - p.rb, 2)) + avg(power(a.alpha * exp(-a.beta * p.bin_left) - p.ra, 2))
           + power(a.alpha - max(p.h), 2) AS loss
    FROM a JOIN pts p USING (symbol) GROUP BY a.symbol, a.alpha, a.beta
)
SELECT symbol, alpha, beta, loss, true AS fitted FROM l
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY loss, beta) = 1
UNION ALL
SELECT symbol, 0.8, 0.5, CAST(NULL AS DOUBLE), false FROM sides WHERE ns <> 2
