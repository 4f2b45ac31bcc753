-- Least squares of ln(max(rate, 1e-6)) on bin distance per symbol and side.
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
)
SELECT symbol, side, exp(regr_intercept(ln(greatest(rate, 1e-6)), bin_left)) AS alpha,
       0.0 - regr_slope(ln(greatest(rate, 1e-6)), bin_left) + 0.0 AS beta, CAST(count(*) AS INTEGER) AS points
FROM profile GROUP BY symbol, side
