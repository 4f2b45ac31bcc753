-- Hourly bars of valid trades per exchange and symbol, empty buckets between the first and last included.
WITH t AS (
    SELECT exchange, symbol, timestamp, local_timestamp, price, amount,
           (timestamp // 3600000000) * 3600000000 AS b
    FROM trade_prints
    WHERE price IS NOT NULL AND isfinite(price) AND price > 0
      AND amount IS NOT NULL AND isfinite(amount) AND amount > 0
), rng AS (
    SELECT exchange, symbol, min(b) AS lo, max(b) AS hi FROM t GROUP BY ALL
), grid AS (
    SELECT exchange, symbol, unnest(range(lo, hi + 1, 3600000000)) AS b FROM rng
), agg AS (
    SELECT exchange, symbol, b, sum(amount) AS amount, sum(price * amount) AS value, count(*) AS n
    FROM t GROUP BY ALL
), last AS (
    SELECT exchange, symbol, b, price AS last_price FROM t
    QUALIFY row_number() OVER (PARTITION BY exchange, symbol, b
                               ORDER BY timestamp DESC, local_timestamp DESC, price DESC) = 1
)
SELECT g.exchange, g.symbol, make_timestamp(g.b) AS ts, l.last_price,
       coalesce(a.amount, 0.0) AS amount, coalesce(a.value, 0.0) AS value,
       CASE WHEN coalesce(a.amount, 0.0) <> 0 THEN a.value / a.amount END AS vwap,
       coalesce(a.n, 0) AS trade_count
FROM grid g
LEFT JOIN agg a USING (exchange, symbol, b)
LEFT JOIN last l USING (exchange, symbol, b)
