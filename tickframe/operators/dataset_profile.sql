-- Profile of hourly replay bars per exchange and symbol.
WITH parsed AS (
    SELECT exchange, symbol, timestamp AS t_us, local_timestamp, bids, asks,
           CASE WHEN json_valid(bids) THEN bids END AS vb, CASE WHEN json_valid(asks) THEN asks END AS va
    FROM book_snapshots
), book AS (
    SELECT exchange, symbol, t_us, local_timestamp, bids, asks, t_us // 86400000000 AS day,
           CASE WHEN json_array_length(vb, '$[0]') >= 2 THEN TRY_CAST(json_extract_string(vb, '$[0][0]') AS DOUBLE) END AS best_bid,
           CASE WHEN json_array_length(vb, '$[0]') >= 2 THEN TRY_CAST(json_extract_string(vb, '$[0][1]') AS DOUBLE) END AS bid_size,
           CASE WHEN json_array_length(va, '$[0]') >= 2 THEN TRY_CAST(json_extract_string(va, '$[0][0]') AS DOUBLE) END AS best_ask,
           CASE WHEN json_array_length(va, '$[0]') >= 2 THEN TRY_CAST(json_extract_string(va, '$[0][1]') AS DOUBLE) END AS ask_size
    FROM parsed
), two_sided AS (
    SELECT * FROM book WHERE best_bid IS NOT NULL AND best_ask IS NOT NULL
), latest AS (
    SELECT * FROM two_sided
    QUALIFY row_number() OVER (PARTITION BY exchange, symbol, t_us
                               ORDER BY local_timestamp DESC, bids DESC, asks DESC) = 1
), trades AS (
    SELECT exchange, symbol, timestamp // 86400000000 AS day, timestamp // 3600000000 * 3600000000 AS label,
           price, amount
    FROM trade_prints
    WHERE price IS NOT NULL AND isfinite(price) AND price > 0
      AND amount IS NOT NULL AND isfinite(amount) AND amount > 0
), tagg AS (
    SELECT exchange, symbol, day, label, sum(amount) AS amount, sum(price * amount) AS value
    FROM trades GROUP BY ALL
), trng AS (
    SELECT exchange, symbol, day, min(label) AS t_lo, max(label) AS t_hi FROM tagg GROUP BY ALL
), brng AS (
    SELECT exchange, symbol, day, min(t_us) // 3600000000 * 3600000000 AS b_lo,
           max(t_us) // 3600000000 * 3600000000 AS b_hi
    FROM two_sided GROUP BY ALL
), grid AS (
    SELECT exchange, symbol, day,
           unnest(range(least(t_lo, b_lo), greatest(t_hi, b_hi) + 1, 3600000000)) AS label
    FROM trng JOIN brng USING (exchange, symbol, day)
), tops AS (
    SELECT g.exchange, g.symbol, g.day, g.label, l.best_bid, l.best_ask, l.bid_size, l.ask_size
    FROM grid g ASOF JOIN latest l
      ON g.exchange = l.exchange AND g.symbol = l.symbol AND g.day = l.day AND l.t_us <= g.label
), bars AS (
    SELECT t.*, coalesce(a.amount, 0.0) AS amount, coalesce(a.value, 0.0) AS value,
           (t.best_bid + t.best_ask) / 2 AS midprice
    FROM tops t LEFT JOIN tagg a USING (exchange, symbol, day, label)
), ret AS (
    SELECT *, midprice / lag(midprice) OVER (PARTITION BY exchange, symbol, day ORDER BY label) - 1 AS ret
    FROM bars
), replay AS (
    SELECT exchange, symbol, CAST(make_timestamp(label) AS DATE) AS date, make_timestamp(label) AS ts,
           best_bid, best_ask, bid_size, ask_size, midprice, best_ask - best_bid AS spread,
           CASE WHEN amount > 0 THEN value / amount ELSE midprice END AS price,
           amount, value, CAST(CASE WHEN amount > 0 THEN 1 ELSE 0 END AS INTEGER) AS trades, ret,
           stddev_samp(ret) OVER (PARTITION BY exchange, symbol, day ORDER BY label
                                  ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) * sqrt(252.0 * 86400.0) AS volatility,
           (bid_size - ask_size) / (bid_size + ask_size + 1e-8) AS imbalance
    FROM ret
)
SELECT exchange, symbol, count(*) AS bars, min(ts) AS first_ts, max(ts) AS last_ts,
       min(midprice) AS min_mid, max(midprice) AS max_mid, avg(spread) AS mean_spread,
       avg(volatility) AS mean_volatility, 10000.0 * avg(spread) / avg(midprice) AS spread_bps
FROM replay GROUP BY exchange, symbol
