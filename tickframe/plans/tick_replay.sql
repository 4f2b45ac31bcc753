-- One-second step tables per (symbol, UTC day) from tick features; incomplete bars dropped; tick rounding.
WITH ticks AS (
    SELECT DISTINCT symbol, timestamp AS ts,
           CASE WHEN isnan(midprice) THEN NULL ELSE midprice END AS midprice,
           CASE WHEN isnan(spread) THEN NULL ELSE spread END AS spread,
           CASE WHEN isnan(bid_size) THEN NULL ELSE bid_size END AS bid_size,
           CASE WHEN isnan(ask_size) THEN NULL ELSE ask_size END AS ask_size,
           trades,
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
           CASE WHEN isnan(volatility) THEN NULL ELSE volatility END AS volatility
    FROM quote_ticks
), ordered AS (
    SELECT *, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS date,
           row_number() OVER (PARTITION BY symbol, CAST(make_timestamp(epoch_us(ts)) AS DATE)
               ORDER BY ts, midprice NULLS FIRST, spread NULLS FIRST, bid_size NULLS FIRST,
                        ask_size NULLS FIRST, volume NULLS FIRST) AS rn
    FROM ticks
), f AS (
    SELECT *, midprice - spread / 2 AS best_bid, midprice + spread / 2 AS best_ask,
           midprice / lag(midprice) OVER w - 1 AS ret,
           (bid_size - ask_size) / (bid_size + ask_size + 1e-6) AS imbalance,
           coalesce(len(trades), 0) AS n,
           coalesce(len(trades), 0) * volume / (coalesce(len(trades), 0) + 1e-6) AS traded_vol
    FROM ordered
    WINDOW w AS (PARTITION BY symbol, date ORDER BY rn)
), f2 AS (
    SELECT *, stddev_samp(ret) OVER (PARTITION BY symbol, date ORDER BY rn
                                     ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) * sqrt(252.0) AS vol_rolling
    FROM f
), b AS (
    SELECT symbol, date, epoch_us(ts) // 1000000 * 1000000 AS label,
           arg_max(midprice, rn) FILTER (WHERE midprice IS NOT NULL) AS midprice,
           arg_max(spread, rn) FILTER (WHERE spread IS NOT NULL) AS spread,
           arg_max(best_bid, rn) FILTER (WHERE best_bid IS NOT NULL) AS best_bid,
           arg_max(best_ask, rn) FILTER (WHERE best_ask IS NOT NULL) AS best_ask,
           arg_max(bid_size, rn) FILTER (WHERE bid_size IS NOT NULL) AS bid_size,
           arg_max(ask_size, rn) FILTER (WHERE ask_size IS NOT NULL) AS ask_size,
           arg_max(ret, rn) FILTER (WHERE ret IS NOT NULL) AS ret,
           arg_max(vol_rolling, rn) FILTER (WHERE vol_rolling IS NOT NULL) AS vol_rolling,
           arg_max(imbalance, rn) FILTER (WHERE imbalance IS NOT NULL) AS imbalance,
           CAST(sum(n) AS BIGINT) AS num_trades,
           coalesce(sum(volume), 0.0) AS volume,
           coalesce(sum(traded_vol), 0.0) AS traded_vol
    FROM f2 GROUP BY ALL
), kept AS (
    SELECT * FROM b
    WHERE midprice IS NOT NULL AND spread IS NOT NULL AND best_bid IS NOT NULL AND best_ask IS NOT NULL
      AND bid_size IS NOT NULL AND ask_size IS NOT NULL AND ret IS NOT NULL AND vol_rolling IS NOT NULL
      AND imbalance IS NOT NULL
)
SELECT symbol, date, make_timestamp(label) AS ts,
       row_number() OVER (PARTITION BY symbol, date ORDER BY label) - 1 AS step,
       round_even(midprice / 0.01, 0) * 0.01 AS midprice,
       round_even(best_ask / 0.01, 0) * 0.01 - round_even(best_bid / 0.01, 0) * 0.01 AS spread,
       round_even(best_bid / 0.01, 0) * 0.01 AS best_bid,
       round_even(best_ask / 0.01, 0) * 0.01 AS best_ask,
       bid_size, ask_size, traded_vol, midprice AS vwap_step, ret, vol_rolling, imbalance,
       bid_size + ask_size AS depth_at_best, num_trades, volume
FROM kept
