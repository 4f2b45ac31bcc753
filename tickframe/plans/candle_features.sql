-- Candle range, returns and 20-candle log-return volatility; warm-up candles dropped.
WITH pages AS (
    SELECT page_id, exchange, symbol, bar_interval, fetched_at,
           CAST(json_extract(body, '$') AS JSON[]) AS candles
    FROM kline_pages
    WHERE json_valid(body) AND json_type(body) = 'ARRAY'
), flat AS (
    SELECT page_id, exchange, symbol, bar_interval, fetched_at, unnest(candles) AS c FROM pages
), typed AS (
    SELECT exchange, symbol, bar_interval,
           make_timestamp(CAST(json_extract_string(c, '$[0]') AS BIGINT) * 1000) AS open_time,
           CAST(json_extract_string(c, '$[1]') AS DOUBLE) AS open,
           CAST(json_extract_string(c, '$[2]') AS DOUBLE) AS high,
           CAST(json_extract_string(c, '$[3]') AS DOUBLE) AS low,
           CAST(json_extract_string(c, '$[4]') AS DOUBLE) AS close,
           CAST(json_extract_string(c, '$[5]') AS DOUBLE) AS volume,
           make_timestamp(CAST(json_extract_string(c, '$[6]') AS BIGINT) * 1000) AS close_time,
           CAST(json_extract_string(c, '$[7]') AS DOUBLE) AS quote_volume,
           CAST(json_extract_string(c, '$[8]') AS BIGINT) AS trades,
           CAST(json_extract_string(c, '$[9]') AS DOUBLE) AS taker_buy_base,
           CAST(json_extract_string(c, '$[10]') AS DOUBLE) AS taker_buy_quote,
           fetched_at, page_id
    FROM flat
)
, candles AS (SELECT * FROM typed
QUALIFY row_number() OVER (PARTITION BY exchange, symbol, bar_interval, open_time
                           ORDER BY fetched_at DESC, page_id DESC) = 1), f AS (
    SELECT *, (high + low) / 2 AS mid, high - low AS spread,
           close / lag(close) OVER w - 1 AS ret, ln(close / lag(close) OVER w) AS log_ret
    FROM candles WINDOW w AS (PARTITION BY exchange, symbol, bar_interval ORDER BY open_time)
), f2 AS (
    SELECT *, (high - low) / ((high + low) / 2) AS spread_pct,
           CASE WHEN count(log_ret) OVER w20 >= 20 THEN stddev_samp(log_ret) OVER w20 * sqrt(1440.0) END AS volatility
    FROM f WINDOW w20 AS (PARTITION BY exchange, symbol, bar_interval ORDER BY open_time
                          ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
), features AS (
    SELECT * FROM f2 WHERE mid IS NOT NULL AND spread IS NOT NULL AND spread_pct IS NOT NULL AND ret IS NOT NULL
      AND log_ret IS NOT NULL AND volatility IS NOT NULL
)
SELECT exchange, symbol, bar_interval, open_time, open, high, low, close, volume, mid, spread, spread_pct, ret, log_ret,
       volatility
FROM features
