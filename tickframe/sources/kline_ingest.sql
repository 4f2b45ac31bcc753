-- One candle per (exchange, symbol, interval, open time) from the latest fetched page (ties: larger page id).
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
SELECT * FROM typed
QUALIFY row_number() OVER (PARTITION BY exchange, symbol, bar_interval, open_time
                           ORDER BY fetched_at DESC, page_id DESC) = 1
