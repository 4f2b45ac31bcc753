-- Hourly top of book per exchange, symbol and UTC day: the latest two-sided snapshot at or before each label.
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
), rng AS (
    SELECT exchange, symbol, day, min(t_us) // 3600000000 * 3600000000 AS lo,
           max(t_us) // 3600000000 * 3600000000 AS hi
    FROM two_sided GROUP BY ALL
), grid AS (
    SELECT exchange, symbol, day, unnest(range(lo, hi + 1, 3600000000)) AS label FROM rng
)
SELECT g.exchange, g.symbol, make_timestamp(g.label) AS ts, l.best_bid, l.best_ask, l.bid_size, l.ask_size,
       make_timestamp(l.t_us) AS source_ts
FROM grid g ASOF JOIN latest l
  ON g.exchange = l.exchange AND g.symbol = l.symbol AND g.day = l.day AND l.t_us <= g.label
