-- Hourly trading costs in basis points of the mid at the trade, weighted by amount.
WITH parsed AS (
    SELECT exchange, symbol, timestamp AS t_us, local_timestamp, bids, asks,
           CASE WHEN json_valid(bids) THEN bids END AS vb, CASE WHEN json_valid(asks) THEN asks END AS va
    FROM dense_books
), book AS (
    SELECT exchange, symbol, t_us, local_timestamp, bids, asks, t_us // 86400000000 AS day,
           CASE WHEN json_array_length(vb, '$[0]') >= 2 THEN TRY_CAST(json_extract_string(vb, '$[0][0]') AS DOUBLE) END AS best_bid,
           CASE WHEN json_array_length(vb, '$[0]') >= 2 THEN TRY_CAST(json_extract_string(vb, '$[0][1]') AS DOUBLE) END AS bid_size,
           CASE WHEN json_array_length(va, '$[0]') >= 2 THEN TRY_CAST(json_extract_string(va, '$[0][0]') AS DOUBLE) END AS best_ask,
           CASE WHEN json_array_length(va, '$[0]') >= 2 THEN TRY_CAST(json_extract_string(va, '$[0][1]') AS DOUBLE) END AS ask_size
    FROM parsed
), quotes AS (
    SELECT exchange, symbol, t_us, best_bid, best_ask FROM book WHERE best_bid IS NOT NULL AND bid_size IS NOT NULL AND best_ask IS NOT NULL AND ask_size IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY exchange, symbol, t_us ORDER BY local_timestamp DESC, bids DESC, asks DESC) = 1
), trades AS (
    SELECT exchange, symbol, timestamp AS at_us, timestamp + 5000000 AS later_us, price, amount,
           CASE side WHEN 'buy' THEN 1.0 WHEN 'sell' THEN -1.0 END AS s
    FROM dense_trades WHERE price IS NOT NULL AND isfinite(price) AND price > 0 AND amount IS NOT NULL AND isfinite(amount) AND amount > 0
), quoted AS (
    SELECT t.*, (n.best_bid + n.best_ask) / 2 AS mid, n.best_ask - n.best_bid AS width, (l.best_bid + l.best_ask) / 2 AS later
    FROM trades t
    ASOF LEFT JOIN quotes n ON n.exchange = t.exchange AND n.symbol = t.symbol AND n.t_us <= t.at_us
    ASOF LEFT JOIN quotes l ON l.exchange = t.exchange AND l.symbol = t.symbol AND l.t_us <= t.later_us
), measured AS (
    SELECT *, CASE WHEN s IS NOT NULL AND mid IS NOT NULL THEN amount END AS weight FROM quoted
)
SELECT exchange, symbol, make_timestamp(at_us // 3600000000 * 3600000000) AS hour, count(*) AS trades, count(weight) AS measured,
       sum(weight * 10000 * width / mid) / sum(weight) AS quoted,
       sum(weight * 20000 * s * (price - mid) / mid) / sum(weight) AS effective,
       sum(weight * 20000 * s * (price - later) / mid) / sum(weight) AS realised,
       sum(weight * 20000 * s * (later - mid) / mid) / sum(weight) AS impact
FROM measured GROUP BY ALL
