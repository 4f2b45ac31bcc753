-- Damage, outliers and silence of the landed feeds per exchange, symbol and UTC day.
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
), books AS (
    SELECT *, best_bid IS NOT NULL AND bid_size IS NOT NULL AND best_ask IS NOT NULL AND ask_size IS NOT NULL AS usable FROM book
), silences AS (
    SELECT exchange, symbol, day, max(gap) / 1e6 AS longest_silence
    FROM (SELECT *, t_us - lag(t_us) OVER (PARTITION BY exchange, symbol, day ORDER BY t_us) AS gap
          FROM (SELECT DISTINCT exchange, symbol, day, t_us FROM books WHERE usable))
    GROUP BY ALL
), book_days AS (
    SELECT exchange, symbol, day, count(*) AS book_rows,
           count(*) - count(DISTINCT (t_us, local_timestamp, bids, asks)) AS book_repeats,
           count(*) FILTER (NOT usable) AS unusable_books, count(*) FILTER (usable AND best_bid >= best_ask) AS crossed_books
    FROM books GROUP BY ALL
), trades AS (
    SELECT *, timestamp // 86400000000 AS day, coalesce(price IS NOT NULL AND isfinite(price) AND price > 0 AND amount IS NOT NULL AND isfinite(amount) AND amount > 0, false) AS valid FROM trade_prints
), medians AS (
    SELECT exchange, symbol, day, median(price) AS median FROM trades WHERE valid GROUP BY ALL
), trade_days AS (
    SELECT exchange, symbol, day, count(*) AS trade_rows,
           count(*) - count(DISTINCT (timestamp, local_timestamp, id, side, price, amount)) AS trade_repeats,
           count(*) FILTER (NOT valid) AS invalid_trades,
           count(*) FILTER (valid AND abs(price - median) > 0.1 * median) AS outlier_trades
    FROM trades LEFT JOIN medians USING (exchange, symbol, day) GROUP BY ALL
)
SELECT exchange, symbol, CAST(make_timestamp(day * 86400000000) AS DATE) AS date,
       coalesce(trade_rows, 0) AS trade_rows, coalesce(trade_repeats, 0) AS trade_repeats,
       coalesce(invalid_trades, 0) AS invalid_trades, coalesce(outlier_trades, 0) AS outlier_trades,
       coalesce(book_rows, 0) AS book_rows, coalesce(book_repeats, 0) AS book_repeats,
       coalesce(unusable_books, 0) AS unusable_books, coalesce(crossed_books, 0) AS crossed_books, longest_silence,
       coalesce(trade_rows > invalid_trades, false) AND coalesce(book_rows > unusable_books, false) AS replayable
FROM trade_days FULL JOIN book_days USING (exchange, symbol, day) LEFT JOIN silences USING (exchange, symbol, day)
