-- Per trade day: trade rows, book rows of the same exchange, symbol and UTC day, and whether any exist.
WITH t AS (
    SELECT exchange, symbol, CAST(make_timestamp(timestamp) AS DATE) AS date, count(*) AS trade_rows
    FROM trade_prints GROUP BY ALL
), b AS (
    SELECT exchange, symbol, CAST(make_timestamp(timestamp) AS DATE) AS date, count(*) AS book_rows
    FROM book_snapshots GROUP BY ALL
)
SELECT t.exchange, t.symbol, t.date, t.trade_rows, coalesce(b.book_rows, 0) AS book_rows,
       coalesce(b.book_rows, 0) > 0 AS has_book
FROM t LEFT JOIN b USING (exchange, symbol, date)
