-- Trades of kestrel ORBX-USDT dated 2025-06-03 to 2025-06-05 (UTC), repeats kept.
SELECT exchange, symbol, CAST(make_timestamp(timestamp) AS DATE) AS date,
       make_timestamp(timestamp) AS ts, side, price, amount
FROM trade_prints
WHERE exchange = 'kestrel' AND symbol = 'ORBX-USDT'
  AND CAST(make_timestamp(timestamp) AS DATE) BETWEEN DATE '2025-06-03' AND DATE '2025-06-05'
