-- Six-field tick record; rows missing time, mid or spread (NULL or NaN) dropped; repeats kept.
SELECT symbol, timestamp AS ts, midprice, spread, bid_size, ask_size,
       CAST(coalesce(len(trades), 0) AS INTEGER) AS trades
FROM quote_ticks
WHERE timestamp IS NOT NULL AND midprice IS NOT NULL AND NOT isnan(midprice)
  AND spread IS NOT NULL AND NOT isnan(spread)
