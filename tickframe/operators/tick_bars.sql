-- One-second bars of cleaned ticks: last non-NULL state, summed prints and volume; incomplete bars dropped.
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
), b AS (
    SELECT symbol, epoch_us(ts) // 1000000 * 1000000 AS label,
           arg_max(midprice, rn) FILTER (WHERE midprice IS NOT NULL) AS midprice,
           arg_max(spread, rn) FILTER (WHERE spread IS NOT NULL) AS spread,
           arg_max(bid_size, rn) FILTER (WHERE bid_size IS NOT NULL) AS bid_size,
           arg_max(ask_size, rn) FILTER (WHERE ask_size IS NOT NULL) AS ask_size,
           arg_max(volatility, rn) FILTER (WHERE volatility IS NOT NULL) AS volatility,
           CAST(sum(coalesce(len(trades), 0)) AS BIGINT) AS num_trades,
           coalesce(sum(volume), 0.0) AS volume
    FROM ordered GROUP BY ALL
)
SELECT symbol, make_timestamp(label) AS ts, midprice, spread, bid_size, ask_size, volatility, num_trades, volume
FROM b
WHERE midprice IS NOT NULL AND spread IS NOT NULL AND bid_size IS NOT NULL AND ask_size IS NOT NULL
  AND volatility IS NOT NULL
