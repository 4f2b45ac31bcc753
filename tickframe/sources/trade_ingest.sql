-- Valid trade prints (finite, positive price and amount), typed; repeated rows kept.
SELECT exchange, symbol, id,
       make_timestamp(timestamp) AS ts,
       make_timestamp(local_timestamp) AS arrival_ts,
       CAST(make_timestamp(timestamp) AS DATE) AS date,
       side, price, amount, price * amount AS value
FROM trade_prints
WHERE price IS NOT NULL AND isfinite(price) AND price > 0
  AND amount IS NOT NULL AND isfinite(amount) AND amount > 0
