-- Typed snapshots: first listed level of each side; NULL for NULL, empty, unparseable or short levels.
WITH v AS (
    SELECT *, CASE WHEN json_valid(bids) THEN bids END AS vb, CASE WHEN json_valid(asks) THEN asks END AS va
    FROM book_snapshots
)
SELECT exchange, symbol,
       make_timestamp(timestamp) AS ts,
       make_timestamp(local_timestamp) AS arrival_ts,
       CASE WHEN json_array_length(vb, '$[0]') >= 2 THEN TRY_CAST(json_extract_string(vb, '$[0][0]') AS DOUBLE) END AS best_bid,
       CASE WHEN json_array_length(vb, '$[0]') >= 2 THEN TRY_CAST(json_extract_string(vb, '$[0][1]') AS DOUBLE) END AS bid_size,
       CASE WHEN json_array_length(va, '$[0]') >= 2 THEN TRY_CAST(json_extract_string(va, '$[0][0]') AS DOUBLE) END AS best_ask,
       CASE WHEN json_array_length(va, '$[0]') >= 2 THEN TRY_CAST(json_extract_string(va, '$[0][1]') AS DOUBLE) END AS ask_size,
       CAST(json_array_length(vb) AS INTEGER) AS bid_levels,
       CAST(json_array_length(va) AS INTEGER) AS ask_levels
FROM v
