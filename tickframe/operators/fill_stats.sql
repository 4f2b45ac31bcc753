-- Order-level fill statistics per run (each order id once).
SELECT run_id, count(*) AS orders, count(*) FILTER (WHERE filled) AS filled,
       count(*) FILTER (WHERE filled) / count(*) AS fill_rate,
       avg(size) FILTER (WHERE filled) AS mean_fill_size, avg(price) FILTER (WHERE filled) AS mean_fill_price
FROM (SELECT DISTINCT * FROM fill_log) GROUP BY run_id
