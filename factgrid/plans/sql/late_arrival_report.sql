WITH s AS (
  SELECT CAST(timezone('UTC', order_ts) AS DATE) AS date_id, epoch_us(insert_timestamp_utc) - epoch_us(order_ts) AS lag
  FROM sales_bv WHERE order_ts IS NOT NULL)
SELECT date_id, count(*) AS rows,
  count(*) FILTER (WHERE lag < 86400000000) AS within_1d,
  count(*) FILTER (WHERE lag >= 86400000000 AND lag < 7 * 86400000000) AS within_7d,
  count(*) FILTER (WHERE lag >= 7 * 86400000000) AS later,
  max(lag) / 3600000000.0 AS max_lag_hours
FROM s GROUP BY 1
