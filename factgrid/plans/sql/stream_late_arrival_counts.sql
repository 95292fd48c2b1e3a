SELECT CAST(timezone('UTC', order_ts) AS DATE) AS date_id, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(insert_timestamp_utc) - epoch_us(order_ts) >= 86400000000) AS late_rows
FROM sales_bv WHERE order_ts IS NOT NULL GROUP BY 1
