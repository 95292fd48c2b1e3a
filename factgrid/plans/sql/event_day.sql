SELECT order_id, sku_id, order_ts, insert_timestamp_utc, CAST(timezone('UTC', order_ts) AS DATE) AS date_id FROM sales_bv
