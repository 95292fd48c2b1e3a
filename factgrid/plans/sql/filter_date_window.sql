SELECT sku_id, order_ts, sales, CAST(timezone('UTC', order_ts) AS DATE) AS date_id
FROM sales_bv WHERE sales > 0 AND CAST(timezone('UTC', order_ts) AS DATE) BETWEEN DATE '2025-02-10' AND DATE '2025-02-16'
