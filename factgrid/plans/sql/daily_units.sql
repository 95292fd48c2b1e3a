SELECT sku_id, CAST(timezone('UTC', order_ts) AS DATE) AS date_id, CAST(sum(sales) AS BIGINT) AS sales
FROM sales_bv WHERE order_ts IS NOT NULL AND sales > 0 GROUP BY 1, 2
