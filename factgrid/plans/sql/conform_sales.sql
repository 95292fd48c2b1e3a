SELECT sku_id, order_ts, sales FROM sales_bv WHERE sales > 0
