SELECT sku_id, CAST(units AS DOUBLE) AS units FROM (
  SELECT sku_id, sum(sales) AS units FROM sales_bv
  WHERE sku_id IS NOT NULL AND order_ts IS NOT NULL AND sales > 0 GROUP BY 1
  ORDER BY units DESC, sku_id ASC LIMIT 20)
