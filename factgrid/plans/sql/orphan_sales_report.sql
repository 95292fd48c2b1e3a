WITH tagged AS (
  SELECT CAST(timezone('UTC', order_ts) AS DATE) AS date_id, coalesce(sales, 0) AS u,
    CASE WHEN sales IS NULL THEN 'null_units' WHEN sales <= 0 THEN 'non_positive_units'
         WHEN order_ts IS NULL THEN 'null_order_ts' WHEN sku_id IS NULL THEN 'null_sku'
         WHEN sku_id NOT IN (SELECT sku_id FROM product_bv) THEN 'unknown_sku' END AS reason
  FROM sales_bv)
SELECT date_id, reason, count(*) AS rows, CAST(sum(u) AS BIGINT) AS units FROM tagged WHERE reason IS NOT NULL GROUP BY 1, 2
