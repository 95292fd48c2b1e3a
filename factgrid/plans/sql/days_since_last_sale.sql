WITH days AS (
  SELECT CAST(d AS DATE) AS date_id FROM range(DATE '2025-04-01', DATE '2025-04-30' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), units AS (
  SELECT sku_id, CAST(timezone('UTC', order_ts) AS DATE) AS date_id, CAST(sum(sales) AS BIGINT) AS n
  FROM sales_bv
  WHERE sku_id IS NOT NULL AND order_ts IS NOT NULL AND sales > 0
  GROUP BY 1, 2
)
SELECT s.sku_id, d.date_id, CAST(d.date_id - (
  SELECT max(u.date_id) FROM units u
  WHERE u.sku_id = s.sku_id AND u.date_id <= d.date_id AND u.date_id >= DATE '2025-01-01') AS INTEGER) AS days_since_sale
FROM (SELECT DISTINCT sku_id FROM product_bv) s CROSS JOIN days d
