WITH days AS (
  SELECT CAST(d AS DATE) AS date_id FROM range(DATE '2025-01-01', DATE '2025-04-30' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), units AS (
  SELECT sku_id, CAST(timezone('UTC', order_ts) AS DATE) AS date_id, CAST(sum(sales) AS BIGINT) AS n
  FROM sales_bv
  WHERE sku_id IS NOT NULL AND order_ts IS NOT NULL AND sales > 0
  GROUP BY 1, 2
), grid AS (
  SELECT s.sku_id, coalesce(u.n, 0) AS n,
    row_number() OVER (PARTITION BY s.sku_id ORDER BY coalesce(u.n, 0)) AS r
  FROM (SELECT DISTINCT sku_id FROM product_bv) s CROSS JOIN days d
  LEFT JOIN units u ON u.sku_id = s.sku_id AND u.date_id = d.date_id)
SELECT sku_id, CAST(max(n) FILTER (WHERE r = 60) AS BIGINT) AS p50, CAST(max(n) FILTER (WHERE r = 108) AS BIGINT) AS p90
FROM grid GROUP BY 1
