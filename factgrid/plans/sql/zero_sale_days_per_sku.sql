WITH days AS (
  SELECT CAST(d AS DATE) AS date_id FROM range(DATE '2025-03-01', DATE '2025-03-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), units AS (
  SELECT sku_id, CAST(timezone('UTC', order_ts) AS DATE) AS date_id, CAST(sum(sales) AS BIGINT) AS n
  FROM sales_bv
  WHERE sku_id IS NOT NULL AND order_ts IS NOT NULL AND sales > 0
  GROUP BY 1, 2
), grid AS (
  SELECT s.sku_id, d.date_id, coalesce(u.n, 0) AS n
  FROM (SELECT DISTINCT sku_id FROM product_bv) s CROSS JOIN days d
  LEFT JOIN units u ON u.sku_id = s.sku_id AND u.date_id = d.date_id
), runs AS (
  SELECT sku_id, n, date_id - CAST(row_number() OVER (PARTITION BY sku_id, n > 0 ORDER BY date_id) AS INTEGER) AS grp
  FROM grid
)
SELECT g.sku_id, CAST(g.sale_days AS INTEGER) AS sale_days, CAST(31 - g.sale_days AS INTEGER) AS zero_days,
  CAST(coalesce(r.longest, 0) AS INTEGER) AS longest_zero_run
FROM (SELECT sku_id, count(*) FILTER (WHERE n > 0) AS sale_days FROM grid GROUP BY 1) g
LEFT JOIN (SELECT sku_id, max(c) AS longest FROM (
  SELECT sku_id, grp, count(*) AS c FROM runs WHERE n = 0 GROUP BY 1, 2) GROUP BY 1) r ON r.sku_id = g.sku_id
