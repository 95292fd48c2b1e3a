WITH days AS (
  SELECT CAST(d AS DATE) AS date_id FROM range(DATE '2025-03-01', DATE '2025-03-07' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
)
SELECT s.sku_id, d.date_id FROM (SELECT DISTINCT sku_id FROM product_bv) s CROSS JOIN days d
