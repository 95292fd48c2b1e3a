WITH products AS (
  SELECT sku_id, price FROM (
    SELECT sku_id, price, row_number() OVER (
      PARTITION BY sku_id ORDER BY insert_timestamp_utc DESC, price DESC NULLS LAST) AS rn
    FROM product_bv) WHERE rn = 1
), days AS (
  SELECT CAST(d AS DATE) AS date_id FROM range(DATE '2025-03-01', DATE '2025-03-07' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), early AS (
  SELECT sku_id, CAST(timezone('UTC', order_ts) AS DATE) AS date_id, CAST(sum(sales) AS BIGINT) AS n FROM sales_bv
  WHERE sku_id IS NOT NULL AND order_ts IS NOT NULL AND sales > 0
    AND insert_timestamp_utc < TIMESTAMPTZ '2025-03-05 00:00:00+00' GROUP BY 1, 2
), alll AS (
  SELECT sku_id, CAST(timezone('UTC', order_ts) AS DATE) AS date_id, CAST(sum(sales) AS BIGINT) AS n FROM sales_bv
  WHERE sku_id IS NOT NULL AND order_ts IS NOT NULL AND sales > 0 GROUP BY 1, 2
)
SELECT p.sku_id, d.date_id, p.price, coalesce(CASE WHEN d.date_id IN (DATE '2025-03-03', DATE '2025-03-04') THEN a.n ELSE e.n END, 0) AS sales,
  p.price * coalesce(CASE WHEN d.date_id IN (DATE '2025-03-03', DATE '2025-03-04') THEN a.n ELSE e.n END, 0) AS revenue
FROM products p CROSS JOIN days d
LEFT JOIN early e ON e.sku_id = p.sku_id AND e.date_id = d.date_id
LEFT JOIN alll a ON a.sku_id = p.sku_id AND a.date_id = d.date_id
