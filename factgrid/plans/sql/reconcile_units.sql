WITH products AS (
  SELECT sku_id, price FROM (
    SELECT sku_id, price, row_number() OVER (
      PARTITION BY sku_id ORDER BY insert_timestamp_utc DESC, price DESC NULLS LAST) AS rn
    FROM product_bv) WHERE rn = 1
), days AS (
  SELECT CAST(d AS DATE) AS date_id FROM range(DATE '2025-03-01', DATE '2025-03-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), units AS (
  SELECT sku_id, CAST(timezone('UTC', order_ts) AS DATE) AS date_id, CAST(sum(sales) AS BIGINT) AS n
  FROM sales_bv
  WHERE sku_id IS NOT NULL AND order_ts IS NOT NULL AND sales > 0
  GROUP BY 1, 2
), fact AS (
  SELECT p.sku_id, d.date_id, p.price, coalesce(u.n, 0) AS sales, p.price * coalesce(u.n, 0) AS revenue
  FROM products p CROSS JOIN days d
  LEFT JOIN units u ON u.sku_id = p.sku_id AND u.date_id = d.date_id
), src AS (
  SELECT CAST(timezone('UTC', order_ts) AS DATE) AS date_id, sum(sales) AS source_units,
    coalesce(sum(sales) FILTER (WHERE sku_id IS NULL OR sku_id NOT IN (SELECT sku_id FROM product_bv)), 0) AS unknown_sku_units
  FROM sales_bv WHERE sales > 0 AND order_ts IS NOT NULL GROUP BY 1
), f AS (SELECT date_id, sum(sales) AS fact_units FROM fact GROUP BY 1)
SELECT d.date_id, CAST(coalesce(f.fact_units, 0) AS BIGINT) AS fact_units,
  CAST(coalesce(src.source_units, 0) AS BIGINT) AS source_units,
  CAST(coalesce(src.unknown_sku_units, 0) AS BIGINT) AS unknown_sku_units,
  CAST(coalesce(src.source_units, 0) - coalesce(src.unknown_sku_units, 0) - coalesce(f.fact_units, 0) AS BIGINT) AS diff
FROM days d LEFT JOIN f ON f.date_id = d.date_id LEFT JOIN src ON src.date_id = d.date_id
