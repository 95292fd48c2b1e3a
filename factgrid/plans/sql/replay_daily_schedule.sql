WITH days AS (
  SELECT CAST(d AS DATE) AS date_id FROM range(DATE '2025-01-01', DATE '2025-04-30' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), runs AS (
  SELECT date_id, timezone('UTC', CAST(date_id AS TIMESTAMP)) + INTERVAL 26 HOUR AS r FROM days
), prod AS (
  SELECT d.date_id, p.sku_id, p.price FROM runs d, LATERAL (
    SELECT sku_id, price FROM (
      SELECT sku_id, price, row_number() OVER (PARTITION BY sku_id ORDER BY insert_timestamp_utc DESC, price DESC NULLS LAST) AS rn
      FROM product_bv WHERE insert_timestamp_utc < d.r) WHERE rn = 1) p
), units AS (
  SELECT s.sku_id, d.date_id, CAST(sum(s.sales) AS BIGINT) AS n FROM sales_bv s JOIN runs d ON CAST(timezone('UTC', s.order_ts) AS DATE) = d.date_id
  WHERE s.sku_id IS NOT NULL AND s.sales > 0 AND s.insert_timestamp_utc < d.r GROUP BY 1, 2)
SELECT p.sku_id, p.date_id, p.price, coalesce(u.n, 0) AS sales, p.price * coalesce(u.n, 0) AS revenue
FROM prod p LEFT JOIN units u ON u.sku_id = p.sku_id AND u.date_id = p.date_id
