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
), kept AS (
  SELECT sku_id, price, valid_from FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sku_id, valid_from ORDER BY insert_timestamp_utc DESC, event_id DESC) AS rn
    FROM price_events) WHERE rn = 1
), vp AS (
  SELECT g.sku_id, g.date_id, (
    SELECT k.price FROM kept k
    WHERE k.sku_id = g.sku_id AND k.valid_from <= timezone('UTC', CAST(g.date_id AS TIMESTAMP))
    ORDER BY k.valid_from DESC LIMIT 1) AS valid_price
  FROM fact g
)
SELECT * FROM (
  SELECT f.sku_id, f.date_id, f.sales, f.price AS static_price, v.valid_price,
    f.price * f.sales AS static_revenue, v.valid_price * f.sales AS valid_revenue
  FROM fact f JOIN vp v ON v.sku_id = f.sku_id AND v.date_id = f.date_id)
WHERE static_revenue IS DISTINCT FROM valid_revenue
