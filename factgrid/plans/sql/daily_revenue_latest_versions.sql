WITH products AS (
  SELECT sku_id, price FROM (
    SELECT sku_id, price, row_number() OVER (
      PARTITION BY sku_id ORDER BY insert_timestamp_utc DESC, price DESC NULLS LAST) AS rn
    FROM product_bv) WHERE rn = 1
), days AS (
  SELECT CAST(d AS DATE) AS date_id FROM range(DATE '2025-03-01', DATE '2025-03-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), lines AS (
  SELECT sku_id, order_id, sales, order_ts, insert_timestamp_utc FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id, sku_id
      ORDER BY insert_timestamp_utc DESC NULLS LAST, sales DESC NULLS LAST, order_ts DESC NULLS LAST) AS rn
    FROM sales_bv) WHERE rn = 1
), units AS (
  SELECT sku_id, CAST(timezone('UTC', order_ts) AS DATE) AS date_id, CAST(sum(sales) AS BIGINT) AS n
  FROM lines WHERE sku_id IS NOT NULL AND order_ts IS NOT NULL AND sales > 0 GROUP BY 1, 2
)
SELECT p.sku_id, d.date_id, p.price, coalesce(u.n, 0) AS sales, p.price * coalesce(u.n, 0) AS revenue
FROM products p CROSS JOIN days d LEFT JOIN units u ON u.sku_id = p.sku_id AND u.date_id = d.date_id
