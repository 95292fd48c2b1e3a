WITH products AS (
  SELECT sku_id, price FROM (
    SELECT sku_id, price, row_number() OVER (
      PARTITION BY sku_id ORDER BY insert_timestamp_utc DESC, price DESC NULLS LAST) AS rn
    FROM product_bv) WHERE rn = 1
), days AS (
  SELECT CAST(d AS DATE) AS date_id FROM range(DATE '2025-03-01', DATE '2025-03-07' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
)
SELECT p.sku_id, d.date_id, p.price FROM products p CROSS JOIN days d
