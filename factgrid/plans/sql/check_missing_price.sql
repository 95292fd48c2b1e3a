WITH products AS (
  SELECT sku_id, price FROM (
    SELECT sku_id, price, row_number() OVER (
      PARTITION BY sku_id ORDER BY insert_timestamp_utc DESC, price DESC NULLS LAST) AS rn
    FROM product_bv) WHERE rn = 1
), units AS (
  SELECT sku_id, CAST(timezone('UTC', order_ts) AS DATE) AS date_id, CAST(sum(sales) AS BIGINT) AS n
  FROM sales_bv
  WHERE sku_id IS NOT NULL AND order_ts IS NOT NULL AND sales > 0
  GROUP BY 1, 2
)
SELECT p.sku_id, CAST(coalesce((SELECT sum(n) FROM units u WHERE u.sku_id = p.sku_id
  AND u.date_id BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'), 0) AS BIGINT) AS sales
FROM products p WHERE p.price IS NULL
