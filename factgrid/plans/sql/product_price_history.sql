WITH loads AS (
  SELECT sku_id, insert_timestamp_utc AS valid_from, max(price) AS price FROM product_bv GROUP BY 1, 2)
SELECT sku_id, price, valid_from, lead(valid_from) OVER (PARTITION BY sku_id ORDER BY valid_from) AS valid_to FROM loads
