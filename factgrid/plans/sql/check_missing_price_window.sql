WITH unpriced AS (
  SELECT sku_id FROM (
    SELECT sku_id, price, row_number() OVER (
      PARTITION BY sku_id ORDER BY insert_timestamp_utc DESC, price DESC NULLS LAST) AS rn
    FROM product_bv) WHERE rn = 1 AND price IS NULL
), days AS (
  SELECT CAST(d AS DATE) AS date_id FROM range(DATE '2025-01-01', DATE '2025-05-01', INTERVAL 1 DAY) t(d)
), hidden AS (
  SELECT sku_id, CAST(timezone('UTC', order_ts) AS DATE) AS date_id, sales FROM sales_bv
  WHERE sales > 0 AND sku_id IN (SELECT sku_id FROM unpriced)
)
SELECT d.date_id, count(DISTINCT h.sku_id) AS products_sold, CAST(coalesce(sum(h.sales), 0) AS BIGINT) AS units
FROM days d LEFT JOIN hidden h ON h.date_id = d.date_id GROUP BY 1
