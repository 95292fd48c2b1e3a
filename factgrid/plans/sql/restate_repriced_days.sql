WITH published AS (
  SELECT process_date AS date_id, max(started_at) AS run_at FROM load_runs WHERE status = 'success' GROUP BY 1
), reached AS (
  SELECT e.sku_id, p.date_id, e.price, e.valid_from, e.insert_timestamp_utc, e.event_id, p.run_at
  FROM price_events e JOIN published p ON e.valid_from <= timezone('UTC', CAST(p.date_id AS TIMESTAMP))
), now AS (
  SELECT sku_id, date_id, price FROM reached
  QUALIFY row_number() OVER (PARTITION BY sku_id, date_id ORDER BY valid_from DESC, insert_timestamp_utc DESC, event_id DESC) = 1
), known AS (
  SELECT sku_id, date_id, price FROM reached WHERE insert_timestamp_utc <= run_at
  QUALIFY row_number() OVER (PARTITION BY sku_id, date_id ORDER BY valid_from DESC, insert_timestamp_utc DESC, event_id DESC) = 1
), units AS (
  SELECT sku_id, CAST(timezone('UTC', order_ts) AS DATE) AS date_id, CAST(sum(sales) AS BIGINT) AS n
  FROM sales_bv WHERE order_ts IS NOT NULL AND sales > 0 GROUP BY 1, 2
)
SELECT s.sku_id, p.date_id, k.price AS published_price, n.price AS restated_price,
  coalesce(u.n, 0) AS sales, n.price * coalesce(u.n, 0) AS revenue
FROM (SELECT DISTINCT sku_id FROM product_bv) s CROSS JOIN published p
LEFT JOIN now n ON n.sku_id = s.sku_id AND n.date_id = p.date_id
LEFT JOIN known k ON k.sku_id = s.sku_id AND k.date_id = p.date_id
LEFT JOIN units u ON u.sku_id = s.sku_id AND u.date_id = p.date_id
WHERE k.price IS DISTINCT FROM n.price
