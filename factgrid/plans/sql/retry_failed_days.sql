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
), r AS (
  SELECT process_date AS date_id, arg_max(status, (started_at, run_id)) AS last_status,
    count(*) FILTER (WHERE status = 'success') AS successes
  FROM load_runs GROUP BY 1)
SELECT r.date_id, r.last_status, (SELECT count(*) FROM products) AS rows_written,
  CAST(coalesce((SELECT sum(u.n) FROM units u WHERE u.date_id = r.date_id AND u.sku_id IN (SELECT sku_id FROM products)), 0) AS BIGINT) AS units
FROM r WHERE r.last_status IN ('failed', 'running') AND r.successes = 0
