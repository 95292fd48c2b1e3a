WITH products AS (
  SELECT sku_id, price FROM (
    SELECT sku_id, price, row_number() OVER (
      PARTITION BY sku_id ORDER BY insert_timestamp_utc DESC, price DESC NULLS LAST) AS rn
    FROM product_bv) WHERE rn = 1
), days AS (
  SELECT CAST(d AS DATE) AS date_id FROM range(DATE '2025-01-01', DATE '2025-04-30' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), units AS (
  SELECT sku_id, CAST(timezone('UTC', order_ts) AS DATE) AS date_id, CAST(sum(sales) AS BIGINT) AS n
  FROM sales_bv
  WHERE sku_id IS NOT NULL AND order_ts IS NOT NULL AND sales > 0
  GROUP BY 1, 2
), fact AS (
  SELECT p.sku_id, d.date_id, p.price, coalesce(u.n, 0) AS sales, p.price * coalesce(u.n, 0) AS revenue
  FROM products p CROSS JOIN days d
  LEFT JOIN units u ON u.sku_id = p.sku_id AND u.date_id = d.date_id
), published AS (
  SELECT process_date AS date_id, max(started_at) AS last_success_at
  FROM load_runs WHERE status = 'success' GROUP BY 1
), late AS (
  SELECT p.date_id, count(*) AS late_rows FROM sales_bv s JOIN published p ON CAST(timezone('UTC', s.order_ts) AS DATE) = p.date_id
  WHERE s.insert_timestamp_utc > p.last_success_at GROUP BY 1)
SELECT l.date_id, l.late_rows, CAST(sum(f.sales) AS BIGINT) AS units
FROM late l JOIN fact f ON f.date_id = l.date_id GROUP BY 1, 2
