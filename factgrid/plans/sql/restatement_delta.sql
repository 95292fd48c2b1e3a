WITH published AS (
  SELECT process_date AS date_id, max(started_at) AS last_success_at
  FROM load_runs WHERE status = 'success' GROUP BY 1
), c AS (
  SELECT s.sku_id, p.date_id,
    sum(s.sales) FILTER (WHERE s.insert_timestamp_utc <= p.last_success_at) AS pub, sum(s.sales) AS res
  FROM sales_bv s JOIN published p ON CAST(timezone('UTC', s.order_ts) AS DATE) = p.date_id
  WHERE s.sku_id IS NOT NULL AND s.sales > 0 AND s.sku_id IN (SELECT sku_id FROM product_bv)
  GROUP BY 1, 2)
SELECT sku_id, date_id, CAST(coalesce(pub, 0) AS BIGINT) AS published_sales, CAST(res AS BIGINT) AS restated_sales,
  CAST(res - coalesce(pub, 0) AS BIGINT) AS delta
FROM c WHERE coalesce(pub, 0) <> res
