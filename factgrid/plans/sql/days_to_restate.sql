WITH published AS (
  SELECT process_date AS date_id, max(started_at) AS last_success_at
  FROM load_runs WHERE status = 'success' GROUP BY 1
)
SELECT p.date_id, p.last_success_at, count(*) AS late_rows,
  CAST(coalesce(sum(s.sales) FILTER (WHERE s.sku_id IS NOT NULL AND s.sales > 0), 0) AS BIGINT) AS late_units
FROM sales_bv s JOIN published p ON CAST(timezone('UTC', s.order_ts) AS DATE) = p.date_id
WHERE s.insert_timestamp_utc > p.last_success_at GROUP BY 1, 2
