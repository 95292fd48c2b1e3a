WITH ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY order_id, sku_id
      ORDER BY insert_timestamp_utc ASC NULLS FIRST, sales ASC NULLS FIRST, order_ts ASC NULLS FIRST) AS rf,
    row_number() OVER (PARTITION BY order_id, sku_id
      ORDER BY insert_timestamp_utc DESC NULLS LAST, sales DESC NULLS LAST, order_ts DESC NULLS LAST) AS rl
  FROM sales_bv
), per_line AS (
  SELECT f.order_id, f.sku_id, f.insert_timestamp_utc AS fi, f.sales AS fs, f.order_ts AS ft,
    l.insert_timestamp_utc AS li, l.sales AS ls, l.order_ts AS lt
  FROM ranked f JOIN ranked l ON f.order_id = l.order_id AND f.sku_id IS NOT DISTINCT FROM l.sku_id
  WHERE f.rf = 1 AND l.rl = 1
)
SELECT CAST(timezone('UTC', lt) AS DATE) AS date_id, count(*) AS lines,
  count(*) FILTER (WHERE fi <> li) AS reloaded_lines,
  count(*) FILTER (WHERE fs IS DISTINCT FROM ls) AS unit_changes,
  count(*) FILTER (WHERE CAST(timezone('UTC', ft) AS DATE) IS DISTINCT FROM CAST(timezone('UTC', lt) AS DATE)) AS day_moves,
  CAST(sum(CASE WHEN fs > 0 THEN fs ELSE 0 END) AS BIGINT) AS units_first,
  CAST(sum(CASE WHEN ls > 0 THEN ls ELSE 0 END) AS BIGINT) AS units_latest
FROM per_line WHERE lt IS NOT NULL GROUP BY 1
