WITH published AS (
  SELECT process_date AS date_id, max(started_at) AS run_at FROM load_runs WHERE status = 'success' GROUP BY 1
), units AS (
  SELECT s.sku_id, p.date_id, p.run_at, sum(s.sales) AS now, coalesce(sum(s.sales) FILTER (s.insert_timestamp_utc <= p.run_at), 0) AS before
  FROM sales_bv s JOIN published p ON CAST(timezone('UTC', s.order_ts) AS DATE) = p.date_id
  WHERE s.sales > 0 GROUP BY ALL
), priced AS (
  SELECT u.*, (
      SELECT {'p': l.price} FROM product_bv l WHERE l.sku_id = u.sku_id
      ORDER BY l.insert_timestamp_utc DESC, l.price DESC NULLS LAST LIMIT 1) AS load_now, (
      SELECT {'p': l.price} FROM product_bv l WHERE l.sku_id = u.sku_id AND l.insert_timestamp_utc <= u.run_at
      ORDER BY l.insert_timestamp_utc DESC, l.price DESC NULLS LAST LIMIT 1) AS load_then
  FROM units u WHERE u.sku_id IN (SELECT sku_id FROM product_bv)
), parts AS (
  SELECT *, coalesce(load_now.p, 0) AS price_now, coalesce(load_then.p, 0) AS price_then, load_then IS NULL AS new FROM priced
)
SELECT d.date_id,
  coalesce(sum(price_then * before), 0.0) AS published_revenue,
  coalesce(sum(price_then * (now - before)) FILTER (NOT new), 0.0) AS late_sales,
  coalesce(sum((price_now - price_then) * now) FILTER (NOT new), 0.0) AS price_changes,
  coalesce(sum(price_now * now) FILTER (new), 0.0) AS new_products,
  coalesce(sum(price_now * now), 0.0) AS restated_revenue
FROM published d LEFT JOIN parts p ON p.date_id = d.date_id GROUP BY 1
