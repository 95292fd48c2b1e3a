WITH lines AS (
  SELECT order_id, sku_id, order_ts, sales FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id, sku_id
      ORDER BY insert_timestamp_utc DESC, sales DESC NULLS LAST, order_ts DESC NULLS LAST) AS rn
    FROM sales_bv) WHERE rn = 1
), decided AS (
  SELECT order_id, sku_id, op, order_ts, sales FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, sku_id ORDER BY change_seq DESC) AS rn
    FROM sales_changes) WHERE rn = 1
), final AS (
  SELECT sku_id, order_ts, sales FROM decided WHERE op <> 'D'
  UNION ALL
  SELECT sku_id, order_ts, sales FROM lines l
  WHERE NOT EXISTS (SELECT 1 FROM decided c WHERE c.order_id = l.order_id AND c.sku_id = l.sku_id)
), kept AS (
  SELECT sku_id, price, valid_from FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sku_id, valid_from ORDER BY insert_timestamp_utc DESC, event_id DESC) AS rn
    FROM price_events) WHERE rn = 1
), priced AS (
  SELECT f.sku_id, CAST(timezone('UTC', f.order_ts) AS DATE) AS date_id, f.sales, k.price
  FROM (SELECT * FROM final WHERE sku_id IS NOT NULL AND order_ts IS NOT NULL AND sales > 0) f
  ASOF LEFT JOIN kept k ON k.sku_id = f.sku_id AND k.valid_from <= f.order_ts
), sums AS (
  SELECT sku_id, date_id, sum(sales) AS units, sum(price * sales) AS revenue, sum(sales) FILTER (price IS NULL) AS unpriced
  FROM priced GROUP BY 1, 2
), days AS (
  SELECT CAST(d AS DATE) AS date_id FROM range(DATE '2025-03-01', DATE '2025-04-01', INTERVAL 1 DAY) t(d)
)
SELECT p.sku_id, d.date_id, CAST(coalesce(s.units, 0) AS BIGINT) AS sales, coalesce(s.revenue, 0.0) AS revenue,
  CAST(coalesce(s.unpriced, 0) AS BIGINT) AS unpriced_sales
FROM (SELECT DISTINCT sku_id FROM product_bv) p CROSS JOIN days d
LEFT JOIN sums s ON s.sku_id = p.sku_id AND s.date_id = d.date_id
