WITH lines AS (
  SELECT sku_id, order_id, sales, order_ts, insert_timestamp_utc FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id, sku_id
      ORDER BY insert_timestamp_utc DESC NULLS LAST, sales DESC NULLS LAST, order_ts DESC NULLS LAST) AS rn
    FROM sales_bv) WHERE rn = 1
), decided AS (
  SELECT order_id, sku_id, op, order_ts, sales FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, sku_id ORDER BY change_seq DESC) AS rn
    FROM sales_changes) WHERE rn = 1
), applied AS (
  SELECT coalesce(l.order_id, c.order_id) AS order_id, coalesce(l.sku_id, c.sku_id) AS sku_id,
    CASE WHEN c.op IS NOT NULL THEN c.order_ts ELSE l.order_ts END AS order_ts,
    CASE WHEN c.op IS NOT NULL THEN c.sales ELSE l.sales END AS sales,
    CASE WHEN c.op IS NOT NULL THEN 'change' ELSE 'snapshot' END AS source, c.op
  FROM lines l FULL OUTER JOIN decided c ON c.order_id = l.order_id AND c.sku_id = l.sku_id
)
SELECT order_id, sku_id, order_ts, sales, source FROM applied WHERE op IS NULL OR op <> 'D'
