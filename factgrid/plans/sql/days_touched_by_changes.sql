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
), touched AS (
  SELECT DISTINCT c.order_id, c.sku_id, d AS date_id FROM decided c
  LEFT JOIN lines l ON l.order_id = c.order_id AND l.sku_id = c.sku_id,
  LATERAL (SELECT unnest([CAST(timezone('UTC', l.order_ts) AS DATE), CASE WHEN c.op <> 'D' THEN CAST(timezone('UTC', c.order_ts) AS DATE) END]) AS d)
  WHERE d IS NOT NULL
)
SELECT date_id, count(*) AS keys FROM touched GROUP BY 1
