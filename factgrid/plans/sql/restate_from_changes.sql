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
), decided2 AS (
  SELECT order_id, sku_id, op, order_ts, sales FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, sku_id ORDER BY change_seq DESC) AS rn
    FROM sales_changes) WHERE rn = 1
), products AS (
  SELECT sku_id, price FROM (
    SELECT sku_id, price, row_number() OVER (
      PARTITION BY sku_id ORDER BY insert_timestamp_utc DESC, price DESC NULLS LAST) AS rn
    FROM product_bv) WHERE rn = 1
),
touched AS (
  SELECT DISTINCT d AS date_id FROM decided c
  LEFT JOIN lines l ON l.order_id = c.order_id AND l.sku_id = c.sku_id,
  LATERAL (SELECT unnest([CAST(timezone('UTC', l.order_ts) AS DATE), CASE WHEN c.op <> 'D' THEN CAST(timezone('UTC', c.order_ts) AS DATE) END]) AS d)
  WHERE d BETWEEN DATE '2025-01-01' AND DATE '2025-04-30'
), units AS (
  SELECT sku_id, CAST(timezone('UTC', order_ts) AS DATE) AS date_id, CAST(sum(sales) AS BIGINT) AS n FROM applied
  WHERE (op IS NULL OR op <> 'D') AND sku_id IS NOT NULL AND order_ts IS NOT NULL AND sales > 0 GROUP BY 1, 2)
SELECT p.sku_id, t.date_id, p.price, coalesce(u.n, 0) AS sales, p.price * coalesce(u.n, 0) AS revenue
FROM products p CROSS JOIN touched t LEFT JOIN units u ON u.sku_id = p.sku_id AND u.date_id = t.date_id
