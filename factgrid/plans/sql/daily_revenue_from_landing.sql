WITH lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS rn FROM sales_landing) WHERE rn = 1
), checked AS (
  SELECT *,
    NOT coalesce(regexp_full_match(sku_id, '[0-9]+'), false) AS f_sku,
    (order_id IS NULL OR regexp_full_match(order_id, '\s*')) AS f_order,
    NOT coalesce(regexp_full_match(sales, '\s*-?[0-9]+\s*'), false) OR TRY_CAST(trim(sales) AS BIGINT) IS NULL AS f_sales,
    NOT coalesce(regexp_full_match(orderdate_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
      OR try_strptime(orderdate_utc, '%Y-%m-%d') IS NULL AS f_date,
    NOT coalesce(regexp_full_match(insert_timestamp_utc,
      '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(\+00:00)?'), false)
      OR try_strptime(substr(insert_timestamp_utc, 1, 19), '%Y-%m-%d %H:%M:%S') IS NULL AS f_ts
  FROM lines
), typed AS (
  SELECT source_file, line_no, sku_id, order_id, CAST(trim(sales) AS BIGINT) AS sales,
    CAST(CAST(orderdate_utc AS DATE) AS TIMESTAMP) AT TIME ZONE 'UTC' AS order_ts,
    CAST(regexp_replace(insert_timestamp_utc, '\+00:00$', '') AS TIMESTAMP) AT TIME ZONE 'UTC' AS insert_timestamp_utc
  FROM checked WHERE NOT (f_sku OR f_order OR f_sales OR f_date OR f_ts)
), products AS (
  SELECT sku_id, price FROM (
    SELECT sku_id, price, row_number() OVER (
      PARTITION BY sku_id ORDER BY insert_timestamp_utc DESC, price DESC NULLS LAST) AS rn
    FROM product_bv) WHERE rn = 1
), days AS (
  SELECT CAST(d AS DATE) AS date_id FROM range(DATE '2025-01-01', DATE '2025-04-30' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), units AS (
  SELECT sku_id, CAST(timezone('UTC', order_ts) AS DATE) AS date_id, CAST(sum(sales) AS BIGINT) AS n FROM typed WHERE sales > 0 GROUP BY 1, 2)
SELECT p.sku_id, d.date_id, p.price, coalesce(u.n, 0) AS sales, p.price * coalesce(u.n, 0) AS revenue
FROM products p CROSS JOIN days d LEFT JOIN units u ON u.sku_id = p.sku_id AND u.date_id = d.date_id
