WITH cells AS (
  SELECT 'sku_id' AS "column", sku_id AS v FROM sales_landing UNION ALL
  SELECT 'order_id', order_id FROM sales_landing UNION ALL
  SELECT 'sales', sales FROM sales_landing UNION ALL
  SELECT 'orderdate_utc', orderdate_utc FROM sales_landing UNION ALL
  SELECT 'insert_timestamp_utc', insert_timestamp_utc FROM sales_landing)
SELECT "column", kind, count(*) AS "values" FROM (
  SELECT "column", CASE
    WHEN regexp_full_match(v, '-?[0-9]+') THEN 'bigint'
    WHEN regexp_full_match(v, '-?[0-9]+\.[0-9]+') THEN 'double'
    WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(v, '%Y-%m-%d') IS NOT NULL THEN 'date'
    WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(\+00:00)?')
      AND try_strptime(substr(v, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'timestamp'
    ELSE 'text' END AS kind
  FROM cells WHERE v IS NOT NULL) GROUP BY 1, 2
