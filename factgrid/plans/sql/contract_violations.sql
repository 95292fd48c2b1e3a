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
), blanks AS (
  SELECT *,
    sku_id IS NULL OR regexp_full_match(sku_id, '\s*') AS n_sku,
    order_id IS NULL OR regexp_full_match(order_id, '\s*') AS n_order,
    sales IS NULL OR regexp_full_match(sales, '\s*') AS n_sales,
    orderdate_utc IS NULL OR regexp_full_match(orderdate_utc, '\s*') AS n_date,
    insert_timestamp_utc IS NULL OR regexp_full_match(insert_timestamp_utc, '\s*') AS n_ts
  FROM checked)
SELECT * FROM (
  SELECT 'sku_id' AS "column", 'null' AS problem, count(*) FILTER (WHERE n_sku) AS rows FROM blanks UNION ALL
  SELECT 'sku_id', 'bad_type', count(*) FILTER (WHERE NOT n_sku AND f_sku) FROM blanks UNION ALL
  SELECT 'order_id', 'null', count(*) FILTER (WHERE n_order) FROM blanks UNION ALL
  SELECT 'order_id', 'bad_type', count(*) FILTER (WHERE NOT n_order AND f_order) FROM blanks UNION ALL
  SELECT 'sales', 'null', count(*) FILTER (WHERE n_sales) FROM blanks UNION ALL
  SELECT 'sales', 'bad_type', count(*) FILTER (WHERE NOT n_sales AND f_sales) FROM blanks UNION ALL
  SELECT 'orderdate_utc', 'null', count(*) FILTER (WHERE n_date) FROM blanks UNION ALL
  SELECT 'orderdate_utc', 'bad_type', count(*) FILTER (WHERE NOT n_date AND f_date) FROM blanks UNION ALL
  SELECT 'insert_timestamp_utc', 'null', count(*) FILTER (WHERE n_ts) FROM blanks UNION ALL
  SELECT 'insert_timestamp_utc', 'bad_type', count(*) FILTER (WHERE NOT n_ts AND f_ts) FROM blanks)
