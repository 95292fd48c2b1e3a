WITH s AS (SELECT *, CAST(timezone('UTC', order_ts) AS DATE) AS date_id FROM sales_bv WHERE order_ts IS NOT NULL),
lines AS (
  SELECT sku_id, order_id, sales, order_ts, insert_timestamp_utc FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id, sku_id
      ORDER BY insert_timestamp_utc DESC NULLS LAST, sales DESC NULLS LAST, order_ts DESC NULLS LAST) AS rn
    FROM sales_bv) WHERE rn = 1
), lu AS (
  SELECT CAST(timezone('UTC', order_ts) AS DATE) AS date_id, sum(sales) AS u FROM lines WHERE order_ts IS NOT NULL AND sales > 0 GROUP BY 1
), d AS (
  SELECT date_id, count(*) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT sku_id, order_id, sales, order_ts, insert_timestamp_utc FROM s s2 WHERE s2.date_id = s.date_id)) AS distinct_rows,
    count(DISTINCT (order_id, sku_id)) AS lines,
    CAST(coalesce(sum(sales) FILTER (WHERE sales > 0), 0) AS BIGINT) AS units_all
  FROM s GROUP BY 1)
SELECT d.date_id, d.rows, d.distinct_rows, d.lines, d.units_all, CAST(coalesce(lu.u, 0) AS BIGINT) AS units_latest
FROM d LEFT JOIN lu ON lu.date_id = d.date_id
