WITH kept AS (
  SELECT sku_id, price, valid_from FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sku_id, valid_from ORDER BY insert_timestamp_utc DESC, event_id DESC) AS rn
    FROM price_events) WHERE rn = 1
), ranges AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY sku_id ORDER BY valid_from) AS valid_to FROM kept
), parts AS (
  SELECT *, greatest(valid_from, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS lo,
    least(coalesce(valid_to, TIMESTAMPTZ '2025-05-01 00:00:00+00'), TIMESTAMPTZ '2025-05-01 00:00:00+00') AS hi
  FROM ranges
), sums AS (
  SELECT p.sku_id, p.valid_from, p.price, p.lo, p.hi, CAST(coalesce(sum(s.sales), 0) AS BIGINT) AS units
  FROM parts p LEFT JOIN sales_bv s ON s.sku_id = p.sku_id AND s.order_ts >= p.lo AND s.order_ts < p.hi AND s.sales > 0
  WHERE p.lo < p.hi GROUP BY ALL
), rates AS (
  SELECT sku_id, valid_from, price, units, units / ((epoch_us(hi) - epoch_us(lo)) / 86400000000) AS units_per_day FROM sums
)
SELECT *, lag(price) OVER w AS previous_price, lag(units_per_day) OVER w AS previous_units_per_day
FROM rates WINDOW w AS (PARTITION BY sku_id ORDER BY valid_from)
