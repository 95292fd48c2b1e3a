WITH kept AS (
  SELECT sku_id, price, valid_from FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sku_id, valid_from ORDER BY insert_timestamp_utc DESC, event_id DESC) AS rn
    FROM price_events) WHERE rn = 1
), days AS (
  SELECT CAST(d AS DATE) AS date_id FROM range(DATE '2025-02-28', DATE '2025-03-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), g AS (
  SELECT s.sku_id, d.date_id, (
    SELECT k.price FROM kept k
    WHERE k.sku_id = s.sku_id AND k.valid_from <= timezone('UTC', CAST(d.date_id AS TIMESTAMP))
    ORDER BY k.valid_from DESC LIMIT 1) AS p
  FROM (SELECT DISTINCT sku_id FROM product_bv) s CROSS JOIN days d
), h AS (SELECT sku_id, date_id, lag(p) OVER (PARTITION BY sku_id ORDER BY date_id) AS old_price, p AS new_price FROM g)
SELECT * FROM h WHERE date_id >= DATE '2025-03-01' AND old_price IS DISTINCT FROM new_price
