WITH kept AS (
  SELECT sku_id, price, valid_from FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sku_id, valid_from ORDER BY insert_timestamp_utc DESC, event_id DESC) AS rn
    FROM price_events) WHERE rn = 1
)
SELECT sku_id, price, valid_from, lead(valid_from) OVER (PARTITION BY sku_id ORDER BY valid_from) AS valid_to FROM kept
