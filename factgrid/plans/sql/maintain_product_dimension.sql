WITH loads AS (
  SELECT sku_id, sku_description, price, insert_timestamp_utc AS valid_from FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sku_id, insert_timestamp_utc ORDER BY price DESC NULLS LAST, sku_description DESC NULLS LAST) AS rn
    FROM product_bv) WHERE rn = 1
), compared AS (
  SELECT *, lag({'d': sku_description, 'p': price}) OVER w AS before, row_number() OVER w AS n
  FROM loads WINDOW w AS (PARTITION BY sku_id ORDER BY valid_from)
), starts AS (
  SELECT * FROM compared
  WHERE n = 1 OR sku_description IS DISTINCT FROM before.d OR price IS DISTINCT FROM before.p
)
SELECT sku_id, sku_description, price, valid_from,
  lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY sku_id ORDER BY valid_from)
