WITH bought AS (SELECT DISTINCT order_id, sku_id FROM sales_bv WHERE sku_id IS NOT NULL AND sales > 0),
sold AS (SELECT sku_id, count(*) AS n FROM bought GROUP BY 1),
pairs AS (
  SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS orders
  FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.sku_id < b.sku_id GROUP BY 1, 2)
SELECT p.*, a.n AS orders_a, b.n AS orders_b, p.orders * (SELECT count(DISTINCT order_id) FROM bought) / (a.n * b.n) AS lift
FROM pairs p JOIN sold a ON a.sku_id = p.sku_a JOIN sold b ON b.sku_id = p.sku_b
