WITH days AS (
  SELECT DATE '1997-01-01' + CAST(i AS INT) AS date_id FROM range(31) t(i)
), units AS (
  SELECT l_partkey, CAST(l_shipdate AS DATE) AS date_id,
         CAST(sum(CAST(trunc(l_quantity) AS BIGINT)) AS BIGINT) AS n
  FROM lineitem WHERE trunc(l_quantity) > 0 GROUP BY 1, 2
)
SELECT CAST(p.p_partkey AS VARCHAR) AS sku_id, d.date_id, p.p_retailprice AS price,
       coalesce(u.n, 0) AS sales, p.p_retailprice * coalesce(u.n, 0) AS revenue
FROM part p CROSS JOIN days d
LEFT JOIN units u ON u.l_partkey = p.p_partkey AND u.date_id = d.date_id
