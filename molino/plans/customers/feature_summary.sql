-- count, mean, sample stddev, min, max of each feature.
WITH ok AS (
  SELECT DISTINCT cliente_id, edad, saldo, comprara_producto, recorded_at FROM bank_customers
  WHERE edad IS NOT NULL AND saldo IS NOT NULL AND NOT isnan(saldo) AND comprara_producto IN (0, 1)
),
prepared AS (
  SELECT cliente_id, edad, saldo, comprara_producto AS label, recorded_at FROM ok
  QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY recorded_at DESC) = 1
)
SELECT 'edad' AS feature, CAST(count(edad) AS BIGINT) AS n, avg(CAST(edad AS DOUBLE)) AS mean,
  stddev_samp(CAST(edad AS DOUBLE)) AS stddev, CAST(min(edad) AS DOUBLE) AS min, CAST(max(edad) AS DOUBLE) AS max
FROM prepared
UNION ALL
SELECT 'saldo', CAST(count(saldo) AS BIGINT), avg(saldo), stddev_samp(saldo), min(saldo), max(saldo) FROM prepared
