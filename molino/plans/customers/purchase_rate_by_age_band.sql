-- Customers, buyers, rate and mean balance per ten-year age band.
WITH ok AS (
  SELECT DISTINCT cliente_id, edad, saldo, comprara_producto, recorded_at FROM bank_customers
  WHERE edad IS NOT NULL AND saldo IS NOT NULL AND NOT isnan(saldo) AND comprara_producto IN (0, 1)
),
prepared AS (
  SELECT cliente_id, edad, saldo, comprara_producto AS label, recorded_at FROM ok
  QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY recorded_at DESC) = 1
)
SELECT CAST(floor(edad / 10.0) * 10 AS INTEGER) AS band, CAST(count(*) AS BIGINT) AS n,
  CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS n_bought,
  count(*) FILTER (WHERE label = 1) / count(*) AS rate, avg(saldo) AS mean_saldo
FROM prepared GROUP BY 1
