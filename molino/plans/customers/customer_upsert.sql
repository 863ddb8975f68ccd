-- Latest usable record of each customer.
WITH ok AS (
  SELECT DISTINCT cliente_id, edad, saldo, comprara_producto, recorded_at FROM bank_customers
  WHERE edad IS NOT NULL AND saldo IS NOT NULL AND NOT isnan(saldo) AND comprara_producto IN (0, 1)
),
prepared AS (
  SELECT cliente_id, edad, saldo, comprara_producto AS label, recorded_at FROM ok
  QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY recorded_at DESC) = 1
)
SELECT cliente_id, edad, saldo, CAST(label AS INTEGER) AS comprara_producto, recorded_at FROM prepared
