-- Prepared customers per label and their share.
WITH ok AS (
  SELECT DISTINCT cliente_id, edad, saldo, comprara_producto, recorded_at FROM bank_customers
  WHERE edad IS NOT NULL AND saldo IS NOT NULL AND NOT isnan(saldo) AND comprara_producto IN (0, 1)
),
prepared AS (
  SELECT cliente_id, edad, saldo, comprara_producto AS label, recorded_at FROM ok
  QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY recorded_at DESC) = 1
),
labels(label) AS (VALUES (0), (1))
SELECT CAST(l.label AS INTEGER) AS label, CAST(count(p.cliente_id) AS BIGINT) AS n,
  count(p.cliente_id) / (SELECT count(*) FROM prepared) AS share
FROM labels l LEFT JOIN prepared p ON p.label = l.label GROUP BY l.label
