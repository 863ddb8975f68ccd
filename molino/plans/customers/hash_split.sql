-- Train or test per prepared customer by md5 of '42:<id>'.
WITH ok AS (
  SELECT DISTINCT cliente_id, edad, saldo, comprara_producto, recorded_at FROM bank_customers
  WHERE edad IS NOT NULL AND saldo IS NOT NULL AND NOT isnan(saldo) AND comprara_producto IN (0, 1)
),
prepared AS (
  SELECT cliente_id, edad, saldo, comprara_producto AS label, recorded_at FROM ok
  QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY recorded_at DESC) = 1
)
SELECT cliente_id, CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(cliente_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 70 THEN 'train' ELSE 'test' END AS split FROM prepared
