-- Unusable records with the first reason.
WITH r AS (SELECT DISTINCT cliente_id, edad, saldo, comprara_producto, recorded_at FROM bank_customers),
t AS (
  SELECT cliente_id, recorded_at,
    CASE WHEN edad IS NULL THEN 'edad_null'
         WHEN saldo IS NULL THEN 'saldo_null'
         WHEN isnan(saldo) THEN 'saldo_nan'
         WHEN comprara_producto IS NULL THEN 'label_null'
         WHEN comprara_producto NOT IN (0, 1) THEN 'label_invalid' END AS reason
  FROM r)
SELECT cliente_id, recorded_at, reason FROM t WHERE reason IS NOT NULL
