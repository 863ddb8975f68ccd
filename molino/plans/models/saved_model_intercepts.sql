-- The intercept of every class of every version.
WITH v AS (SELECT * FROM saved_models QUALIFY row_number() OVER (PARTITION BY model_path, saved_at) = 1),
icells AS (
  SELECT model_path, saved_at, interceptVector AS iv, CAST(r AS INTEGER) AS r
  FROM v, range(0, greatest(coefficientMatrix.numRows, 0)) AS rr(r)
),
intercepts AS (
  SELECT model_path, saved_at, r AS class_index,
    CASE WHEN iv.type = 1 THEN iv."values"[r + 1]
         ELSE coalesce(iv."values"[list_position(iv.indices, r)], 0.0) END AS intercept
  FROM icells
)
SELECT model_path, saved_at, class_index, intercept FROM intercepts
