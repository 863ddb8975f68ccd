-- Weights and intercepts rounded to 6 places.
WITH v AS (SELECT * FROM saved_models QUALIFY row_number() OVER (PARTITION BY model_path, saved_at) = 1),
cells AS (
  SELECT model_path, saved_at, coefficientMatrix AS m, CAST(r AS INTEGER) AS r, CAST(j AS INTEGER) AS j
  FROM v, range(0, greatest(coefficientMatrix.numRows, 0)) AS rr(r), range(0, greatest(numFeatures, 0)) AS jj(j)
),
weights AS (
  SELECT model_path, saved_at, r AS class_index, j + 1 AS position,
    CASE WHEN m.type = 1 THEN
       CASE WHEN m.isTransposed THEN m."values"[r * m.numCols + j + 1] ELSE m."values"[j * m.numRows + r + 1] END
     ELSE coalesce((
       SELECT sum(m."values"[k + 1]) FROM range(0, len(m."values")) AS t(k)
       WHERE k >= m.colPtrs[(CASE WHEN m.isTransposed THEN r ELSE j END) + 1]
         AND k < m.colPtrs[(CASE WHEN m.isTransposed THEN r ELSE j END) + 2]
         AND m.rowIndices[k + 1] = (CASE WHEN m.isTransposed THEN j ELSE r END)), 0.0) END AS weight
  FROM cells
),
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
SELECT w.model_path, w.saved_at, w.class_index, CAST(w.position AS INTEGER) AS position,
  round(w.weight, 6) AS weight, round(i.intercept, 6) AS intercept
FROM weights w JOIN intercepts i USING (model_path, saved_at, class_index)
