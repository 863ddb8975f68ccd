-- Whether stored arrays fit the stated shape.
WITH v AS (SELECT * FROM saved_models QUALIFY row_number() OVER (PARTITION BY model_path, saved_at) = 1),
c AS (
  SELECT model_path, saved_at, coefficientMatrix AS m, numFeatures, numClasses, isMultinomial,
    CASE WHEN coefficientMatrix.isTransposed THEN coefficientMatrix.numRows ELSE coefficientMatrix.numCols END AS n_outer,
    CASE WHEN coefficientMatrix.isTransposed THEN coefficientMatrix.numCols ELSE coefficientMatrix.numRows END AS n_inner
  FROM v)
SELECT model_path, saved_at, coalesce(
  m.numCols = numFeatures
  AND (CASE WHEN isMultinomial THEN m.numRows = numClasses ELSE m.numRows = 1 END)
  AND (CASE WHEN m.type = 1 THEN len(m."values") = m.numRows * m.numCols
            WHEN m.type = 0 THEN
              len(m.colPtrs) = n_outer + 1 AND m.colPtrs[1] = 0
              AND (len(m.colPtrs) <= 1 OR list_bool_and(list_transform(range(1, len(m.colPtrs)), lambda i: m.colPtrs[i + 1] >= m.colPtrs[i])))
              AND m.colPtrs[len(m.colPtrs)] = len(m."values")
              AND len(m.rowIndices) = len(m."values")
              AND coalesce(list_bool_and(list_transform(m.rowIndices, lambda i: i >= 0 AND i < n_inner)), true)
            ELSE false END), false) AS ok
FROM c
