-- Shape, layout and parameters of each version.
WITH v AS (SELECT * FROM saved_models QUALIFY row_number() OVER (PARTITION BY model_path, saved_at) = 1)
SELECT model_path, saved_at, numClasses, numFeatures, coefficientMatrix.type = 0 AS is_sparse,
  CAST(coalesce(len(list_filter(coefficientMatrix."values", lambda x: NOT (x = 0))), 0) AS INTEGER) AS n_nonzero,
  json_extract_string(metadata, '$.paramMap.labelCol') AS label_col,
  CAST(json_extract_string(metadata, '$.paramMap.maxIter') AS INTEGER) AS max_iter,
  json_extract_string(metadata, '$.sparkVersion') AS spark_version
FROM v
