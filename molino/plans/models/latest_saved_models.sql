-- The latest version of each model folder.
WITH v AS (SELECT * FROM saved_models QUALIFY row_number() OVER (PARTITION BY model_path, saved_at) = 1)
SELECT model_path, saved_at, metadata, numClasses, numFeatures, isMultinomial,
  CAST(count(*) OVER (PARTITION BY model_path) AS BIGINT) AS n_versions
FROM v QUALIFY row_number() OVER (PARTITION BY model_path ORDER BY saved_at DESC) = 1
