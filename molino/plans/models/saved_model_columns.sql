-- Columns of the saved model data in order.
SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name AS name,
  column_name IN ('coefficientMatrix', 'interceptVector') AS needed
FROM (DESCRIBE saved_models)
WHERE column_name NOT IN ('model_path', 'saved_at', 'metadata')
