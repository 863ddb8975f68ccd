-- Lines lower-cased.
WITH lines AS (
  SELECT DISTINCT file_path, line_no, value FROM corpus_lines
)
SELECT file_path, line_no, lower(value) AS value FROM lines
