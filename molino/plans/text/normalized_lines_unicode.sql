-- Lines lower-cased, everything but letters, marks, digits, _ and whitespace deleted.
WITH lines AS (
  SELECT DISTINCT file_path, line_no, value FROM corpus_lines
)
SELECT file_path, line_no, regexp_replace(lower(value), '[^\p{L}\p{M}\p{N}_ \t\n\x0B\f\r]', '', 'g') AS value FROM lines
