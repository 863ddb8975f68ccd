-- Lines, blank lines and NULL lines of each file.
WITH lines AS (
  SELECT DISTINCT file_path, line_no, value FROM corpus_lines
)
SELECT file_path,
  CAST(count(*) AS BIGINT) AS n_lines,
  CAST(count(*) FILTER (WHERE regexp_full_match(value, '[ \t\n\x0B\f\r\x{FEFF}]*')) AS BIGINT) AS n_blank,
  CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS n_null
FROM lines GROUP BY file_path
