-- Trimmed line texts found on two or more lines.
WITH lines AS (
  SELECT DISTINCT file_path, line_no, value FROM corpus_lines
),
texts AS (SELECT file_path, trim(value, ' ' || chr(9) || chr(65279)) AS text FROM lines)
SELECT text, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT file_path) AS BIGINT) AS n_files
FROM texts WHERE text IS NOT NULL AND text <> ''
GROUP BY text HAVING count(*) >= 2
