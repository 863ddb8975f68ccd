-- One row per distinct line, one leading U+FEFF removed.
SELECT DISTINCT file_path, line_no,
  CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS value
FROM corpus_lines
