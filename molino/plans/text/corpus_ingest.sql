-- The clean line table.
SELECT DISTINCT file_path, line_no,
  CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS value,
  modified_at, split_part(regexp_extract(file_path, '[^/]*$'), '.', 1) AS stem
FROM corpus_lines
