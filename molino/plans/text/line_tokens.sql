-- The token list of every line (empty for blank or NULL lines).
WITH lines AS (
  SELECT DISTINCT file_path, line_no, value FROM corpus_lines
)
SELECT file_path, line_no, coalesce(list_filter(regexp_split_to_array(regexp_replace(lower(value), '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+'), lambda x: x <> ''), CAST([] AS VARCHAR[])) AS words FROM lines
