-- Lines, characters, longest line and tokens per file.
WITH lines AS (
  SELECT DISTINCT file_path, line_no, value FROM corpus_lines
)
SELECT file_path, CAST(count(*) AS BIGINT) AS n_lines,
  CAST(sum(coalesce(length(value), 0)) AS BIGINT) AS n_chars,
  CAST(max(coalesce(length(value), 0)) AS INTEGER) AS max_length,
  CAST(sum(coalesce(len(list_filter(regexp_split_to_array(regexp_replace(lower(value), '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+'), lambda x: x <> '')), 0)) AS BIGINT) AS n_tokens,
  sum(coalesce(len(list_filter(regexp_split_to_array(regexp_replace(lower(value), '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+'), lambda x: x <> '')), 0)) / count(*) AS avg_tokens
FROM lines GROUP BY file_path
