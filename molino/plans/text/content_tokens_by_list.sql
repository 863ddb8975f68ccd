-- Word counts without the words of stop list 'ampliada'.
WITH lines AS (
  SELECT DISTINCT file_path, line_no, value FROM corpus_lines
),
toks AS (
  SELECT file_path, line_no, unnest(w) AS word, CAST(generate_subscripts(w, 1) AS INTEGER) AS token_index
  FROM (SELECT file_path, line_no, list_filter(regexp_split_to_array(regexp_replace(lower(value), '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS w FROM lines WHERE value IS NOT NULL)
)
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM toks
WHERE word NOT IN (SELECT word FROM stop_lists WHERE list_name = 'ampliada')
GROUP BY word
