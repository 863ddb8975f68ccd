-- Tokens without stop words; positions count all tokens.
WITH lines AS (
  SELECT DISTINCT file_path, line_no, value FROM corpus_lines
),
toks AS (
  SELECT file_path, line_no, unnest(w) AS word, CAST(generate_subscripts(w, 1) AS INTEGER) AS token_index
  FROM (SELECT file_path, line_no, list_filter(regexp_split_to_array(regexp_replace(lower(value), '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS w FROM lines WHERE value IS NOT NULL)
),
kept AS (
  SELECT * FROM toks WHERE word NOT IN ('a','al','como','con','de','del','dijo','el','en','es','la','las','le','lo','los','me','mi','más','no','o','por','que','se','su','sus','un','una','y')
)
SELECT file_path, line_no, token_index, word FROM kept
