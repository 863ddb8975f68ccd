-- Per day: kept words first seen that day, and distinct kept words seen.
WITH lines AS (
  SELECT DISTINCT file_path, line_no, value, modified_at FROM corpus_lines
),
toks AS (
  SELECT file_path, line_no, modified_at, unnest(w) AS word, CAST(generate_subscripts(w, 1) AS INTEGER) AS token_index
  FROM (SELECT file_path, line_no, modified_at, list_filter(regexp_split_to_array(regexp_replace(lower(value), '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS w FROM lines WHERE value IS NOT NULL)
),
kept AS (
  SELECT * FROM toks WHERE word NOT IN ('a','al','como','con','de','del','dijo','el','en','es','la','las','le','lo','los','me','mi','más','no','o','por','que','se','su','sus','un','una','y')
),
pairs AS (SELECT DISTINCT CAST(timezone('UTC', modified_at) AS DATE) AS day, word FROM kept),
firsts AS (SELECT word, min(day) AS day FROM pairs GROUP BY word)
SELECT f.day, CAST(count(*) AS BIGINT) AS n_new_words,
  (SELECT CAST(count(*) AS BIGINT) FROM pairs p WHERE p.day = f.day) AS n_words
FROM firsts f GROUP BY f.day
