-- Neighbouring kept words of a line with their lift over chance.
WITH lines AS (
  SELECT DISTINCT file_path, line_no, value FROM corpus_lines
),
toks AS (
  SELECT file_path, line_no, unnest(w) AS word, CAST(generate_subscripts(w, 1) AS INTEGER) AS token_index
  FROM (SELECT file_path, line_no, list_filter(regexp_split_to_array(regexp_replace(lower(value), '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS w FROM lines WHERE value IS NOT NULL)
),
kept AS (
  SELECT * FROM toks WHERE word NOT IN ('a','al','como','con','de','del','dijo','el','en','es','la','las','le','lo','los','me','mi','más','no','o','por','que','se','su','sus','un','una','y')
),
pairs AS (
  SELECT a.word AS word1, b.word AS word2
  FROM kept a JOIN kept b ON a.file_path IS NOT DISTINCT FROM b.file_path AND a.line_no = b.line_no AND b.token_index = a.token_index + 1
),
single AS (SELECT word, count(*) AS n FROM kept GROUP BY word)
SELECT word1, word2, CAST(p.n AS BIGINT) AS count, p.n::DOUBLE * (SELECT count(*) FROM kept) / (x.n::DOUBLE * y.n) AS lift
FROM (SELECT word1, word2, count(*) AS n FROM pairs GROUP BY ALL) p
JOIN single x ON x.word = word1 JOIN single y ON y.word = word2
