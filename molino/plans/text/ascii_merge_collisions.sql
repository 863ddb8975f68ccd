-- Unicode words that fold to the same ascii word.
WITH lines AS (
  SELECT DISTINCT file_path, line_no, value FROM corpus_lines
),
toks AS (
  SELECT file_path, line_no, unnest(w) AS word, CAST(generate_subscripts(w, 1) AS INTEGER) AS token_index
  FROM (SELECT file_path, line_no, list_filter(regexp_split_to_array(regexp_replace(lower(value), '[^\p{L}\p{M}\p{N}_ \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS w FROM lines WHERE value IS NOT NULL)
),
counts AS (SELECT word, CAST(count(*) AS BIGINT) AS count FROM toks GROUP BY word),
folded AS (SELECT regexp_replace(word, '[^A-Za-z0-9_]', '', 'g') AS ascii_word, word, count FROM counts),
shared AS (SELECT *, count(*) OVER (PARTITION BY ascii_word) AS n FROM folded WHERE ascii_word <> '')
SELECT ascii_word, word AS unicode_word, count FROM shared WHERE n >= 2
