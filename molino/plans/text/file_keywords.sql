-- The ten words of each file with the highest score.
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
per_file AS (SELECT file_path, word, count(*) AS n FROM kept GROUP BY ALL),
spread AS (SELECT word, count(*) AS f FROM per_file GROUP BY word),
scored AS (
  SELECT file_path, word, round(n * ln(((SELECT count(DISTINCT file_path) FROM corpus_lines) + 1.0::DOUBLE) / (f + 1)), 6) AS score
  FROM per_file JOIN spread USING (word)
)
SELECT file_path, CAST(row_number() OVER (PARTITION BY file_path ORDER BY score DESC, word) AS INTEGER) AS rank, word, score
FROM scored QUALIFY rank <= 10
