-- All word-count tables after those of stems whose files changed have been counted again.
WITH runs AS (SELECT DISTINCT run_id, stem, written_at FROM count_tables WHERE stem <> ''),
cur AS (SELECT stem, run_id, written_at FROM runs QUALIFY row_number() OVER (PARTITION BY stem ORDER BY written_at DESC, run_id DESC) = 1),
lines AS (
  SELECT DISTINCT file_path, line_no, value, split_part(split_part(file_path, '/', -1), '.', 1) AS stem FROM corpus_lines
),
firsts AS (
  SELECT split_part(split_part(file_path, '/', -1), '.', 1) AS stem, min(arrived_at) AS arrived_at
  FROM file_arrivals GROUP BY file_path, modified_at
),
stale AS (
  SELECT DISTINCT l.stem FROM lines l LEFT JOIN cur c USING (stem)
  WHERE l.stem <> '' AND (c.run_id IS NULL OR EXISTS (SELECT 1 FROM firsts f WHERE f.stem = l.stem AND f.arrived_at > c.written_at))
),
toks AS (
  SELECT stem, unnest(regexp_split_to_array(regexp_replace(lower(value), '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+')) AS word
  FROM lines WHERE stem IN (SELECT stem FROM stale)
)
SELECT stem, word, CAST(count(*) AS BIGINT) AS count, true AS recounted FROM toks
WHERE word NOT IN ('', 'a','al','como','con','de','del','dijo','el','en','es','la','las','le','lo','los','me','mi','más','no','o','por','que','se','su','sus','un','una','y')
GROUP BY stem, word
UNION ALL
SELECT DISTINCT c.stem, t.word, t.count, false FROM count_tables t JOIN cur c USING (run_id) WHERE c.stem NOT IN (SELECT stem FROM stale)
