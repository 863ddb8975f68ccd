-- Word rows of each stem's latest run.
WITH runs AS (SELECT run_id, min(stem) AS stem, min(written_at) AS written_at FROM count_tables GROUP BY run_id),
cur AS (SELECT stem, run_id FROM runs QUALIFY row_number() OVER (PARTITION BY stem ORDER BY written_at DESC, run_id DESC) = 1),
rows AS (SELECT DISTINCT run_id, word, count FROM count_tables),
tables AS (SELECT c.stem, c.run_id, r.word, r.count FROM rows r JOIN cur c USING (run_id))
SELECT stem, run_id, word, count FROM tables
