-- Write history of each stored table.
WITH runs AS (SELECT run_id, min(stem) AS stem, min(written_at) AS written_at FROM count_tables GROUP BY run_id),
sizes AS (SELECT run_id, CAST(count(*) AS BIGINT) AS n_words, CAST(sum(count) AS BIGINT) AS total_count
          FROM (SELECT DISTINCT run_id, word, count FROM count_tables) GROUP BY run_id),
h AS (SELECT run_id, stem, written_at,
        CAST(row_number() OVER (PARTITION BY stem ORDER BY written_at, run_id) AS INTEGER) AS version,
        count(*) OVER (PARTITION BY stem) AS n FROM runs)
SELECT h.run_id, stem, written_at, version, n_words, total_count, version = n AS is_current
FROM h JOIN sizes USING (run_id)
