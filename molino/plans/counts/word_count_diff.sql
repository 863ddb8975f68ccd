-- Changed words between each stem's last two runs.
WITH runs AS (SELECT run_id, min(stem) AS stem, min(written_at) AS written_at FROM count_tables GROUP BY run_id),
ranked AS (SELECT run_id, stem, row_number() OVER (PARTITION BY stem ORDER BY written_at DESC, run_id DESC) AS age FROM runs),
two AS (SELECT * FROM ranked WHERE age <= 2 AND stem IN (SELECT stem FROM ranked WHERE age = 2)),
rows AS (SELECT DISTINCT r.run_id, t.stem, t.age, r.word, r.count FROM count_tables r JOIN two t USING (run_id)),
n AS (SELECT stem, word, count AS new_count FROM rows WHERE age = 1),
o AS (SELECT stem, word, count AS old_count FROM rows WHERE age = 2)
SELECT stem, word, old_count, new_count, CAST(coalesce(new_count, 0) - coalesce(old_count, 0) AS BIGINT) AS delta
FROM n FULL OUTER JOIN o USING (stem, word)
WHERE old_count IS DISTINCT FROM new_count
