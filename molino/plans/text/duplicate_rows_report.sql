-- Lines stored two or more times.
SELECT file_path, line_no, CAST(count(*) AS BIGINT) AS copies
FROM corpus_lines GROUP BY file_path, line_no HAVING count(*) >= 2
