-- Stems written by two or more files, and empty stems.
WITH files AS (SELECT DISTINCT file_path FROM corpus_lines),
stems AS (SELECT split_part(regexp_extract(file_path, '[^/]*$'), '.', 1) AS stem, file_path FROM files)
SELECT stem, CAST(count(*) AS BIGINT) AS n_files, min(file_path) AS first_path, max(file_path) AS last_path
FROM stems GROUP BY stem
HAVING count(*) >= 2 OR stem = ''
