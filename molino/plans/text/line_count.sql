-- Number of distinct lines, blank and NULL lines included.
SELECT CAST(count(*) AS BIGINT) AS n_lines
FROM (SELECT DISTINCT file_path, line_no FROM corpus_lines)
