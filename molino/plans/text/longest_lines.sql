-- The 10 longest lines.
WITH lines AS (
  SELECT DISTINCT file_path, line_no, value FROM corpus_lines
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY coalesce(length(value), 0) DESC, file_path, line_no) AS INTEGER) AS rank,
    file_path, line_no, CAST(coalesce(length(value), 0) AS INTEGER) AS length
  FROM lines)
SELECT * FROM ranked WHERE rank <= 10
