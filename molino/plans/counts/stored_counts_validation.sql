-- What is wrong with each stored run.
WITH d AS (SELECT run_id, stem, written_at, word, count, count(*) AS copies FROM count_tables GROUP BY ALL),
w AS (SELECT run_id, word, sum(copies) AS rows, count(*) AS forms,
        sum(CASE WHEN count < 1 THEN copies ELSE 0 END) AS bad_count_rows,
        min(stem) AS stem, min(written_at) AS written_at,
        coalesce(word = '' OR regexp_matches(word, '[ \t\n\x0B\f\r]') OR word <> lower(word), true) AS bad_word
      FROM d GROUP BY run_id, word)
SELECT run_id, min(stem) AS stem, min(written_at) AS written_at,
  CAST(sum(rows) AS BIGINT) AS n_rows,
  CAST(sum(rows) - sum(forms) AS BIGINT) AS n_repeated_rows,
  CAST(count(*) FILTER (WHERE rows >= 2) AS BIGINT) AS n_repeated_words,
  CAST(coalesce(sum(rows) FILTER (WHERE bad_word), 0) AS BIGINT) AS n_bad_words,
  CAST(sum(bad_count_rows) AS BIGINT) AS n_bad_counts,
  min(stem) = '' AS empty_stem
FROM w GROUP BY run_id
