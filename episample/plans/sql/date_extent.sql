-- Earliest and latest valid collection date and the number of dated rows.
WITH d AS (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM genome_meta)
SELECT min(day) AS first_day, max(day) AS last_day, count(day) AS dated_rows FROM d
