-- Month, year and total period of every dated row.
WITH d AS (
  SELECT line_no, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day FROM genome_meta
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'))
SELECT line_no, strftime(day, '%Y-%m') AS month, strftime(day, '%Y') AS year, 'total' AS total FROM d WHERE day IS NOT NULL
