-- Epiweek label, Sunday start and Saturday end of every dated row.
WITH d AS (
  SELECT line_no, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day FROM genome_meta
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')),
w AS (SELECT line_no, day + CAST(3 - dayofweek(day) AS INTEGER) AS wed FROM d WHERE day IS NOT NULL)
SELECT line_no,
       CAST(year(wed) AS VARCHAR) || '_EW' || lpad(CAST((dayofyear(wed) - 1) // 7 + 1 AS VARCHAR), 2, '0') AS epiweek,
       CAST(wed - 3 AS DATE) AS week_start, CAST(wed + 3 AS DATE) AS week_end
FROM w
