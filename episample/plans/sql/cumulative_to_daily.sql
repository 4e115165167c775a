-- Daily new counts per county from running totals; copies once, NULL totals dropped.
WITH r AS (
  SELECT DISTINCT uid, CAST(strptime(report_date, '%m/%d/%y') AS DATE) AS date, confirmed
  FROM case_feed_states WHERE confirmed IS NOT NULL),
t AS (SELECT uid, date, max(confirmed) AS confirmed FROM r GROUP BY ALL)
SELECT uid, date,
       CAST(CASE WHEN lag(confirmed) OVER (PARTITION BY uid ORDER BY date) IS NULL THEN confirmed
                 ELSE greatest(confirmed - lag(confirmed) OVER (PARTITION BY uid ORDER BY date), 0) END AS BIGINT) AS new_cases
FROM t
