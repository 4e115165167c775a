-- County rows summed per state and date; copies once, NULLs as 0.
SELECT province_state AS state, CAST(strptime(report_date, '%m/%d/%y') AS DATE) AS date,
       CAST(sum(coalesce(confirmed, 0)) AS BIGINT) AS confirmed
FROM (SELECT DISTINCT * FROM case_feed_states) GROUP BY ALL
