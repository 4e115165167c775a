-- Daily cases summed per level, code and epiweek (NULLs as 0).
WITH w AS (SELECT level, code, day + CAST(3 - dayofweek(day) AS INTEGER) AS wed, coalesce(new_cases, 0) AS v FROM daily_cases)
SELECT level, code,
       CAST(year(wed) AS VARCHAR) || '_EW' || lpad(CAST((dayofyear(wed) - 1) // 7 + 1 AS VARCHAR), 2, '0') AS period,
       CAST(sum(v) AS BIGINT) AS value
FROM w GROUP BY ALL
