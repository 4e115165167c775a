-- Daily new cases per state code from the county feed, ships left out.
WITH r AS (SELECT DISTINCT * FROM case_feed_states
           WHERE trim(province_state) NOT IN ('Ocean Lark', 'Silver Heron') AND trim(country_region) NOT IN ('Ocean Lark', 'Silver Heron')),
s AS (SELECT name, min(code) AS code FROM places WHERE kind = 'division' AND parent_code = 'VST' GROUP BY name),
c AS (SELECT coalesce(s.code, 'XX') AS code, trim(r.province_state) AS state,
             CAST(strptime(r.report_date, '%m/%d/%y') AS DATE) AS date, coalesce(r.confirmed, 0) AS confirmed
      FROM r LEFT JOIN s ON trim(r.province_state) = s.name),
t AS (SELECT code, date, sum(confirmed) AS confirmed FROM c GROUP BY ALL),
n AS (SELECT code, min(state) AS state FROM c GROUP BY code)
SELECT code, state, date,
       CAST(CASE WHEN lag(confirmed) OVER (PARTITION BY code ORDER BY date) IS NULL THEN confirmed
                 ELSE greatest(confirmed - lag(confirmed) OVER (PARTITION BY code ORDER BY date), 0) END AS BIGINT) AS new_cases
FROM t JOIN n USING (code)
