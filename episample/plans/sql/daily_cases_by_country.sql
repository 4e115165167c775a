-- Daily new cases per country code and name from the cumulative global feed, ships left out.
WITH r AS (SELECT DISTINCT * FROM case_feed_global
           WHERE trim(country_region) NOT IN ('Ocean Lark', 'Silver Heron')
             AND coalesce(trim(province_state), '') NOT IN ('Ocean Lark', 'Silver Heron')),
names AS (SELECT name, min(code) AS code FROM places WHERE kind = 'country' GROUP BY name),
called AS (SELECT code, coalesce(min(CASE WHEN name_type = 'official' THEN name END), min(name)) AS called
           FROM places WHERE kind = 'country' GROUP BY code),
attrs AS (SELECT code, bool_or(coalesce(autonomous, false)) AS autonomous, bool_or(coalesce(splits_territories, false)) AS splits
          FROM places WHERE kind = 'country' AND name_type = 'official' GROUP BY code),
j AS (SELECT r.*, CAST(strptime(r.report_date, '%m/%d/%y') AS DATE) AS date, coalesce(pn.code, '') AS pcode,
             coalesce(vn.code, '') AS vcode, coalesce(pa.splits, false) AS splits, coalesce(va.autonomous, false) AS autonomous
      FROM r LEFT JOIN names pn ON trim(r.country_region) = pn.name LEFT JOIN names vn ON trim(r.province_state) = vn.name
      LEFT JOIN attrs pa ON pn.code = pa.code LEFT JOIN attrs va ON vn.code = va.code),
k AS (SELECT *, coalesce(trim(province_state), '') <> '' AND (autonomous OR (splits AND vcode <> pcode)) AS promoted FROM j),
m AS (SELECT CASE WHEN promoted THEN vcode ELSE pcode END AS code,
             CASE WHEN promoted THEN trim(province_state) ELSE trim(country_region) END AS name, date, coalesce(confirmed, 0) AS confirmed FROM k),
t AS (SELECT m.code, coalesce(called, name) AS country, date, sum(confirmed) AS confirmed
      FROM m LEFT JOIN called ON m.code = called.code GROUP BY ALL)
SELECT code, country, date,
       CAST(CASE WHEN lag(confirmed) OVER (PARTITION BY code, country ORDER BY date) IS NULL THEN confirmed
                 ELSE greatest(confirmed - lag(confirmed) OVER (PARTITION BY code, country ORDER BY date), 0) END AS BIGINT) AS new_cases
FROM t
