-- Provinces that count as countries: autonomous ones, or those of a parent that splits its territories.
WITH names AS (SELECT name, min(code) AS code FROM places WHERE kind = 'country' GROUP BY name),
attrs AS (SELECT code, bool_or(coalesce(autonomous, false)) AS autonomous, bool_or(coalesce(splits_territories, false)) AS splits
          FROM places WHERE kind = 'country' AND name_type = 'official' GROUP BY code),
pairs AS (SELECT DISTINCT country_region, province_state FROM case_feed_global WHERE province_state IS NOT NULL),
j AS (SELECT p.*, coalesce(pn.code, '') AS pcode, coalesce(vn.code, '') AS vcode,
             coalesce(pa.splits, false) AS splits, coalesce(va.autonomous, false) AS autonomous
      FROM pairs p LEFT JOIN names pn ON trim(p.country_region) = pn.name LEFT JOIN names vn ON trim(p.province_state) = vn.name
      LEFT JOIN attrs pa ON pn.code = pa.code LEFT JOIN attrs va ON vn.code = va.code)
SELECT country_region, province_state, autonomous OR (splits AND vcode <> pcode) AS promoted,
       CASE WHEN autonomous OR (splits AND vcode <> pcode) THEN vcode ELSE pcode END AS country_code
FROM j
