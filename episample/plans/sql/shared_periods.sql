-- Weeks with both a counted genome row and a country-level case row.
WITH meta AS (
  SELECT CASE WHEN country_exposure IS NULL OR trim(country_exposure) = '' OR lower(country_exposure) = 'unknown'
              THEN country ELSE country_exposure END AS place,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
  FROM genome_meta),
names AS (SELECT name, min(code) AS code FROM places WHERE kind = 'country' GROUP BY name),
gw AS (SELECT m.day + CAST(3 - dayofweek(m.day) AS INTEGER) AS wed FROM meta m JOIN names n ON trim(m.place) = n.name
       WHERE m.day IS NOT NULL AND n.code <> ''),
cw AS (SELECT day + CAST(3 - dayofweek(day) AS INTEGER) AS wed FROM daily_cases WHERE level = 'country')
SELECT CAST(year(wed) AS VARCHAR) || '_EW' || lpad(CAST((dayofyear(wed) - 1) // 7 + 1 AS VARCHAR), 2, '0') AS period FROM gw
INTERSECT
SELECT CAST(year(wed) AS VARCHAR) || '_EW' || lpad(CAST((dayofyear(wed) - 1) // 7 + 1 AS VARCHAR), 2, '0') FROM cw
