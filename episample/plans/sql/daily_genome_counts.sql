-- Genome rows per country code and collection day.
WITH meta AS (
  SELECT CASE WHEN country_exposure IS NULL OR trim(country_exposure) = '' OR lower(country_exposure) = 'unknown'
              THEN country ELSE country_exposure END AS place,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
  FROM genome_meta),
names AS (SELECT name, min(code) AS code FROM places WHERE kind = 'country' GROUP BY name)
SELECT n.code AS code, m.day AS day, count(*) AS genomes
FROM meta m JOIN names n ON trim(m.place) = n.name
WHERE m.day IS NOT NULL AND n.code <> ''
GROUP BY ALL
