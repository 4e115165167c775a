-- Imputed country of exposure to its three-letter place code ('' when unknown).
WITH m AS (
  SELECT line_no, CASE WHEN country_exposure IS NULL OR trim(country_exposure) = '' OR lower(country_exposure) = 'unknown'
                       THEN country ELSE country_exposure END AS place
  FROM genome_meta),
names AS (SELECT name, min(code) AS code FROM places WHERE kind = 'country' GROUP BY name)
SELECT m.line_no, m.place, coalesce(n.code, '') AS code FROM m LEFT JOIN names n ON trim(m.place) = n.name
