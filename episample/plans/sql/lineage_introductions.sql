-- First find of each lineage in each country, by travel and by local spread.
WITH names AS (SELECT name, min(code) AS code FROM places WHERE kind = 'country' GROUP BY name),
m AS (SELECT trim(country) AS country,
             trim(CASE WHEN country_exposure IS NULL OR trim(country_exposure) = '' OR lower(country_exposure) = 'unknown' THEN country ELSE country_exposure END) AS exposed,
             trim(pango_lineage) AS lineage,
             CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
      FROM genome_meta),
r AS (SELECT c.code, lineage, day, nullif(coalesce(e.code, ''), c.code) AS other FROM m JOIN names c ON m.country = c.name LEFT JOIN names e ON m.exposed = e.name
      WHERE day IS NOT NULL AND lineage <> '' AND lower(lineage) <> 'none'),
f AS (SELECT code, lineage, min(day) AS first_day, min(day) FILTER (other <> '') AS first_travel_day,
             min(day) FILTER (other IS NULL OR other = '') AS first_local_day FROM r GROUP BY ALL)
SELECT code, lineage, first_day, CAST(first_day - min(first_day) OVER (PARTITION BY lineage) AS BIGINT) AS days_behind, first_travel_day, first_local_day,
       (SELECT min(other) FROM r WHERE r.code = f.code AND r.lineage = f.lineage AND r.day = f.first_travel_day AND other <> '') AS source_code
FROM f
