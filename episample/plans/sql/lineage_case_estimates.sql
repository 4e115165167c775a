-- Reported cases per code, week and lineage, by its share of the genomes with a lineage.
WITH names AS (SELECT name, min(code) AS code FROM places WHERE kind = 'country' GROUP BY name),
m AS (SELECT trim(CASE WHEN country_exposure IS NULL OR trim(country_exposure) = '' OR lower(country_exposure) = 'unknown' THEN country ELSE country_exposure END) AS place,
             trim(pango_lineage) AS lineage,
             CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
      FROM genome_meta),
days AS (SELECT day, day - CAST(dayofweek(day) AS INTEGER) + 3 AS wed FROM (SELECT day FROM m UNION SELECT day FROM daily_cases) WHERE day IS NOT NULL),
weeks AS (SELECT day, year(wed) || '_EW' || lpad(CAST((dayofyear(wed) - 1) // 7 + 1 AS VARCHAR), 2, '0') AS period FROM days),
g AS (SELECT code, period, lineage, count(*) AS genomes FROM m JOIN names ON place = name JOIN weeks USING (day)
      WHERE lineage <> '' AND lower(lineage) <> 'none' GROUP BY ALL),
c AS (SELECT code, period, sum(new_cases) AS cases FROM daily_cases JOIN weeks USING (day) WHERE level = 'country' GROUP BY ALL HAVING sum(new_cases) > 0)
SELECT code, period, lineage, coalesce(genomes, 0) AS genomes, CAST(genomes AS DOUBLE) / sum(genomes) OVER (PARTITION BY code, period) AS share,
       CASE WHEN genomes IS NULL THEN CAST(cases AS DOUBLE) ELSE CAST(genomes AS DOUBLE) / sum(genomes) OVER (PARTITION BY code, period) * cases END AS cases
FROM c LEFT JOIN g USING (code, period)
