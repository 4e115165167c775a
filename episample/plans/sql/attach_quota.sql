-- Quota of each observed cell; 1 for missing weeks of known codes, 0 for unknown codes.
WITH meta AS (
  SELECT line_no, strain, region, country, CASE WHEN country_exposure IS NULL OR trim(country_exposure) = '' OR lower(country_exposure) = 'unknown' THEN country ELSE country_exposure END AS place, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
  FROM genome_meta ),
names AS (SELECT name, min(code) AS code FROM places WHERE kind = 'country' GROUP BY name),
coded AS (SELECT m.line_no, m.strain, m.region, m.country, coalesce(n.code, '') AS code, m.day, CAST(year(m.day + CAST(3 - dayofweek(m.day) AS INTEGER)) AS VARCHAR) || '_EW' || lpad(CAST((dayofyear(m.day + CAST(3 - dayofweek(m.day) AS INTEGER)) - 1) // 7 + 1 AS VARCHAR), 2, '0') AS period
          FROM meta m LEFT JOIN names n ON trim(m.place) = n.name WHERE m.day IS NOT NULL),
g AS (SELECT code, period, count(*) AS genomes FROM coded WHERE code <> '' GROUP BY ALL),
cw AS (SELECT code, day, coalesce(new_cases, 0) AS v FROM daily_cases WHERE level = 'country'),
c AS (SELECT code, CAST(year(day + CAST(3 - dayofweek(day) AS INTEGER)) AS VARCHAR) || '_EW' || lpad(CAST((dayofyear(day + CAST(3 - dayofweek(day) AS INTEGER)) - 1) // 7 + 1 AS VARCHAR), 2, '0') AS period, CAST(sum(v) AS BIGINT) AS cases FROM cw GROUP BY ALL),
shared AS (SELECT period FROM g INTERSECT SELECT period FROM c),
grid AS (SELECT gc.code, s.period FROM (SELECT DISTINCT code FROM g) gc CROSS JOIN shared s),
cells AS (SELECT grid.code, grid.period, CAST(coalesce(g.genomes, 0) AS BIGINT) AS genomes,
                 CAST(coalesce(c.cases, 0) AS BIGINT) AS cases
          FROM grid LEFT JOIN g ON grid.code = g.code AND grid.period = g.period
          LEFT JOIN c ON grid.code = c.code AND grid.period = c.period),
b AS (SELECT CAST((SELECT sum(genomes) FROM g WHERE period IN (SELECT period FROM shared)) AS DOUBLE)
             / CAST((SELECT sum(cases) FROM c WHERE period IN (SELECT period FROM shared)) AS DOUBLE) AS b),
q AS (SELECT code, period, CAST(CASE WHEN cases > 0 AND CAST(greatest(cases, genomes) AS DOUBLE) * b >= 9e-1
                                     THEN ceil(CAST(greatest(cases, genomes) AS DOUBLE) * b) ELSE 0 END AS BIGINT) AS quota
      FROM cells, b),
obs AS (SELECT DISTINCT code, period FROM coded WHERE code <> '')
SELECT o.code, o.period,
       CAST(CASE WHEN o.code IN (SELECT code FROM q) THEN coalesce(q.quota, 1) ELSE 0 END AS BIGINT) AS quota,
       o.code IN (SELECT code FROM q) AS known
FROM obs o LEFT JOIN q ON o.code = q.code AND o.period = q.period
