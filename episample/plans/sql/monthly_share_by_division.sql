-- Sequenced share per division code and month.
WITH meta AS (
  SELECT line_no, strain, region, country, CASE WHEN division_exposure IS NULL OR trim(division_exposure) = '' OR lower(division_exposure) = 'unknown' THEN division ELSE division_exposure END AS place, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
  FROM genome_meta ),
names AS (SELECT name, min(code) AS code FROM places WHERE kind = 'country' GROUP BY name),
divs AS (SELECT parent_code, name, min(code) AS code FROM places WHERE kind = 'division' GROUP BY ALL),
firsts AS (SELECT name, min(code) AS code FROM places WHERE kind = 'division' GROUP BY name),
coded AS (SELECT m.line_no, m.strain, m.region, m.country, coalesce(n.code, f.code, '') AS code, m.day, strftime(m.day, '%Y-%m') AS period
          FROM meta m LEFT JOIN names pc ON trim(m.country) = pc.name LEFT JOIN divs n ON n.parent_code = pc.code AND trim(m.place) = n.name LEFT JOIN firsts f ON trim(m.place) = f.name WHERE m.day IS NOT NULL),
g AS (SELECT code, period, count(*) AS genomes FROM coded WHERE code <> '' GROUP BY ALL),
cw AS (SELECT code, day, coalesce(new_cases, 0) AS v FROM daily_cases WHERE level = 'division'),
c AS (SELECT code, strftime(day, '%Y-%m') AS period, CAST(sum(v) AS BIGINT) AS cases FROM cw GROUP BY ALL),
shared AS (SELECT period FROM g INTERSECT SELECT period FROM c),
grid AS (SELECT gc.code, s.period FROM (SELECT DISTINCT code FROM g) gc CROSS JOIN shared s),
cells AS (SELECT grid.code, grid.period, CAST(coalesce(g.genomes, 0) AS BIGINT) AS genomes,
                 CAST(coalesce(c.cases, 0) AS BIGINT) AS cases
          FROM grid LEFT JOIN g ON grid.code = g.code AND grid.period = g.period
          LEFT JOIN c ON grid.code = c.code AND grid.period = c.period),
b AS (SELECT CAST((SELECT sum(genomes) FROM g WHERE period IN (SELECT period FROM shared)) AS DOUBLE)
             / CAST((SELECT sum(cases) FROM c WHERE period IN (SELECT period FROM shared)) AS DOUBLE) AS b)
SELECT code, period, genomes, cases,
       CASE WHEN cases <= 0 THEN 'no_cases' WHEN genomes = 0 THEN 'no_samples' ELSE 'observed' END AS status,
       CASE WHEN cases > 0 THEN CAST(genomes AS DOUBLE) / greatest(cases, genomes) END AS proportion,
       CASE WHEN cases > 0 AND genomes > 0 THEN CAST(genomes AS DOUBLE) / greatest(cases, genomes) - b END AS bias,
       CAST(CASE WHEN cases > 0 AND CAST(greatest(cases, genomes) AS DOUBLE) * b >= 9e-1
                 THEN ceil(CAST(greatest(cases, genomes) AS DOUBLE) * b) ELSE 0 END AS BIGINT) AS quota
FROM cells, b
