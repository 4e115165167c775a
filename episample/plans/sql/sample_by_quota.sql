-- Seeded draw of min(rows, quota) strains per code and week (seed 2007, pooled baseline).
WITH meta AS (
  SELECT line_no, strain,
         CASE WHEN country_exposure IS NULL OR trim(country_exposure) = '' OR lower(country_exposure) = 'unknown'
              THEN country ELSE country_exposure END AS place,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
  FROM genome_meta),
names AS (SELECT name, min(code) AS code FROM places WHERE kind = 'country' GROUP BY name),
coded AS (SELECT m.line_no, m.strain, coalesce(n.code, '') AS code,
                 CAST(year(m.day + CAST(3 - dayofweek(m.day) AS INTEGER)) AS VARCHAR) || '_EW'
                 || lpad(CAST((dayofyear(m.day + CAST(3 - dayofweek(m.day) AS INTEGER)) - 1) // 7 + 1 AS VARCHAR), 2, '0') AS period
          FROM meta m LEFT JOIN names n ON trim(m.place) = n.name WHERE m.day IS NOT NULL),
g AS (SELECT code, period, count(*) AS genomes FROM coded WHERE code <> '' GROUP BY ALL),
cw AS (SELECT code, day + CAST(3 - dayofweek(day) AS INTEGER) AS wed, coalesce(new_cases, 0) AS v FROM daily_cases WHERE level = 'country'),
c AS (SELECT code, CAST(year(wed) AS VARCHAR) || '_EW' || lpad(CAST((dayofyear(wed) - 1) // 7 + 1 AS VARCHAR), 2, '0') AS period,
             CAST(sum(v) AS BIGINT) AS cases FROM cw GROUP BY ALL),
shared AS (SELECT period FROM g INTERSECT SELECT period FROM c),
grid AS (SELECT gc.code, s.period FROM (SELECT DISTINCT code FROM g) gc CROSS JOIN shared s),
cells AS (SELECT grid.code, grid.period, coalesce(g.genomes, 0) AS genomes, coalesce(c.cases, 0) AS cases
          FROM grid LEFT JOIN g ON grid.code = g.code AND grid.period = g.period
          LEFT JOIN c ON grid.code = c.code AND grid.period = c.period),
b AS (SELECT CAST((SELECT sum(genomes) FROM g WHERE period IN (SELECT period FROM shared)) AS DOUBLE)
             / CAST((SELECT sum(cases) FROM c WHERE period IN (SELECT period FROM shared)) AS DOUBLE) AS b),
quotas AS (SELECT code, period,
                  CAST(CASE WHEN cases > 0 AND CAST(greatest(cases, genomes) AS DOUBLE) * b >= 9e-1
                            THEN ceil(CAST(greatest(cases, genomes) AS DOUBLE) * b) ELSE 0 END AS BIGINT) AS quota
           FROM cells, b),
pool AS (SELECT strain, arg_min(code, line_no) AS code, arg_min(period, line_no) AS period
         FROM coded WHERE code <> '' GROUP BY strain),
need AS (SELECT p.code, p.period,
                CASE WHEN p.code NOT IN (SELECT code FROM quotas) THEN 0
                     WHEN coalesce(q.quota, 1) = 1 THEN 1 ELSE q.quota END AS n
         FROM (SELECT DISTINCT code, period FROM pool) p LEFT JOIN quotas q ON p.code = q.code AND p.period = q.period),
ranked AS (SELECT pool.*, row_number() OVER (PARTITION BY pool.code, pool.period ORDER BY md5('2007:' || pool.strain), pool.strain) AS rn
           FROM pool)
SELECT r.strain, r.code, r.period FROM ranked r JOIN need ON r.code = need.code AND r.period = need.period WHERE r.rn <= need.n
