-- The flagship sample: rules, window (2020-03-01, 2021-12-31], remove list, sequence screen,
-- kept ids, and a seeded md5 draw of each cell's remaining quota at baseline 0.001, seed 2007.
WITH meta AS (
  SELECT CASE WHEN country_exposure IS NULL OR trim(country_exposure) = '' OR lower(country_exposure) = 'unknown'
              THEN country ELSE country_exposure END AS place,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
  FROM genome_meta),
names AS (SELECT name, min(code) AS code FROM places WHERE kind = 'country' GROUP BY name),
coded AS (SELECT coalesce(n.code, '') AS code, m.day + CAST(3 - dayofweek(m.day) AS INTEGER) AS wed
          FROM meta m LEFT JOIN names n ON trim(m.place) = n.name WHERE m.day IS NOT NULL),
g AS (SELECT code, CAST(year(wed) AS VARCHAR) || '_EW' || lpad(CAST((dayofyear(wed) - 1) // 7 + 1 AS VARCHAR), 2, '0') AS period,
             count(*) AS genomes FROM coded WHERE code <> '' GROUP BY ALL),
cw AS (SELECT code, day + CAST(3 - dayofweek(day) AS INTEGER) AS wed, coalesce(new_cases, 0) AS v FROM daily_cases WHERE level = 'country'),
c AS (SELECT code, CAST(year(wed) AS VARCHAR) || '_EW' || lpad(CAST((dayofyear(wed) - 1) // 7 + 1 AS VARCHAR), 2, '0') AS period,
             CAST(sum(v) AS BIGINT) AS cases FROM cw GROUP BY ALL),
shared AS (SELECT period FROM g INTERSECT SELECT period FROM c),
grid AS (SELECT gc.code, s.period FROM (SELECT DISTINCT code FROM g) gc CROSS JOIN shared s),
cells AS (SELECT grid.code, grid.period, coalesce(g.genomes, 0) AS genomes, coalesce(c.cases, 0) AS cases
          FROM grid LEFT JOIN g ON grid.code = g.code AND grid.period = g.period
          LEFT JOIN c ON grid.code = c.code AND grid.period = c.period),
quotas AS (SELECT code, period,
                  CAST(CASE WHEN cases > 0 AND CAST(greatest(cases, genomes) AS DOUBLE) * 1e-3 >= 9e-1
                            THEN ceil(CAST(greatest(cases, genomes) AS DOUBLE) * 1e-3) ELSE 0 END AS BIGINT) AS quota
           FROM cells),
blanked AS (
  SELECT line_no, coalesce(country, '') AS country, coalesce(division, '') AS division, coalesce(region, '') AS region,
         coalesce(host, '') AS host, coalesce(pango_lineage, '') AS pango_lineage, coalesce(location, '') AS location,
         coalesce(country_exposure, '') AS country_exposure, coalesce(division_exposure, '') AS division_exposure,
         coalesce(region_exposure, '') AS region_exposure, coalesce(segment, '') AS segment, coalesce(virus, '') AS virus
  FROM genome_meta),
kv AS (UNPIVOT blanked ON COLUMNS(* EXCLUDE (line_no)) INTO NAME field VALUE value),
inc_fields AS (SELECT DISTINCT field FROM row_filters WHERE action <> 'exclude'),
hits AS (SELECT k.line_no, r.action, r.field FROM kv k JOIN row_filters r ON k.field = r.field AND k.value = coalesce(r.value, '')),
ruled AS (SELECT * FROM genome_meta m
          WHERE NOT EXISTS (SELECT 1 FROM hits h WHERE h.line_no = m.line_no AND h.action = 'exclude')
            AND (SELECT count(*) FROM inc_fields) = (SELECT count(DISTINCT h.field) FROM hits h
                                                     WHERE h.line_no = m.line_no AND h.action <> 'exclude')),
lists AS (SELECT list_name, regexp_replace(line, '^\s+|\s+$', '', 'g') AS id FROM id_lists),
ids AS (SELECT DISTINCT list_name, id FROM lists WHERE id <> '' AND NOT starts_with(id, '#')),
seq_ok AS (SELECT DISTINCT split_part(header, '|', 1) AS sid FROM seq_records
           WHERE batch = 'dataset' AND length(replace(replace(sequence, 'N', ''), '-', '')) > 2058),
dated AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                         THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM ruled),
pool0 AS (SELECT * FROM dated
          WHERE day > DATE '2020-03-01' AND day <= DATE '2021-12-31'
            AND gisaid_epi_isl NOT IN (SELECT id FROM ids WHERE list_name = 'remove')
            AND strain IN (SELECT sid FROM seq_ok)
            AND gisaid_epi_isl IS NOT NULL AND trim(gisaid_epi_isl) <> '' AND gisaid_epi_isl <> '?'),
pool1 AS (SELECT * FROM pool0 QUALIFY row_number() OVER (PARTITION BY gisaid_epi_isl ORDER BY line_no) = 1),
pool AS (SELECT p.gisaid_epi_isl AS id, coalesce(n.code, '') AS code,
                CAST(year(p.day + CAST(3 - dayofweek(p.day) AS INTEGER)) AS VARCHAR) || '_EW'
                || lpad(CAST((dayofyear(p.day + CAST(3 - dayofweek(p.day) AS INTEGER)) - 1) // 7 + 1 AS VARCHAR), 2, '0') AS period,
                p.gisaid_epi_isl IN (SELECT id FROM ids WHERE list_name = 'keep') AS is_kept
         FROM pool1 p
         LEFT JOIN names n ON trim(CASE WHEN p.country_exposure IS NULL OR trim(p.country_exposure) = ''
                                             OR lower(p.country_exposure) = 'unknown'
                                        THEN p.country ELSE p.country_exposure END) = n.name),
need AS (SELECT p.code, p.period,
                CASE WHEN p.code NOT IN (SELECT code FROM quotas) THEN 0
                     WHEN coalesce(q.quota, 1) = 1 THEN 1
                     ELSE greatest(q.quota - p.e, 0) END AS n
         FROM (SELECT code, period, count(*) FILTER (WHERE is_kept) AS e FROM pool GROUP BY ALL) p
         LEFT JOIN quotas q ON p.code = q.code AND p.period = q.period),
ranked AS (SELECT *, row_number() OVER (PARTITION BY code, period ORDER BY md5('2007:' || id), id) AS rn
           FROM pool WHERE NOT is_kept)
SELECT id, code, period, is_kept FROM pool WHERE is_kept
UNION ALL
SELECT r.id, r.code, r.period, r.is_kept FROM ranked r JOIN need ON r.code = need.code AND r.period = need.period
WHERE r.rn <= need.n
