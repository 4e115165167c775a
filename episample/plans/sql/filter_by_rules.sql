-- Rows passing the rule table: includes ORed per field and ANDed across fields, any exclude drops.
WITH blanked AS (
  SELECT line_no, coalesce(country, '') AS country, coalesce(division, '') AS division, coalesce(region, '') AS region,
         coalesce(host, '') AS host, coalesce(pango_lineage, '') AS pango_lineage, coalesce(location, '') AS location,
         coalesce(country_exposure, '') AS country_exposure, coalesce(division_exposure, '') AS division_exposure,
         coalesce(region_exposure, '') AS region_exposure, coalesce(segment, '') AS segment, coalesce(virus, '') AS virus
  FROM genome_meta),
cells AS (UNPIVOT blanked ON COLUMNS(* EXCLUDE (line_no)) INTO NAME field VALUE value),
inc_fields AS (SELECT DISTINCT field FROM row_filters WHERE action <> 'exclude'),
hits AS (SELECT c.line_no, r.action, r.field FROM cells c JOIN row_filters r ON c.field = r.field AND c.value = coalesce(r.value, ''))
SELECT line_no, strain, country, division FROM genome_meta m
WHERE NOT EXISTS (SELECT 1 FROM hits h WHERE h.line_no = m.line_no AND h.action = 'exclude')
  AND (SELECT count(*) FROM inc_fields) = (SELECT count(DISTINCT h.field) FROM hits h WHERE h.line_no = m.line_no AND h.action <> 'exclude')
